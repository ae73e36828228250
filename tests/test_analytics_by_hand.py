"""Tests for the analytics jobs on a four-deputy dataset with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from civiclake.plans.analytics import history, parties, summaries, trends
from tests.builders import (
    day,
    deputy_document,
    link,
    raw_deputy,
    raw_alignment_row,
    response,
    write_tables,
)
from tests.comparing import assert_rows_equal

Q1, Q2, Q3 = (date(2023, month, 1) for month in (1, 4, 7))
FEBRUARY, MARCH, MAY = (datetime(2023, month, 1) for month in (2, 3, 5))
END_OF_TIME = datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def chamber(tmp_path_factory):
    """Write the input tables for a chamber of four deputies.

    Party PA's alignment scores are 80, 70 and 20 in Q1, and 90, 70 and 10 in Q2.
    PB's only deputy has 50 in Q1, null in Q2 and 60 in Q3.
    """
    scores_by_deputy = {
        1: (80.0, 90.0),
        2: (70.0, 70.0),
        3: (20.0, 10.0),
        4: (50.0, None, 55.5),
    }
    alignment_rows = [
        raw_alignment_row(100 + deputy_id, quarter, score, total=10 * deputy_id)
        for deputy_id, scores in scores_by_deputy.items()
        for quarter, score in enumerate(scores)
    ]
    party_snapshots = [(FEBRUARY, "Pb"), (MARCH, "PB"), (MAY, "PA")]
    return write_tables(
        tmp_path_factory.mktemp("chamber"),
        deputies_raw=[
            raw_deputy(1, "PB", loaded=-1, ultimostatus_siglauf="SP", sexo="F"),
            *(
                raw_deputy(deputy_id, "PA", ultimostatus_siglauf="SP", sexo="F")
                for deputy_id in (1, 2)
            ),
            raw_deputy(3, "PA", sexo="F"),
            raw_deputy(4, "PB", ultimostatus_siglauf="SP"),
        ],
        crosswalk_raw=[
            link(100 + deputy_id, deputy_id) for deputy_id in scores_by_deputy
        ],
        alignment_raw=[
            *alignment_rows,
            raw_alignment_row(104, 2, 60.5, data_carga=END_OF_TIME),
        ],
        deputy_responses=[
            response(response_id, 1, deputy_document(1, party=party), fetched_at)
            for response_id, (fetched_at, party) in enumerate(party_snapshots)
        ],
    )


def test_party_alignment_quarterly(spark, chamber):
    assert_rows_equal(
        parties.party_alignment_quarterly(spark, chamber),
        [
            ("PA", Q1, 3, 170 / 3, 70.0, math.sqrt(6200) / 3),
            ("PA", Q2, 3, 170 / 3, 70.0, math.sqrt(10400) / 3),
            ("PB", Q1, 1, 50.0, 50.0, 0.0),
            ("PB", Q3, 1, 60.0, 60.0, 0.0),
        ],
    )


def test_alignment_ranking(spark, chamber):
    first_quarter_df = parties.alignment_ranking(spark, chamber).filter(
        f"trimestre = '{Q1}'"
    )
    assert_rows_equal(
        first_quarter_df.select("id", "chamber_rank", "party_rank", "share_below"),
        [(1, 1, 1, 0.75), (2, 2, 2, 0.5), (4, 3, 1, 0.25), (3, 4, 3, 0.0)],
    )


def test_party_dissidents(spark, chamber):
    assert_rows_equal(
        parties.party_dissidents(spark, chamber), [(3, Q1, Q2, "PA", 2, 55.0)]
    )


def test_alignment_rollup(spark, chamber):
    assert_rows_equal(
        summaries.alignment_rollup(spark, chamber),
        [
            ("state_party", "SP", "PA", 2, 15.0, 10, 20),
            ("state_party", None, "PA", 1, 30.0, 30, 30),
            ("state_party", "SP", "PB", 1, 40.0, 40, 40),
            ("state", "SP", None, 3, 70 / 3, 10, 40),
            ("state", None, None, 1, 30.0, 30, 30),
            ("party", None, "PA", 3, 20.0, 10, 30),
            ("party", None, "PB", 1, 40.0, 40, 40),
            ("chamber", None, None, 4, 25.0, 10, 40),
        ],
    )


def test_alignment_by_demographics(spark, chamber):
    by_sex_df = summaries.alignment_by_demographics(spark, chamber).filter(
        "attribute = 'sexo'"
    )
    assert_rows_equal(
        by_sex_df, [("sexo", "F", 3, 0.75, 20.0), ("sexo", None, 1, 0.25, 40.0)]
    )


def test_alignment_trend(spark, chamber):
    assert_rows_equal(
        trends.alignment_trend(spark, chamber).filter("id IN (101, 104)"),
        [
            (101, Q1, 80, 80, None, 80.0),
            (101, Q2, 90, 90, 10, 85.0),
            (104, Q1, 50, 50, None, 50.0),
            (104, Q2, None, 50, None, 50.0),
            (104, Q3, 60, 60, None, 55.0),
        ],
    )


def test_adjusted_alignment(spark, tmp_path):
    # Deputy 2 served only in the higher-scoring quarter. Each iteration halves the gap from 80 to 70.
    alignment_rows = [
        raw_alignment_row(1, 0, 40.0),
        raw_alignment_row(1, 1, 60.0),
        raw_alignment_row(2, 1, 80.0),
    ]
    alignment_rows.append(raw_alignment_row(3, 0, 20.0))
    adjusted_df = trends.adjusted_alignment(
        spark, write_tables(tmp_path, alignment_raw=alignment_rows)
    )
    residual = 10 / 2**9
    assert_rows_equal(
        adjusted_df,
        [(1, 2, 50.0, 50.0), (2, 1, 80.0, 70 + residual), (3, 1, 20.0, 30 - residual)],
    )


def test_revisions_and_field_changes(spark, chamber):
    expected_revision = (104, Q3, END_OF_TIME, day(0), 55.5, 60.5)
    assert_rows_equal(history.alignment_revisions(spark, chamber), [expected_revision])
    expected_change = (1, day(0), "1.csv", "ultimostatus_siglapartido", "PB", "PA")
    assert_rows_equal(history.deputy_field_changes(spark, chamber), [expected_change])


def test_party_history_and_switch_effect(spark, chamber):
    expected_intervals = [(1, FEBRUARY, MAY, "PB", 2), (1, MAY, None, "PA", 1)]
    assert_rows_equal(history.party_history(spark, chamber), expected_intervals)
    assert_rows_equal(
        history.alignment_with_party_at_the_time(spark, chamber).filter("id IN (1, 4)"),
        [
            (1, Q1, 80, "PB", MARCH),
            (1, Q2, 90, "PA", MAY),
            (4, Q1, 50, None, None),
            (4, Q3, 60, None, None),
        ],
    )
    assert_rows_equal(
        history.party_switch_effect(spark, chamber), [("PB", "PA", 1, 1, 80.0, 90.0, 1)]
    )
