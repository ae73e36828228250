"""Tests for alignment revisions: non-skewed keys need one shuffle, and hot keys span tasks."""

import pytest

from civiclake.operators.sequences import find_hot_keys
from civiclake.plans.analytics.expected_sql import REVISIONS
from civiclake.plans.analytics.history import alignment_revisions
from tests.builders import day, raw_alignment_row, write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal

BASELINE_ROWS = [
    raw_alignment_row(radar_id, quarter, float(radar_id * load % 3), loaded=load)
    for radar_id in range(100, 200)
    for quarter in range(4)
    for load in range(3)
]


def _compute_revisions(spark, tmp_path, alignment_rows):
    return alignment_revisions(
        spark, write_tables(tmp_path, alignment_raw=alignment_rows)
    )


def test_non_skewed_keys_are_shuffled_and_sorted_once(spark, tmp_path, capsys):
    revisions_df = _compute_revisions(spark, tmp_path, BASELINE_ROWS)
    revisions_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == plan.count(") Sort") == 1
    assert_matches_sql(revisions_df, REVISIONS, tmp_path)


def test_hot_key_is_distributed_across_partitions(spark, tmp_path, as_on_a_cluster):
    hot_key_rows = [
        raw_alignment_row(1, 0, float(n % 100), loaded=n / 10**6) for n in range(4000)
    ]
    revisions_df = _compute_revisions(spark, tmp_path, BASELINE_ROWS + hot_key_rows)
    assert_matches_sql(revisions_df, REVISIONS, tmp_path)
    row_partitions = revisions_df.selectExpr("id", "spark_partition_id()").collect()
    assert (
        len(
            {partition_id for radar_id, partition_id in row_partitions if radar_id == 1}
        )
        > 2
    )


@pytest.mark.parametrize("n_copies", [2, 200], ids=["ordinary", "hot"])
def test_handles_ties_duplicates_and_invalid_rows_regardless_of_skew(
    spark, tmp_path, n_copies
):
    percentages_by_load = {
        0: [10.0, 30.0],
        1: [30.0, 5.0],
        2: [None, float("nan"), 100.4, -0.4],
        3: [30.0, 30.5, 0.0],
        4: [0.0],
    }
    alignment_rows = [
        raw_alignment_row(radar_id, quarter, percentage, loaded=load)
        for radar_id, quarter in ((1, 0), (None, 0), (1, None), (1, "2023-02-30"))
        for load, percentages in percentages_by_load.items()
        for percentage in percentages
    ]
    alignment_rows += [
        raw_alignment_row(1, 0, percentage, data_carga=None)
        for percentage in (2.0, 1.0)
    ]
    revisions_df = _compute_revisions(
        spark, tmp_path, BASELINE_ROWS + alignment_rows * n_copies
    )
    assert_rows_equal(
        revisions_df.filter("id IS NULL OR id = 1").drop("id", "trimestre"),
        [
            (day(0), None, 2.0, 30.0),
            (day(3), day(1), 30.0, 30.5),
            (day(4), day(3), 30.5, 0.0),
        ],
    )


def test_empty_table_has_no_revisions(spark, tmp_path):
    assert _compute_revisions(spark, tmp_path, []).isEmpty()


def test_detects_null_hot_key(spark):
    df = spark.range(5000).selectExpr("if(id < 1000, NULL, id) AS key")
    is_hot = find_hot_keys(df, ["key"])
    assert df.filter(is_hot).filter("key IS NULL").count() == 1000
    assert df.filter(~is_hot).count() > 3900
