"""Tests for exact deduplication, with and without the broadcast path for frequent texts."""

from collections import Counter

import pytest

from civiclake.llm import exact_dedup, jobs
from civiclake.llm.expected_sql import EXACT_DUPLICATES
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents


def test_sample_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.exact_copies(spark, data_dir), EXACT_DUPLICATES, data_dir)


def test_finds_all_heavy_hitters_with_few_counters(spark):
    digests_df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id AS doc_id",
        "id AS row_id",
        "binary(if(id % 3 = 0, 'a', if(id < 6000, 'b', string(id)))) AS digest",
    )
    result_df = exact_dedup.frequent_texts(digests_df, counters=8)
    assert_rows_equal(
        result_df.selectExpr("string(digest)", "winner.doc_id", "group_size"),
        [("a", 29_997, 10_000), ("b", 5999, 4000)],
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_handles_edge_case_rows(odd_docs, counters):
    result_df = exact_dedup.find_exact_duplicates(odd_docs, counters).drop(
        "text_sha256"
    )
    assert_rows_equal(
        result_df.filter("group_size > 1"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (5, 5, 3, True),
            (5, 5, 3, False),
            (-6, 5, 3, False),
        ],
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs, counters)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in odd_docs.collect() if row.doc_id not in (1, -6)}
    )


def test_keeps_unique_text_sharing_id_with_dropped_duplicate(spark):
    rows = [
        (None, "copy"),
        (1, "copy"),
        (2, "copy"),
        (1, "lone"),
        (None, "other"),
        (3, "last"),
    ]
    deduplicated_df = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_handles_empty_input(no_docs):
    assert exact_dedup.find_exact_duplicates(no_docs).isEmpty()
