"""Tests that the id bitmap filter has no false negatives and routes each row to one output."""

import pytest

from civiclake.llm.sieve import MAX_PAGES, IdBitmapFilter
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("max_pages, most_mistaken", [(MAX_PAGES, 0.04), (1, 0.5)])
def test_splits_rows_without_false_negatives(spark, max_pages, most_mistaken):
    df = spark.range(-50_000, 50_000).selectExpr(
        "nullif(id, 0) AS doc_id", "id % 5 = 0 AS is_in"
    )
    id_filter = IdBitmapFilter(
        df.filter("is_in").selectExpr("int(doc_id) AS doc_id"), max_pages
    )
    candidate_counts = dict(id_filter.suspects(df).groupBy("is_in").count().collect())
    assert (
        candidate_counts[True] == 20_000
        and candidate_counts[False] < most_mistaken * 80_000
    )
    assert_rows_equal(
        id_filter.cleared(df).groupBy("is_in").count(),
        [(False, 80_000 - candidate_counts[False])],
    )


def test_empty_filter_matches_no_rows(odd_docs, no_docs):
    id_filter = IdBitmapFilter(no_docs)
    assert id_filter.suspects(odd_docs).isEmpty()
    assert id_filter.cleared(odd_docs).count() == odd_docs.count()
