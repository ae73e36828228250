"""Tests for quality metrics against a pure-Python reference, and for host-level filtering."""

import re
from collections import Counter

import numpy as np
import pytest

from civiclake.llm import jobs, quality
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def _expected_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        s + n
        for s, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_sample_metrics_match_reference_and_valid_documents_are_kept(
    spark, sample_data, data_dir
):
    expected = [
        _expected_quality_metrics(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_data)
    ]
    quality_df = jobs.quality_verdicts(spark, data_dir).drop(
        "host", "host_failure_rate"
    )
    assert_rows_equal(quality_df, [(*row, not row[-1]) for row in expected])


def test_handles_edge_case_rows_and_rule_boundaries(spark):
    repeated_ngram = "a b c d e " * 2
    texts = [
        "a " * 5,
        "a " * 6,
        repeated_ngram + generate_text(1, 40),
        repeated_ngram + generate_text(1, 39),
        "a\n \n \na\na\r\n\n",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 20)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [_expected_quality_metrics(*row[:2]) for row in rows]
    assert_rows_equal(
        quality.evaluate_quality(docs_df).drop("kept", "host", "host_failure_rate"),
        expected,
    )
    filtered_df = quality.drop_low_quality_documents(docs_df, max_failure_rate=1)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_drops_large_low_quality_host_but_keeps_host_with_few_documents(spark):
    host_stats = {f"good{n}": (n, 40) for n in range(2, 12)}
    host_stats |= {"farm": (28, 40), "tiny": (2, 3), None: (9, 10)}
    pages = [
        (
            "too short" if n < n_failed else generate_text(n, 20),
            host and f"https://WWW.{host}.example/{n}",
        )
        for host, (n_failed, n_pages) in host_stats.items()
        for n in range(n_pages)
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, url string"
    )
    quality_df = quality.evaluate_quality(docs_df, quality.extract_host("url"))
    dropped_by_host_df = quality_df.filter("NOT base_failed AND NOT kept")
    assert_rows_equal(
        dropped_by_host_df.groupBy("host").count(), [("farm.example", 12)]
    )
    filtered_df = quality.drop_low_quality_documents(
        docs_df, quality.extract_host("url")
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), quality_df.filter("kept").select("doc_id")
    )


def test_keeps_valid_row_sharing_id_with_low_quality_row(spark):
    valid_rows = [
        (1, generate_text(1, 20), "en", "web"),
        (None, generate_text(2, 20), None, None),
    ]
    low_quality_rows = [(1, "too short", "en", "web"), (None, None, None, None)]
    filtered_df = quality.drop_low_quality_documents(
        documents(spark, valid_rows + low_quality_rows), max_failure_rate=1
    )
    assert_rows_equal(filtered_df, valid_rows)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 10, len(doc_counts)))
    hosts_df = create_small_dataframe(
        spark, zip(doc_counts, failure_counts), "n_docs bigint, n_failed bigint"
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 10), rel=0.1)


def test_handles_empty_input(no_docs):
    assert quality.evaluate_quality(no_docs).isEmpty()
