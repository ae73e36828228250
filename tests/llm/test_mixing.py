"""Tests for source budget allocation, tilted sampling rates and rounding to copy counts."""

import numpy as np
import pytest

from civiclake.llm import jobs, mixing
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows


def _make_targets_df(spark, targets_by_source):
    return create_small_dataframe(
        spark, targets_by_source.items(), "source string, target double"
    )


def test_allocate_budget_redistributes_shortfall_by_weight(spark):
    sizes = {"b": 30, None: 200, "B": 10, "é": 160, "empty": 0}
    sources_df = create_small_dataframe(
        spark, sizes.items(), "source string, source_size bigint"
    )
    weighted_df = mixing.assign_cyclic_weights(sources_df, (5, 2, 1))
    weights = dict(weighted_df.select("source", "weight").collect())
    assert weights == {"B": 5, "b": 2, "empty": 1, "é": 5, None: 2}
    assert dict(mixing.allocate_budget(weighted_df, 600, 2).collect()) == pytest.approx(
        {"B": 20, "b": 60, "empty": 0, "é": 320, None: 200}
    )


def test_budget_above_capacity_skips_null_and_negative_weights(spark):
    rows = [("a", 10, 1.0), ("b", 30, 9.0), ("c", 50, None), ("d", 50, -1.0)]
    sources_df = create_small_dataframe(
        spark, rows, "source string, source_size bigint, weight double"
    )
    assert_rows_equal(
        mixing.allocate_budget(sources_df, 500, 2), zip("abcd", [20.0, 60.0, 0.0, 0.0])
    )


def test_sample_mix_meets_source_targets_within_tolerance(spark, data_dir, request):
    mix_df = jobs.source_mix(spark, data_dir)
    mix_pdf = mix_df.toPandas()
    assert mix_pdf.doc_id.is_unique and len(mix_pdf) == 1000
    assert mix_pdf.copies.between(np.floor(mix_pdf.rate), np.ceil(mix_pdf.rate)).all()
    assert mix_pdf.copies.max() == 2
    source_groups = mix_pdf.groupby(["source_size", "target"])
    assert sum(target for (_, target), _ in source_groups) == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    for (source_size, target), group in source_groups:
        assert group["size"].sum() == source_size
        assert (group.rate * group["size"]).sum() == pytest.approx(target, abs=1)
        assert group.taken.sum() == pytest.approx(target, rel=0.005)
        uncapped = group[group.rate < 2]
        tilts = np.log(uncapped.rate) / uncapped["size"]
        assert np.allclose(tilts, tilts.mean(), rtol=1e-6)

    baseline_rows = to_sorted_rows(mix_df)
    request.getfixturevalue("as_on_a_cluster")
    assert to_sorted_rows(jobs.source_mix(spark, data_dir)) == baseline_rows


def test_plan_copies_handles_extreme_targets_and_skewed_sources(spark):
    sizes_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "string(least(id % 9, 4)) AS source",
        "if(id < 9, 1000000, 1 + pmod(xxhash64(id), 300)) AS size",
    )
    source_sizes = dict(mixing.compute_source_sizes(sizes_df).collect())
    target_ratios = {"0": 0.0, "1": 0.001, "2": 2.999, "3": 1.0, "4": 0.4}
    targets = {
        source: ratio * source_sizes[source] for source, ratio in target_ratios.items()
    }
    plan_df = mixing.plan_copies(
        sizes_df, _make_targets_df(spark, targets), max_copies=3
    )
    sampled_sizes_df = (
        plan_df.selectExpr("source", "size * copies AS taken").groupBy("source").sum()
    )
    assert dict(sampled_sizes_df.collect()) == pytest.approx(targets, rel=0.01)


def test_mix_scales_to_high_cardinality_sources(spark):
    n_sources = 120_000
    docs_df = spark.range(2 * n_sources).selectExpr(
        "id AS doc_id",
        "repeat('word ', 10 + id % 2) AS text",
        "format_string('host%06d', id div 2) AS source",
    )
    plan_df = jobs.plan_standard_mix(docs_df)
    by_source = plan_df.selectExpr(
        "source", "target", "rate * size AS words"
    ).toPandas()
    by_source = by_source.groupby("source").agg({"target": "first", "words": "sum"})
    # Every three 21-word sources share 94.5 words: the first is capped at 42, the rest splits 2:1.
    assert np.allclose(by_source.target, np.resize([42, 35, 17.5], n_sources))
    assert np.allclose(by_source.words, by_source.target, rtol=0, atol=0.5)


def test_handles_edge_case_rows(spark, odd_docs):
    sizes_df = mixing.compute_document_sizes(odd_docs)
    sources_df = mixing.compute_source_sizes(sizes_df)
    targets_df = sources_df.selectExpr(
        "source", "if(source = 'books', 0, 1e9) AS target"
    )
    resampled_df = mixing.resample_documents(
        odd_docs, mixing.plan_copies(sizes_df, targets_df, max_copies=2)
    )
    assert resampled_df.columns == odd_docs.columns
    assert_rows_equal(resampled_df.select("doc_id"), zip([4, 5, 5, None, 10, 11] * 2))
    with pytest.raises(ValueError, match="No target"):
        mixing.plan_copies(
            sizes_df, _make_targets_df(spark, {"web": 1.0}), max_copies=2
        )


def test_handles_empty_input(no_docs):
    assert jobs.plan_standard_mix(no_docs).isEmpty()
