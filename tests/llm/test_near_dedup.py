"""Tests for sketches, banded alignment and near-duplicate clusters against an all-pairs baseline."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import jobs, near_dedup
from civiclake.llm.order_minhash import (
    SimilarityConfig,
    banded_edit_distance,
    hash_words,
    label_occurrences,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, generate_text, read_sample_rows

SYMBOL_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=90)


def _shingles(text):
    return SimilarityConfig().shingles(hash_words(text))


def _edit_distance(left, right):
    positions = costs = np.arange(len(right) + 1)
    for row, symbol in enumerate(left, 1):
        candidate_costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (np.array(right) != symbol))
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return costs[-1]


def _expected_clusters(rows):
    """Map each id to its cluster's max id by aligning all pairs that share half their shingles."""
    shingles = {doc_id: _shingles(text) for doc_id, text in rows}
    shingle_sets = {
        doc_id: set(sequence.tolist()) for doc_id, sequence in shingles.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if right not in clusters[left] and 2 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= len(shingle_sets[left]):
            max_length = max(len(shingles[left]), len(shingles[right]))
            if 5 * _edit_distance(shingles[left], shingles[right]) <= max_length:
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in clusters.items()
    ]


def _apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit}"
        ] * rng.randint(0, 2)
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.sampled_from([0.1, 0.5, 0.8]))
def test_banded_edit_distance_matches_full_edit_distance(left, right, threshold):
    shorter, longer = sorted((left, right), key=len)
    distance = _edit_distance(left, right)
    config = SimilarityConfig(threshold)
    assert (
        banded_edit_distance(longer, shorter, int(distance) // 2, len(longer))
        == distance
    )
    assert banded_edit_distance(longer, shorter, 0, len(longer)) >= distance
    is_near_duplicate = config.are_near(
        np.array(left, np.uint64) + 1, np.array(right, np.uint64) + 1
    )
    assert is_near_duplicate == (distance <= config.max_edits(len(longer)))


def test_alignment_band_widens_for_large_offset():
    text = generate_text(1, 2000)
    with_header = f"{generate_text(2, 150)} {text}"
    with_footer = f"{text} {generate_text(3, 150)}"
    assert SimilarityConfig().are_near(_shingles(with_header), _shingles(with_footer))


def test_sketches_are_sensitive_to_order_and_repetition():
    config = SimilarityConfig(n_sketches=200)
    shingles = _shingles(generate_text(1, 300))
    assert not (config.sketch(shingles) == config.sketch(shingles[::-1])).any()
    assert (config.sketch(shingles) == config.sketch(shingles[5:])).mean() > 0.85
    assert (
        config.sketch(shingles) == config.sketch(np.tile(shingles, 3))
    ).mean() < 0.15
    assert len(set(label_occurrences(np.tile(shingles, 3)))) == 3 * len(shingles)


def test_sample_clusters_match_all_pairs_baseline(spark, sample_data, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_data)]
    assert_rows_equal(jobs.near_copies(spark, data_dir), _expected_clusters(rows))


@pytest.mark.parametrize("crowded_bucket", [3, 1000])
def test_clusters_match_baseline_for_large_buckets_chains_and_shared_passages(
    spark, crowded_bucket
):
    variants = [
        _apply_random_edits(generate_text(1, 100), seed % 5 + 1, seed)
        for seed in range(150)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 160, 8)
    ]
    overlapping = [
        f"{generate_text(seed, 35)} {generate_text(3, 70)}" for seed in range(10, 60)
    ]
    swapped = [
        f"{generate_text(4, 80)} {generate_text(5, 80)}",
        f"{generate_text(5, 80)} {generate_text(4, 80)}",
    ]
    rows = list(
        enumerate(
            [*variants, *chain, *overlapping, overlapping[0].upper() + "!", *swapped]
        )
    )
    clusters_df = near_dedup.find_near_duplicates(
        documents(spark, rows), crowded_bucket=crowded_bucket
    )
    assert_rows_equal(clusters_df, _expected_clusters(rows))


def test_large_buckets_need_few_alignments_per_document(spark, monkeypatch):
    alignment_dfs = []
    original_align = near_dedup._align

    def spy_align(*args):
        alignment_dfs.append(original_align(*args))
        return alignment_dfs[-1]

    monkeypatch.setattr(near_dedup, "_align", spy_align)
    near_duplicates = [
        f"{generate_text(1, 80)} {seed} {generate_text(2, 20)}" for seed in range(1000)
    ]
    overlapping = [
        f"{generate_text(seed, 40)} {generate_text(3, 60)}" for seed in range(10, 1010)
    ]
    clusters_df = near_dedup.find_near_duplicates(
        documents(spark, enumerate(near_duplicates + overlapping))
    )
    assert_rows_equal(
        clusters_df.groupBy("class_size").count(), [(1000, 1000), (1, 1000)]
    )
    assert sum(df.count() for df in alignment_dfs) < 2000


def test_handles_edge_case_rows(odd_docs):
    clusters_df = near_dedup.find_near_duplicates(odd_docs)
    assert_rows_equal(
        clusters_df.filter("class_size > 1"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (5, 5, 3, True),
            (5, 5, 3, False),
            (-6, 5, 3, False),
        ],
    )
    deduplicated_df = near_dedup.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), clusters_df.filter("kept").select("doc_id")
    )


def test_keeps_unique_text_sharing_id_with_dropped_duplicate(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50) + " more"),
        (1, generate_text(2, 50)),
        (3, generate_text(3, 50)),
    ]
    deduplicated_df = near_dedup.drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_input(no_docs):
    assert near_dedup.find_near_duplicates(no_docs).isEmpty()
