"""Similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Small blocks are compared exhaustively. In larger blocks, each string is split into segments. Two
edits affect at most two segments, so a match shares all the others at nearly the same offsets.
Strings are bucketed by those shared segments and compared only within a bucket, which keeps the
join small even if one block holds a third of the table. Oversized buckets are split recursively
on the two segments in which their strings differ. There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from civiclake.functions.quoting import quote
from civiclake.operators.reshape import union_all
from civiclake.session import repartition_for_fanout
from civiclake.storage import materialize

MAX_EDITS = 2
# Segmenting a string explodes it into dozens of rows, which costs more than this many comparisons.
_SMALL_BLOCK_SIZE = 64


def find_similar_text_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    n_segments: int = 5,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return the distinct pairs of strings at edit ``distance`` 1 or 2 within each block.

    The output includes the blocking keys, ``text_a`` and ``text_b``, with ``text_a < text_b``.
    Raising ``n_segments`` (minimum 3) gives fewer false candidates but more buckets per string.
    """
    texts = (
        df.selectExpr(
            f"struct({', '.join(map(quote, blocking_keys))}) AS block", quote(text_col)
        )
        .toDF("block", "text")
        .distinct()
        .selectExpr("*", "xxhash64(block) AS bucket", "text AS rest")
    )
    return (
        union_all(*_generate_candidate_pairs(texts, n_segments, max_bucket_size))
        .filter("text != other")
        .selectExpr(
            "block.*",
            "least(text, other) AS text_a",
            "greatest(text, other) AS text_b",
            f"levenshtein(text, other, {MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _generate_candidate_pairs(
    texts: DataFrame, n_segments: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the (``text``, ``other``) pairs that share a bucket, one DataFrame per split level."""
    masks = list(_generate_edit_masks(n_segments))
    unshifted_masks = [mask for mask in masks if mask[2:] == (0, 0)]
    shorter = longer = texts
    size_limit = min(_SMALL_BLOCK_SIZE, max_bucket_size)
    while True:
        # Spark's size estimate ignores the exploded rows, so it would otherwise broadcast them all.
        candidates = longer.selectExpr("block", "bucket", "text AS other").hint("merge")
        # Strings that differ in at most two characters all match, so they never need splitting.
        bucket_sizes = (
            shorter.filter(f"length(rest) > {MAX_EDITS}").groupBy("bucket").count()
        )
        oversized = materialize(
            bucket_sizes.filter(f"count > {size_limit}"), "crowded-buckets"
        )
        if oversized.isEmpty():
            yield shorter.join(candidates, ["bucket", "block"])
            return
        yield shorter.join(oversized, "bucket", "left_anti").join(
            candidates, ["bucket", "block"]
        )
        shorter, longer = (
            materialize(
                side.join(oversized, "bucket", "left_semi").distinct(), "crowded-texts"
            )
            for side in (shorter, longer)
        )
        shorter = _apply_masks(
            repartition_for_fanout(shorter), unshifted_masks, n_segments
        )
        longer = _apply_masks(repartition_for_fanout(longer), masks, n_segments)
        size_limit = max_bucket_size


def _generate_edit_masks(n_segments: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield a mask for each placement of two edits: the indices of the two edited segments,
    the increase in string length, and the shift of the segments between them."""
    for first, second in combinations(range(n_segments), 2):
        for length_delta in range(MAX_EDITS + 1):
            has_gap = second > first + 1
            for shift in range(length_delta - 1, 2) if has_gap else [0]:
                yield first, second, length_delta, shift


def _apply_masks(
    texts: DataFrame, masks: Sequence[tuple], n_segments: int
) -> DataFrame:
    """Explode each string into one row per mask. ``rest``, the substring still to be compared,
    keeps the two masked segments, and the other segments are hashed into ``bucket``."""
    masks_expr = (
        f"inline(array({', '.join(map(str, masks))})) AS (first, second, growth, shift)"
    )
    base_length = "(length(rest) - growth)"
    segmented_df = texts.selectExpr("*", masks_expr).selectExpr(
        "*",
        f"int(first * {base_length} DIV {n_segments}) AS first_start",
        f"int((first + 1) * {base_length} DIV {n_segments}) + shift AS first_end",
        f"int(second * {base_length} DIV {n_segments}) + shift AS second_start",
        f"int((second + 1) * {base_length} DIV {n_segments}) + growth AS second_end",
    )

    def substr_expr(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    shared_segments = (
        substr_expr("0", "first_start"),
        substr_expr("first_end", "second_start"),
        substr_expr("second_end", "length(rest)"),
    )
    return segmented_df.selectExpr(
        "block",
        "text",
        f"xxhash64(bucket, {base_length}, first, second, {', '.join(shared_segments)}) AS bucket",
        f"{substr_expr('first_start', 'first_end')} || {substr_expr('second_start', 'second_end')} AS rest",
    )
