"""Skew-resistant exact deduplication that avoids shuffling the most duplicated texts.

Misra-Gries summaries find candidate heavy hitters among the SHA-256 digests. Their exact counts
and surviving rows are then computed and broadcast, so their duplicates are resolved map-side. Only
the remaining digests are shuffled, and none accounts for more than ``1 / (counters + 1)`` of the
rows.

Texts are compared without normalization. In each duplicate group, the row with the largest
``doc_id`` is kept. Null ids sort lowest, and exactly one of several identical rows is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.sieve import IdBitmapFilter

HEAVY_HITTER_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` flag and text digest."""
    digests = _compute_digests(docs)
    return _with_duplicate_groups(
        digests, frequent_texts(digests, counters)
    ).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_id = winner.row_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns.

    Duplicates are identified by digest first, so the text of unique documents need not be shuffled.
    """
    digests = _compute_digests(docs)
    heavy_hitters = frequent_texts(digests, counters)
    duplicate_filter = IdBitmapFilter(
        _with_duplicate_groups(digests, heavy_hitters).filter("group_size > 1")
    )
    rows = docs.select(tables.doc_id(), tables.text(), tables.row_as_struct())
    survivors = (
        duplicate_filter.suspects(rows)
        .select("doc_id", tables.digest(), "document")
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> winner.doc_id")
        .groupBy("digest")
        .agg(F.expr("max_by(document, struct(doc_id)) AS document"))
    )
    return (
        duplicate_filter.cleared(rows)
        .select("document.*")
        .union(survivors.select("document.*"))
    )


def frequent_texts(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` duplicated digests with their exact ``winner`` and ``group_size``.

    Every duplicated digest in more than ``1 / (counters + 1)`` of the rows is included: the
    Misra-Gries guarantee still holds after summaries are merged and cut to their largest counters.
    """
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(_summarise_heavy_hitters, counters=counters),
            "digest binary, weight bigint",
        )
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.desc("weight"), "digest")
        .limit(counters)
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(_survivor_agg().alias("winner"), F.count("*").alias("group_size"))
    )
    return tables.stored(exact_counts.filter("group_size > 1"), "frequent-texts")


def _with_duplicate_groups(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add each text's ``winner`` and ``group_size``; only rows of infrequent texts are shuffled."""
    joined = digests.join(F.broadcast(heavy_hitters), "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "winner": _survivor_agg().over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(joined.filter("group_size IS NOT NULL"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return tables.materialize_with_row_id(
        docs.select(tables.doc_id(), tables.digest()), "digests"
    )


def _survivor_agg() -> Column:
    return F.max(F.struct("doc_id", "row_id"))


def _summarise_heavy_hitters(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Compute the Misra-Gries summary of a partition, one batch at a time."""
    summary = []
    for batch in batches:
        weighted_batch = pa.record_batch(
            {"digest": batch["digest"], "weight": np.ones(len(batch), int)}
        )
        merged = pa.Table.from_batches([*summary, weighted_batch])
        totals = merged.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        decremented = pa.table({"digest": totals["digest"], "weight": weights})
        summary = decremented.filter(weights > 0).to_batches()
    yield from summary
