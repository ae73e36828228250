"""Near-duplicate clustering using Order MinHash LSH, verified by banded alignment.

1. Exact duplicates are collapsed into one node, and each node gets one LSH bucket per sketch.
2. A hot bucket is often caused by a passage shared by unrelated texts. Its members are re-bucketed
   by their rarest shingles (prefix filtering). Near duplicates must share at least one of these, so
   no pair is lost.
3. Each member is aligned with its bucket's representative (``hub``), and the matches are merged
   into connected components. Only members outside the hub's cluster continue, and are compared with
   a growing fraction of the bucket until they join that cluster or have been compared with every
   member. A group of duplicates therefore costs about one alignment per member, while the clusters
   are the same as if all candidate pairs were aligned.

Case and punctuation are ignored. A text with no words only matches an identical text. Each cluster
keeps the row with the largest ``doc_id`` (one copy if the row is duplicated); null ids sort lowest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.order_minhash import SimilarityConfig, hash_words, label_occurrences
from civiclake.llm.sieve import IdBitmapFilter
from civiclake.llm.texts import Batches, map_batches, map_texts
from civiclake.operators.graphs import connected_components

HOT_BUCKET_THRESHOLD = 12

# Number of candidates per member in the first pass, and the growth factor for each later pass.
_CANDIDATES_PER_MEMBER = 64


def find_near_duplicates(
    docs: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the survivor's id), ``class_size`` and ``kept`` per row."""
    clusters = _cluster_documents(docs, nearness, crowded_bucket)
    return clusters.members().selectExpr(
        "doc_id",
        "winner.doc_id AS class_id",
        "class_size",
        "row_id = winner.row_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, preserving all columns.

    Documents in singleton clusters pass through without a shuffle.
    """
    clusters = _cluster_documents(docs, nearness, crowded_bucket)
    duplicate_filter = IdBitmapFilter(clusters.members().filter("class_size > 1"))
    rows = docs.select(tables.doc_id(), tables.text(), tables.row_as_struct())
    candidates = (
        duplicate_filter.suspects(rows)
        .select(_row_key(), "document")
        .dropDuplicates(["key"])
    )
    survivors = candidates.join(
        clusters.classes.select(_survivor_key()), "key", "left_semi"
    )
    return (
        duplicate_filter.cleared(rows)
        .select("document.*")
        .union(survivors.select("document.*"))
    )


@dataclass
class _DuplicateClusters:
    """Mappings from row to ``digest``, digest to cluster (``class``), and cluster to survivor."""

    rows: DataFrame
    texts: DataFrame
    classes: DataFrame

    def members(self) -> DataFrame:
        """Return each row with its cluster's survivor (``winner``) and ``class_size``."""
        return self.rows.join(self.texts.join(self.classes, "class"), "digest")


def _cluster_documents(
    docs: DataFrame, nearness: SimilarityConfig, crowded_bucket: int
) -> _DuplicateClusters:
    """Group documents into near-duplicate clusters.

    Aggregates are materialized before they are joined back so that Spark can split skewed keys.
    """
    rows = tables.materialize_with_row_id(
        _compute_lsh_buckets(docs, nearness), "sketches"
    )
    texts = rows.groupBy("digest", "length", "buckets").agg(
        F.expr("max(struct(doc_id, digest, row_id)) AS winner"),
        F.expr("count(*) AS n_rows"),
    )
    # The hash is one-to-one, so node ids are unique and pseudorandomly ordered.
    texts = tables.stored(
        texts.withColumn("node", F.xxhash64("winner.row_id")), "texts"
    )

    node_buckets = texts.select("node", "length", F.explode("buckets").alias("bucket"))
    sizes = tables.stored(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    collisions = node_buckets.join(sizes, "bucket").withColumn(
        "is_crowded", F.col("count") > crowded_bucket
    )
    collisions = tables.stored(collisions, "shared-buckets")
    words = _load_word_hashes(docs, texts, collisions)
    members = (
        collisions.filter("NOT is_crowded")
        .selectExpr("bucket", "node", "length", "length AS reach", "0D AS typicality")
        .unionByName(_bucket_by_rare_shingles(words.filter("is_crowded"), nearness))
    )

    components = _cluster_bucket_members(
        tables.stored(members, "members"), words, nearness
    )
    texts = _with_cluster_id(texts, components, "node", "class")
    clusters = texts.groupBy("class").agg(
        F.max("winner").alias("winner"), F.sum("n_rows").alias("class_size")
    )
    return _DuplicateClusters(
        rows, texts.select("digest", "class"), tables.stored(clusters, "classes")
    )


def _compute_lsh_buckets(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: str) -> tuple[int, np.ndarray]:
        shingles = nearness.shingles(hash_words(text))
        return len(shingles), nearness.sketch(shingles)

    texts = docs.select(tables.doc_id(), tables.digest(), tables.text())
    return map_texts(texts, compute_sketch, "length bigint, buckets array<bigint>")


def _row_key() -> Column:
    return F.struct(tables.doc_id(), tables.digest()).alias("key")


def _survivor_key() -> Column:
    return F.struct("winner.doc_id", "winner.digest").alias("key")


def _load_word_hashes(
    docs: DataFrame, texts: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return the hashed ``words`` of each node that shares a bucket, flagging hot-bucket nodes."""
    candidates = collisions.groupBy("node").agg(
        F.bool_or("is_crowded").alias("is_crowded")
    )
    candidate_keys = texts.join(candidates, "node").select(
        _survivor_key(), "node", "is_crowded"
    )
    candidate_keys = tables.stored(candidate_keys, "candidates")
    rows = IdBitmapFilter(candidate_keys.select("key.doc_id")).suspects(
        docs.select("doc_id", "text")
    )
    matched = (
        rows.select(_row_key(), tables.text())
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    words = map_texts(
        matched.drop("key"), lambda text: (hash_words(text).tobytes(),), "words binary"
    )
    return tables.stored(words, "candidate-words")


def _shingles(words: bytes, nearness: SimilarityConfig) -> np.ndarray:
    return nearness.shingles(np.frombuffer(words, "<u4"))


def _bucket_by_rare_shingles(words: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Bucket each node by every shingle that could be the rarest it shares with a near duplicate.

    ``reach`` is an upper bound on the overlap: the number of the node's shingles from that one
    onward, ordered from rare to common. ``typicality`` is the fraction of the node's shingles that
    also occur in another node.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingle_arrays = [
                label_occurrences(_shingles(words, nearness)).view(np.int64)
                for words in batch["words"].to_pylist()
            ]
            yield pa.record_batch(
                {"node": batch["node"], "shingles": pa.array(shingle_arrays)}
            )

    shingles = map_batches(
        words, extract_shingles, "node bigint, shingles array<bigint>"
    ).selectExpr(
        "node", "bigint(size(shingles)) AS length", "explode(shingles) AS bucket"
    )
    counts = tables.stored(
        shingles.groupBy("bucket").count().filter("count > 1"), "shingle-counts"
    )
    node_window = Window.partitionBy("node")
    return (
        shingles.join(counts, "bucket")
        .withColumn(
            "reach", F.row_number().over(node_window.orderBy(F.desc("count"), "bucket"))
        )
        .withColumn("typicality", F.count("*").over(node_window) / F.col("length"))
        .filter(_can_meet_threshold(nearness, "reach", "length"))
        .drop("count")
    )


def _can_meet_threshold(
    nearness: SimilarityConfig, max_overlap: str, length: str
) -> Column:
    return F.expr(max_overlap) >= nearness.threshold * F.expr(length) - 1e-6


def _cluster_bucket_members(
    members: DataFrame, words: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by the near-duplicate pairs within buckets."""
    members = members.selectExpr(
        "bucket", "struct(typicality, node, length, reach) AS member"
    )
    hubs = members.groupBy("bucket").agg(
        F.max("member").alias("hub"), F.count("*").alias("size")
    )
    members = members.join(tables.stored(hubs.filter("size > 1"), "hubs"), "bucket")
    members = tables.stored(members.filter("member.node != hub.node"), "spokes")

    pairs = _build_candidate_pairs(
        members.withColumnRenamed("hub", "partner"), nearness
    )
    alignments = _align(pairs, words, nearness)
    n_compared = 0
    while True:
        edges = alignments.filter("is_near").selectExpr(
            "second AS child", "first AS parent"
        )
        components = connected_components(edges)
        members = members.filter(F.col("size") > n_compared).select(
            "bucket", "size", "member", "hub"
        )
        if members.isEmpty():
            return components
        members = _with_cluster_id(members, components, "member.node", "class")
        members = tables.stored(
            _with_cluster_id(members, components, "hub.node", "hub_class"), "spokes"
        )
        if members.filter("class != hub_class").isEmpty():
            return components
        slots = range(n_compared, max(n_compared, 1) * _CANDIDATES_PER_MEMBER)
        pairs = _build_candidate_pairs(_assign_candidates(members, slots), nearness)
        new_pairs = pairs.join(alignments, ["first", "second"], "left_anti")
        alignments = alignments.unionByName(_align(new_pairs, words, nearness))
        n_compared = slots.stop


def _assign_candidates(members: DataFrame, slots: range) -> DataFrame:
    """Pair members outside their hub's cluster with candidates from other clusters in ``slots``.

    A bucket has as many slots as members, and each member is hashed to one. The join key includes a
    slot range (``stretch``), which limits the fan-out to a few dozen candidates per row.
    """
    slot = F.expr(
        "bigint(floor(shiftrightunsigned(member.node, 32) / pow(2, 32) * size))"
    )
    candidates = members.filter(slot.between(slots.start, slots.stop - 1)).select(
        "bucket",
        F.floor(slot / _CANDIDATES_PER_MEMBER).alias("stretch"),
        F.col("member").alias("partner"),
        F.col("class").alias("partner_class"),
    )
    slot_ranges = F.expr(
        f"sequence({slots.start // _CANDIDATES_PER_MEMBER}, (least(size, {slots.stop}) - 1) div {_CANDIDATES_PER_MEMBER})"
    )
    return (
        members.filter("class != hub_class")
        .withColumn("stretch", F.explode(slot_ranges))
        .join(candidates, ["bucket", "stretch"])
        .filter("class != partner_class")
    )


def _build_candidate_pairs(
    candidates: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``member``, ``partner``) node pairs that could share enough shingles."""
    overlap_filter = _can_meet_threshold(
        nearness,
        "least(member.reach, partner.reach)",
        "greatest(member.length, partner.length)",
    )
    return (
        candidates.filter(overlap_filter)
        .selectExpr(
            "least(member.node, partner.node) AS first",
            "greatest(member.node, partner.node) AS second",
        )
        .distinct()
    )


def _align(pairs: DataFrame, words: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Verify each candidate pair by alignment and add the result as ``is_near``."""

    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            word_columns = (
                batch[f"{side}_words"].to_pylist() for side in ("first", "second")
            )
            is_near = [
                nearness.are_near(
                    _shingles(first, nearness), _shingles(second, nearness)
                )
                for first, second in zip(*word_columns)
            ]
            yield batch.select(["first", "second"]).append_column(
                "is_near", pa.array(is_near)
            )

    for side in ("first", "second"):
        pairs = pairs.join(
            words.selectExpr(f"node AS {side}", f"words AS {side}_words"), side
        )
    alignments = map_batches(
        pairs, align_batches, "first bigint, second bigint, is_near boolean"
    )
    return tables.stored(alignments, "alignments")


def _with_cluster_id(
    df: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    renamed = components.selectExpr(f"child AS {name}_node", f"parent AS {name}")
    joined = df.join(renamed, F.expr(f"{node} = {name}_node"), "left").drop(
        f"{name}_node"
    )
    return joined.withColumn(name, F.coalesce(name, node))
