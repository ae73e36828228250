"""Neighbour counts and connected components over group memberships, without pairwise expansion."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.groups import with_group_aggregates
from civiclake.operators.joins import join_summary
from civiclake.storage import materialize

_EDGE_SCHEMA = "child bigint, parent bigint"


def count_group_neighbours(
    memberships: DataFrame, max_small_group_size: int = 8
) -> DataFrame:
    """For each query id, count the other distinct members of its groups as ``n_others``.

    Expects one row per (``group``, ``id``), flagged as a query id (``is_seeker``), a member
    (``is_member``) or both. Also returns ``least_member``, the minimum member id of those groups.
    Query ids without neighbours are omitted. Ids in the same set of large groups share a signature
    and are counted together. Only groups of up to ``max_small_group_size`` members are enumerated.
    """
    sized_df = with_group_aggregates(
        memberships,
        ["group"],
        having="is_sought AND size > 0",
        is_sought="bool_or(is_seeker) AND count(*) > 1",
        size="count_if(is_member)",
        is_large=f"count_if(is_member) > {max_small_group_size}",
        least="min(if(is_member, id, NULL))",
    )
    # Hash each id's set of large groups to 128 bits, since the set itself can be very large.
    hash_exprs = (
        f"bit_xor(if(is_large, xxhash64({seed}, group), 0))" for seed in (1, 2)
    )
    signatures = with_group_aggregates(
        materialize(sized_df, "group-sizes"),
        ["id", "is_seeker", "is_member"],
        signature=f"struct({', '.join(hash_exprs)})",
        largest="max_by(group, struct(size, group))",
        least_member="min(least)",
    )
    signatures = materialize(signatures, "signatures")
    queries = signatures.filter("is_seeker")
    members = signatures.filter("is_member").selectExpr(
        "group", "is_large", "id AS member", "signature AS other"
    )

    signature_counts = members.filter("is_large").groupBy("group", "other").count()
    in_largest = signature_counts.selectExpr("group AS largest", "other")
    outside_largest = _signatures_outside_largest_group(
        queries.filter("is_large"), signature_counts, in_largest
    )
    large_group_counts = outside_largest.groupBy("signature").agg(
        F.expr("sum(count) AS n_beyond")
    )
    small_group_counts = (
        queries.filter("NOT is_large")
        .join(members.filter("NOT is_large"), "group")
        .join(in_largest, ["largest", "other"], "left_anti")
        .join(outside_largest, ["signature", "other"], "left_anti")
        .groupBy("id")
        .agg(F.expr("count(DISTINCT member) AS n_listed"))
    )
    total_expr = "if(is_large, size, 0) + nvl(n_beyond, 0) + nvl(n_listed, 0)"
    return (
        join_summary(
            queries.filter("group = largest"), large_group_counts, "signature", "left"
        )
        .join(small_group_counts, "id", "left")
        .selectExpr("id", f"{total_expr} - int(is_member) AS n_others", "least_member")
    )


def _signatures_outside_largest_group(
    queries: DataFrame, signature_counts: DataFrame, in_largest: DataFrame
) -> DataFrame:
    """Pair each signature with the ``other`` signatures found only outside its largest group.

    Each pair includes the member ``count`` of ``other``. The largest group is counted by its size,
    so the signatures within it are never paired.
    """
    smaller_groups = (
        queries.filter("group != largest")
        .select("signature", "largest", "group")
        .distinct()
    )
    outside_largest = (
        smaller_groups.select("largest", "group")
        .distinct()
        .join(signature_counts, "group")
        .join(in_largest, ["largest", "other"], "left_anti")
    )
    pairs = smaller_groups.join(outside_largest, ["largest", "group"]).select(
        "signature", "other", "count"
    )
    return materialize(pairs.distinct(), "further-signatures")


def cluster_by_shared_groups(memberships: DataFrame) -> DataFrame:
    """Cluster ``member`` ids (``bigint``) that are transitively connected by shared groups.

    Takes (``group``, ``member``) rows and returns each member's ``cluster_id`` (the minimum member
    id in the cluster) and ``cluster_size``. Members that share no group are omitted.
    """
    linked_df = with_group_aggregates(
        memberships,
        ["group"],
        having="hub < last",
        hub="min(member)",
        last="max(member)",
    )
    edges = materialize(linked_df.select("member", "hub").distinct(), "ties")
    # This hash is a bijection on 64-bit integers. It randomises the node order, so even a long
    # chain of consecutive ids converges in a logarithmic number of iterations.
    hashed_edges = edges.selectExpr(
        "xxhash64(member) AS child", "xxhash64(hub) AS parent"
    )
    roots = connected_components(hashed_edges)
    member_roots = (
        edges.selectExpr("member", "xxhash64(member) AS child")
        .distinct()
        .join(roots, "child", "left")
        .selectExpr("member", "coalesce(parent, child) AS root")
    )
    clusters = with_group_aggregates(
        member_roots, ["root"], cluster_id="min(member)", cluster_size="count(*)"
    )
    return clusters.drop("root")


def connected_components(edges: DataFrame, ties_per_task: int = 1_000_000) -> DataFrame:
    """Return (``child``, ``parent``) edges linking each node to its component's minimum node.

    The minimum node itself has no row. ``edges`` should be materialized, with node ids in random
    order. Each task first merges about ``ties_per_task`` edges locally, and only the reduced edges
    are shuffled further.
    """
    n_tasks = edges.count() // ties_per_task + 1
    if n_tasks == 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_link_local_components, _EDGE_SCHEMA), "forest"
        )
    return _compress_paths(_reduce_to_forest(edges.repartition(n_tasks)))


def _reduce_to_forest(edges: DataFrame) -> DataFrame:
    """Rewrite edges, preserving connectivity, until each child has one parent with a smaller id."""
    while True:
        edges = materialize(
            edges.mapInArrow(_link_local_components, _EDGE_SCHEMA), "forest"
        )
        if edges.groupBy("child").count().filter("count > 1").isEmpty():
            return edges
        # Each node now has at most one parent per task, so this shuffle has no hot keys.
        edges = edges.repartition("child")


def _link_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum node of its connected component within the partition."""
    endpoints = [np.stack([batch["child"], batch["parent"]]) for batch in batches]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    pending_edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while pending_edges.size:
        np.minimum.at(parents, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        pending_edges = parents[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    is_child = nodes[parents] != nodes
    yield pa.record_batch(
        {"child": nodes[is_child], "parent": nodes[parents][is_child]}
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping, halving tree height on each iteration, until every parent is a root.

    The root of a huge tree is a hot key, which Spark can split because both sides are materialized.
    """
    while True:
        ancestors = forest.join(forest.toDF("parent", "grandparent"), "parent", "left")
        if ancestors.filter("grandparent IS NOT NULL").isEmpty():
            return forest
        compressed = ancestors.selectExpr(
            "child", "coalesce(grandparent, parent) AS parent"
        )
        forest = materialize(compressed, "forest")
