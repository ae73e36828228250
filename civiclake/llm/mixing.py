"""Resample sources to target word counts using entropy balancing.

Among all sampling rates that meet each source's target, entropy balancing picks those with minimum
relative entropy to sampling every document once. The rates have the form ``exp(tilt * size)``,
capped at ``max_copies``, with one exponential tilting parameter per source. Newton's method solves
the convex dual for the tilts, with the gradient and Hessian aggregated in Spark. The rates are then
rounded to integer copy counts. Weights, targets and tilts are all DataFrames, so the number of
sources can be very large (e.g. one per web host).

A document's size is its word count. Documents with no words get zero copies. A null source is
treated as a separate source. Rows with the same ``doc_id`` and source (null-safe) form one document:
their word counts are summed and they are copied together. The result is independent of row order
and partitioning.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.operators.joins import join_summary
from civiclake.operators.reshape import union_all

# Rates are rounded in groups of a few hundred documents. Groups grow, up to a limit, when needed to
# absorb the rounding error of the source's largest document.
_N_ROUNDING_GROUPS = """greatest(
    least(ceil(sum(count) / 512), sum(size * count) div (16 * max(size) + 1)),
    ceil(sum(count) / 100000))"""
# Use the geometric mean: the tilt bounds share a sign and can be orders of magnitude apart.
_TILT_MIDPOINT = "signum(low) * sqrt(low * high)"
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size``, materialized for reuse."""
    n_words = F.regexp_count(tables.text(), F.lit(tables.WORD_PATTERN))
    sizes = docs.groupBy(tables.doc_id(), _source_column()).agg(
        F.sum(n_words).alias("size")
    )
    return tables.stored(sizes, "document-sizes")


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last.

    Sources are numbered within range partitions to avoid a global sort in a single task.
    """
    order = F.asc_nulls_last("source")
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = tables.stored(partitioned, "source-ranges")
    # This global window is cheap because it has only one row per range partition.
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("start"))
    )
    index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.lit(list(map(float, weights)))[index % len(weights)]
    return partitioned.join(offsets, "range").select(
        "source", "source_size", weight.alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Split a word budget in proportion to ``weight`` and return each source's ``target``.

    Each source is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed to the others. Sources with a null or non-positive weight get a target of 0.
    """
    sources = tables.stored(sources, "weighted-sources")
    weight = F.greatest("weight", F.lit(0.0))
    capacity = max_copies * F.col("source_size")
    words_per_weight = 0.0
    while True:
        allocation = words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(allocation > capacity, capacity).otherwise(0)),
            _deterministic_sum(F.when(allocation <= capacity, weight)),
        ).first()
        if (
            not uncapped_weight
            or (updated := (budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.select(
                "source", F.least(allocation, capacity).alias("target")
            )
        words_per_weight = updated


def plan_copies(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add ``source_size``, ``target``, the sampling ``rate`` and integer ``copies`` to ``sizes``.

    ``targets`` must have exactly one ``target`` per ``source``. A source whose target exceeds its
    capacity is copied ``max_copies`` times.
    """
    histogram = tables.stored(sizes.groupBy("source", "size").count(), "size-histogram")
    state = tables.stored(_init_solver_state(histogram, targets, max_copies), "tilts")
    if missing_target := state.filter("target IS NULL").first():
        raise ValueError(f"No target for the source {missing_target.source!r}")

    rates = join_summary(
        sizes, _solve_dual(histogram, state, max_copies), "source"
    ).select(
        *("doc_id", "source", "size", "source_size", "target"),
        _sampling_rate(max_copies).alias("rate"),
        F.pmod(F.xxhash64("doc_id"), "n_lots").alias("lot"),
        F.xxhash64("source", "doc_id").alias("turn"),
    )
    schema = rates.withColumn("copies", F.lit(None).cast("bigint")).schema
    return (
        rates.groupBy("source", "lot")
        .applyInArrow(_round_group_rates, schema)
        .drop("lot", "turn")
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its copy count in a plan from ``plan_copies``."""
    join_key = F.struct(tables.doc_id(), _source_column()).alias("key")
    return (
        docs.select(join_key, tables.row_as_struct())
        .join(plan.filter("copies > 0").select(join_key, "copies"), "key")
        .select("document", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*")
    )


def _init_solver_state(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Return each source's initial ``tilt``, bracketing bounds and ``is_open`` (unsolved) flag."""
    sources = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("array(min(nullif(size, 0)), max(nullif(size, 0))) AS extremes"),
        F.expr(f"{_N_ROUNDING_GROUPS} AS n_lots"),
    )
    targets = targets.select(_source_column(), F.col("target").cast("double"))
    bounds = F.expr(
        "transform(extremes, size -> ln(try_divide(target, source_size)) / size)"
    )
    is_feasible = F.expr(f"target > 0 AND target < {max_copies} * source_size")
    saturated_tilt = F.when(F.col("target") > 0, math.inf).otherwise(-math.inf)
    return (
        join_summary(sources, targets, "source", "left")
        .withColumns({"low": F.array_min(bounds), "high": F.array_max(bounds)})
        .withColumn(
            "tilt",
            F.when(is_feasible, F.expr(_TILT_MIDPOINT)).otherwise(saturated_tilt),
        )
        .withColumn("is_open", is_feasible & F.expr("low < high"))
        .drop("extremes")
    )


def _solve_dual(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Run Newton steps on all unconverged sources at once until every ``tilt`` meets its target."""
    converged = []
    for _ in range(_MAX_NEWTON_STEPS):
        converged.append(state.filter("NOT is_open"))
        state = state.filter("is_open")
        if state.isEmpty():
            return tables.stored(union_all(*converged).hint("rebalance"), "tilts")
        state = tables.stored(_newton_step(histogram, state, max_copies), "tilts")
    raise ArithmeticError("The sources' tilts did not converge")


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Take one Newton step per source, falling back to bisection if it would leave the bounds.

    Sources share no documents, so the dual's Hessian is diagonal. Documents capped at
    ``max_copies`` do not contribute to it.
    """
    rate = _sampling_rate(max_copies)
    size = F.col("size")
    expected_words = rate * size * F.col("count")
    next_tilt = f"if(low < proposal AND proposal < high, proposal, {_TILT_MIDPOINT})"
    return (
        join_summary(histogram, state, "source")
        .groupBy(*state.columns)
        .agg(
            (_deterministic_sum(expected_words) - F.col("target")).alias("gradient"),
            _deterministic_sum(F.when(rate < max_copies, expected_words * size)).alias(
                "curvature"
            ),
        )
        .withColumns(
            {
                "is_open": F.expr(
                    f"abs(gradient) > greatest({_TOLERANCE} * target, 0.5)"
                ),
                "low": F.expr("if(gradient > 0, low, tilt)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                "proposal": F.expr("tilt - try_divide(gradient, curvature)"),
            }
        )
        .withColumn("tilt", F.expr(f"if(is_open, {next_tilt}, tilt)"))
        .select(*state.columns)
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is order-independent."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _round_group_rates(lot: pa.Table) -> pa.Table:
    """Round rates to copy counts for a group of one source's documents, preserving total words.

    Documents are processed from largest to smallest, each offsetting the accumulated rounding error.
    A rate is not rounded in a direction that the remaining documents could not compensate for.
    """
    lot = lot.sort_by([("size", "descending"), ("turn", "ascending")])
    fractions, copies = np.modf(lot["rate"].to_numpy())
    sizes = lot["size"].to_numpy() * (fractions > 0)
    deficit = remaining_expected = float(fractions @ sizes)
    remaining_capacity = int(sizes.sum())
    for i in np.flatnonzero(sizes):
        size = sizes[i]
        remaining_capacity -= size
        remaining_expected -= fractions[i] * size
        excess = max(size - deficit, 0)
        shortfall = max(deficit - remaining_capacity, 0)
        if excess < shortfall or (
            excess == shortfall and deficit - remaining_expected >= size / 2
        ):
            copies[i] += 1
            deficit -= size
    return lot.append_column("copies", pa.array(copies.astype(np.int64)))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")
