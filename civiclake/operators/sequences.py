"""Skew-resistant operators that compare each row with the previous row of the same key.

A window partitioned by key sends all of a key's rows to one task. Both operators instead split
each key's history into segments and run in two stages. The first processes the rows within each
segment. The second combines only the first and last row of every segment to resolve boundaries.

Each stage requires a shuffle. Jobs can avoid that cost for non-skewed keys by detecting the hot
keys first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.session import get_shuffle_partitions

# Segment expression for keys known to be small: one segment per key, so no boundaries to resolve.
SINGLE_SEGMENT = "0"

_HASH_BUCKETS_PER_TASK = 16


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate matching keys with over half the average row count per task.

    Rows are counted by hash bucket, so the data shuffled and collected does not grow with key
    cardinality. The few keys that share a bucket with a hot key are also treated as hot.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS_PER_TASK * n_tasks))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_task = sum(bucket_sizes.values()) / n_tasks
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > rows_per_task / 2
        ]
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    segment_expr: str | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's previous row, null for the first.

    ``order_by`` must be unique within a key. ``segment_expr`` is a non-null SQL expression that is
    non-decreasing in that order, such as the date of a timestamp. If omitted, segments are
    equal-sized range partitions, which costs an extra shuffle but is robust to skew over time.
    """
    previous_row = F.lag(F.struct(*columns))
    if segment_expr == SINGLE_SEGMENT:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", previous_row.over(key_window))
    if segment_expr is None:
        df = df.repartitionByRange(*keys, *order_by)
    segment_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "_settled_stretch").orderBy(*order_by)
    is_interior = F.lag(F.lit(True)).over(segment_window) & F.lead(F.lit(True)).over(
        segment_window
    )
    return (
        df.withColumn("_stretch", F.expr(segment_expr or "spark_partition_id()"))
        .withColumns(
            {
                "previous": previous_row.over(segment_window),
                "_settled_stretch": F.when(is_interior, F.col("_stretch")),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", previous_row.over(boundary_window))
        )
        .drop("_stretch", "_settled_stretch")
    )


def build_validity_intervals(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same value (null-safe) into one interval.

    ``valid_from`` is the interval's first timestamp, ``valid_to`` is the start of the next interval
    or null, and ``n_rows`` is its row count. Timestamps must be unique within a key. Segments are
    equal-sized range partitions, so they stay balanced even if rows are skewed over time.
    """
    single_row_runs = df.repartitionByRange(key, time_col).select(
        key,
        value_col,
        F.spark_partition_id().alias("_stretch"),
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(df.schema[time_col].dataType).alias("valid_to"),
        F.lit(1).alias("n_rows"),
    )
    segment_runs = _merge_adjacent_runs(single_row_runs, key, value_col).withColumn(
        "_stretch", F.expr("if(_run > 1 AND valid_to IS NOT NULL, _stretch, NULL)")
    )
    return _merge_adjacent_runs(segment_runs, key, value_col).select(
        key, "valid_from", "valid_to", value_col, "n_rows"
    )


def _merge_adjacent_runs(runs: DataFrame, key: str, value_col: str) -> DataFrame:
    """Within each segment, merge every open-ended run with the next one if their values match."""
    segment_window = Window.partitionBy(key, "_stretch").orderBy("valid_from")
    follows_open_run = F.lag(F.col("valid_to").isNull(), default=False).over(
        segment_window
    )
    continues_run = follows_open_run & F.lag(value_col).over(segment_window).eqNullSafe(
        F.col(value_col)
    )
    next_start = F.lead("valid_from").over(segment_window)
    return (
        runs.withColumns(
            {"_starts": ~continues_run, "valid_to": F.coalesce("valid_to", next_start)}
        )
        .withColumn("_run", F.count_if("_starts").over(segment_window))
        .groupBy(key, "_stretch", "_run", value_col)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_to, valid_from) AS valid_to"),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )
