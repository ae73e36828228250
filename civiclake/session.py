"""SparkSession configuration and helpers for jobs that run multiple actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    _SKEW_JOIN_SETTING: "true",
    # Use RocksDB because streaming state holds every response id and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session() -> SparkSession:
    """Return the active session, or create one where ``spark-submit`` settings override defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName("civiclake").config(
        "spark.ui.enabled", False
    )
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    defaults = dict(DEFAULT_SETTINGS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization unless the session already sets it explicitly."""
    if spark.conf.get(_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_SKEW_JOIN_SETTING, "true")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. a fitted model) via Arrow, so tasks need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin without them, before a step that multiplies rows.

    Adaptive query execution sizes partitions by bytes and would coalesce a small input into one task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across actions and unpersist it on exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
