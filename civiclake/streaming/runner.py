"""Helpers for reading input tables as streams and processing all available micro-batches."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake import storage
from civiclake.plans.inputs import INPUT_SCHEMAS, resolve_input_path, read_input
from civiclake.session import cached
from civiclake.sources.lake import Lake
from civiclake.sources.versions import FileFormat

# Target number of micro-batches for a backlog, subject to the per-batch file limit.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_MIN_ROWS_PER_FILE = 10_000


def read_stream(lake: Lake, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory is streamed in place and may keep receiving files. A single file cannot grow or span
    micro-batches, so it is first split into several files in the lake's inbox, in arrival order.
    """
    spark = lake.spark
    path = resolve_input_path(lake.spark, data_dir, table)
    if storage.is_file(spark, path):
        path = _split_backlog_into_files(
            lake, table, read_input(spark, data_dir, table)
        )
    n_files = storage.count_files(spark, f"{path}/*.parquet")
    files_per_batch = min(
        max(1, math.ceil(n_files / CATCH_UP_BATCHES)), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _split_backlog_into_files(lake: Lake, table: str, df: DataFrame) -> str:
    """Write a backlog once, with one file per core per batch, or fewer to avoid small files."""
    rows_per_batch = math.ceil(df.count() / CATCH_UP_BATCHES)
    n_files = min(
        lake.spark.sparkContext.defaultParallelism,
        1 + rows_per_batch // _MIN_ROWS_PER_FILE,
    )
    file_format = FileFormat(
        "parquet", {"maxRecordsPerFile": str(math.ceil(rows_per_batch / n_files))}
    )
    return lake.folder("inbox", table, file_format=file_format).replace(
        df, label="backlog"
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream without a watermark; rows with equal keys must be identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so each task first
    deduplicates locally to limit skew.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a micro-batch, then yield it.

    Spark commits streaming state only as rows are evaluated, so evaluation must be forced even when
    a replayed batch skips all of its writes as already committed.
    """
    with cached(batch):
        batch.write.format("noop").mode("append").save()
        yield batch


def process_available_batches(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each available micro-batch and its label, blocking until done.

    Progress is checkpointed in the lake under ``name``, so the next call resumes from there.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path("checkpoints", name))
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
