"""Read directories of small text files into DataFrames with one row per file."""

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from civiclake import storage
from civiclake.functions.numbers import leading_integer
from civiclake.functions.quoting import quote
from civiclake.storage import resolve_arrow_path

# Success markers and checksum files that Spark and Hadoop write alongside their output.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_BYTES_PER_TASK = 64 * 2**20
_FILE_OPEN_COST_BYTES = 2**16
_FILES_PER_BATCH = 32


def read_text_files(
    spark: SparkSession, path: str, text_column: str = "text"
) -> DataFrame:
    """Read the base name and full UTF-8 content of a file, or of every file in a directory.

    Spark's file sources skip empty files and names starting with ``_`` or a dot. To include them,
    the directory listing is materialized once and each task reads one partition of it.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    path = storage.qualify_path(spark, path)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, location = resolve_arrow_path(path)
        file_infos = [file_system.get_file_info(location)]
        if not file_infos[0].is_file:
            file_infos = file_system.get_file_info(fs.FileSelector(location))
        files = (
            file
            for file in file_infos
            if file.is_file and not _MARKER_FILE_PATTERN.fullmatch(file.base_name)
        )
        for batch in itertools.batched(files, 10_000):
            yield pa.RecordBatch.from_pylist(
                [{"path": f.path, "size": f.size} for f in batch]
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = resolve_arrow_path(path)

        def read_bytes(location: str) -> bytes:
            with file_system.open_input_stream(location) as file:
                return file.read()

        for batch in batches:
            for paths in itertools.batched(batch["path"].to_pylist(), _FILES_PER_BATCH):
                yield pa.record_batch(
                    {"path": paths, "content": list(map(read_bytes, paths))}
                )

    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "path string, size bigint"
    )
    listing_df = storage.materialize(listing_df, "listing")
    (cost_bytes,) = listing_df.selectExpr(
        f"nvl(sum(size + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()
    num_partitions = max(
        cost_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    contents_df = listing_df.repartition(num_partitions).mapInArrow(
        read_files, "path string, content binary"
    )
    return contents_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        f"string(content) AS {quote(text_column)}",
    )


def add_file_key(files_df: DataFrame, key: str = "id") -> DataFrame:
    """Add a ``key`` column with the leading integer of each file name, or null if there is none."""
    return files_df.selectExpr(
        "file_name",
        f"{leading_integer('file_name')} AS {quote(key)}",
        "* EXCEPT (file_name)",
    )
