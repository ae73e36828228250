"""Convert single-stream gzip WARC archives into a splittable format for parallel reads.

A WARC file compressed as one gzip stream can only be read sequentially. The normaliser decompresses
each file once, writes every record as a separate gzip member, and lists the members in a JSON Lines
sidecar index. This allows random access to records and lets many tasks read one large archive.

Records are copied byte for byte in chunks, regardless of type or size. A truncated or malformed
archive fails the job with an error naming the file, rather than silently dropping records.
"""

import gzip
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake import storage
from civiclake.llm import files
from civiclake.llm.texts import Batches

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_TASK = 32 * 2**20
_MANIFEST_SCHEMA = "source string, archive string, n_records bigint, size bigint"
_INDEX_SCHEMA = (
    "archive string, offset bigint, size bigint, record_type string, url string"
)
_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>,"
    " http_headers map<string, string>, payload binary"
)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` of every ``.warc.gz`` file in a directory."""
    files_df = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.warc.gz")
    return files_df.select("path")


def normalise_archives(
    archives_df: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archives in the ``path`` column to a new directory, each with an ``.idx`` sidecar.

    Returns the directory's ``manifest``, a Parquet table committed only once all archives succeed.
    """
    spark = archives_df.sparkSession
    output_dir = files.resolve_new_output_dir(spark, output_dir)

    def normalise_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(path, output_dir, compression_level)]
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                raise ValueError(f"{path} is no sound WARC archive: {exc}") from exc

    # One task per archive, since a gzip stream is not splittable.
    paths_df = (
        archives_df.select("path")
        .dropna()
        .distinct()
        .repartition(max(archives_df.count(), 1))
    )
    paths_df.mapInArrow(normalise_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return _read_manifest(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar index of a normalised directory. Filter it to read a subset of the records."""
    return spark.read.json(
        archive_dir, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.idx"
    )


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read the WARC records referenced by the given index entries.

    Keys in ``headers`` and ``http_headers`` are lowercased. ``payload`` is the raw body for HTTP
    messages and the full record content otherwise.
    """
    spark = index_df.sparkSession
    archive_dir, schema = storage.qualify_path(spark, archive_dir), to_arrow_schema(
        StructType.fromDDL(_RECORD_SCHEMA)
    )

    def read_partition(batches: Batches) -> Batches:
        records, batch_bytes = [], 0
        for record in _fetch_records(batches, archive_dir):
            records.append(record)
            batch_bytes += len(record["payload"]) + sum(
                map(len, record["headers"].values())
            )
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Index entries are tiny, so derive the partition count from the size of the archives instead.
    total_bytes = (
        _read_manifest(spark, archive_dir).selectExpr("nvl(sum(size), 0)").first()[0]
    )
    n_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    byte_ranges_df = (
        index_df.select("archive", "offset", "size")
        .repartition(n_partitions, "archive", F.expr(f"offset div {_CHUNK_BYTES}"))
        .sortWithinPartitions("archive", "offset")
    )
    return byte_ranges_df.mapInArrow(read_partition, _RECORD_SCHEMA)


def _read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    if not storage.exists(spark, f"{archive_dir}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{archive_dir} holds no finished set of archives")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def _normalise_archive(path: str, output_dir: str, compression_level: int) -> dict:
    # Append a hash of the path, since archives from different directories may share a name.
    stem = path.rpartition("/")[2].removesuffix(".warc.gz").lstrip("._")
    name = f"{stem}-{xxhash.xxh64_hexdigest(path.encode())}.warc.gz"
    n_records = 0
    with (
        files.open_file(path) as source,
        gzip.open(source) as stream,
        files.create_file(f"{output_dir}/{name}.idx") as index,
        files.create_file(f"{output_dir}/{name}") as archive,
    ):
        while header_block := _read_header_block(stream):
            headers, offset = _parse_headers(header_block), archive.tell()
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            archive.write(compressor.compress(header_block))
            for chunk in _read_content(
                stream, int(headers.get("content-length", "none"))
            ):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.compress(BLANK_LINE) + compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "size": archive.tell() - offset,
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
        return {
            "source": path,
            "archive": name,
            "n_records": n_records,
            "size": archive.tell(),
        }


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read the next record's headers and their terminating blank line. Returns ``b""`` at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    header_block = line
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES - len(header_block))
        if not line.endswith(b"\n"):
            raise ValueError("a record's header does not end")
        header_block += line
    return header_block


def _read_content(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    while n_bytes > 0:
        if not (chunk := stream.read(min(n_bytes, _CHUNK_BYTES))):
            raise ValueError("its last record is cut off")
        n_bytes -= len(chunk)
        yield chunk


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the fields after the first line, joining folded lines. Duplicates keep the last value."""
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def _fetch_records(index_batches: Batches, archive_dir: str) -> Iterator[dict]:
    for batch in index_batches:
        for name, entries in batch.to_pandas().groupby("archive"):
            with files.open_file(f"{archive_dir}/{name}") as archive:
                for offset, size in zip(entries["offset"], entries["size"]):
                    record = zlib.decompress(archive.read_at(size, offset), _GZIP_WBITS)
                    yield {"archive": name, "offset": offset} | _parse_record(record)


def _parse_record(record: bytes) -> dict:
    header_block, _, content = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
    headers = _parse_headers(header_block)
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "payload": content}
    http_header_block, _, payload = content.partition(BLANK_LINE)
    return {
        "headers": headers,
        "http_headers": _parse_headers(http_header_block),
        "payload": payload,
    }
