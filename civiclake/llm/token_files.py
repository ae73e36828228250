"""Read and write a tokenized corpus as compressed binary files, sorted by ascending ``doc_id``.

A directory holds one ``part-NNNNNN.tok`` file per id range, plus a Parquet ``index`` table that is
written last and records each block's position in the corpus. A file is ``MAGIC`` followed by
blocks of whole documents. A block has a header (document count, body size and body CRC-32) and a
body: a table of document ids and lengths, followed by the range-coded token ids.

Every row is treated as a document, including duplicates. Rows with a null id sort first.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.llm import files, range_coder, tables
from civiclake.llm.texts import Batches, map_batches
from civiclake.llm.tokenizing import SharedEncoder, ids_as_bytes

MAGIC = b"CLTOKEN1"

_BLOCK_HEADER_FORMAT = "<3I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = "file string, offset bigint, size bigint, start bigint, n_tokens bigint"
_BLOCKS_PER_TASK = 8


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory."""
    output_dir = files.resolve_new_output_dir(docs.sparkSession, output_dir)
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, end_id)

    def write_file(batches: Batches) -> Batches:
        file_name = f"part-{TaskContext.get().partitionId():06d}.tok"
        index_rows = []
        start = 0
        with files.create_file(f"{output_dir}/{file_name}") as file:
            file.write(MAGIC)
            for batch in batches:
                token_ids, token_counts = encoder.encode(batch["text"])
                block = _pack_block(batch["doc_id"], token_counts, token_ids)
                location = {
                    "file": file_name,
                    "offset": file.tell(),
                    "size": len(block),
                }
                index_rows.append(
                    location | {"start": start, "n_tokens": len(token_ids)}
                )
                file.write(block)
                start += len(token_ids)
        if index_rows:
            yield pa.RecordBatch.from_pylist(index_rows)

    sorted_docs = (
        docs.select(tables.doc_id(), tables.text())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = tables.stored(
        map_batches(sorted_docs, write_file, _BLOCK_SCHEMA), "token-blocks"
    )
    # The unpartitioned window is safe because it has only one row per file.
    preceding_tokens = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    file_starts = (
        blocks.groupBy("file")
        .agg(F.sum("n_tokens").alias("total"))
        .select("file", preceding_tokens.alias("file_start"))
    )
    index = blocks.join(file_starts, "file").withColumn(
        "start", F.expr("file_start + start")
    )
    index.drop("file_start").write.parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The token ids are little-endian 32-bit integers. A corrupt block fails the read.
    """
    input_dir = storage.qualify_path(spark, input_dir)

    def read_blocks(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with files.open_file(f"{input_dir}/{block['file']}") as file:
                content = file.read_at(block["size"], block["offset"])
            documents, token_ids = _unpack_block(
                content, f"{block['file']} at byte {block['offset']}"
            )
            token_counts = documents["n_tokens"].astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["lacks_id"] != 0
                    ),
                    "start": block["start"] + token_counts.cumsum() - token_counts,
                    "n_tokens": token_counts,
                    "ids": ids_as_bytes(token_ids, token_counts),
                }
            )

    index = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{input_dir}/index")
    n_blocks = index.count()
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(n_blocks // _BLOCKS_PER_TASK, min(n_blocks, n_cores), 1)
    return index.repartition(n_tasks).mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _pack_block(
    doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> bytes:
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_null(), token_counts], _DOCUMENT_DTYPE
    )
    body = documents.tobytes() + range_coder.encode_block(token_ids)
    return (
        struct.pack(_BLOCK_HEADER_FORMAT, len(documents), len(body), zlib.crc32(body))
        + body
    )


def _unpack_block(block: bytes, location: str) -> tuple[np.ndarray, np.ndarray]:
    body = block[struct.calcsize(_BLOCK_HEADER_FORMAT) :]
    n_documents, *expected_size_and_crc = (
        struct.unpack_from(_BLOCK_HEADER_FORMAT, block) if body else [0]
    )
    if expected_size_and_crc != [len(body), zlib.crc32(body)]:
        raise ValueError(f"The block in {location} fails its checksum")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    return documents, range_coder.decode_block(body[documents.nbytes :])
