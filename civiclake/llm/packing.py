"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Only documents longer than a sequence are split. The chunks are partitioned into streams, and each
task packs its stream in a single pass with a bounded number of open sequences. Every row is treated
as a document: duplicates are not removed, and rows with a null id are packed like any other.
"""

import itertools
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.texts import Batches, map_batches
from civiclake.llm.tokenizing import SharedEncoder, bytes_per_id, ids_as_bytes

MAX_OPEN_BINS = 2048
# Each stream ends with a partially filled sequence, so longer streams waste less space.
DOCS_PER_STREAM = 16_000

# Best fit wastes the least space when short chunks follow long ones, so each stream is sorted into
# runs of descending length, each with roughly as many chunks as there are open bins.
_RUNS_PER_STREAM = 8
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"


class BinPacker:
    """Best-fit packer with at most ``max_bins`` open bins, indexed by a bitset of free space."""

    def __init__(self, capacity: int, max_bins: int):
        self._capacity, self._limit = capacity, max_bins
        self._free_amounts = 0
        self._bins_by_free = defaultdict(list)
        self._numbers = itertools.count()
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits, or a new one; return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if free_space := self._least_free(length):
            bin_id = self._take(free_space)
        else:
            if self.n_open == self._limit:
                self._take(self._least_free(1))
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _least_free(self, min_space: int) -> int | None:
        fit_mask = self._free_amounts >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_by_free[free_space].pop()
        if not self._bins_by_free[free_space]:
            self._free_amounts ^= 1 << free_space
        self.n_open -= 1
        return bin_id

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_free[free_space].append(bin_id)
        self._free_amounts |= 1 << free_space
        self.n_open += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Chunk documents with ``chunk_documents`` and assign them to sequences as in ``pack_chunks``.

    Token ids dominate the shuffle size, so they are shuffled in as few bytes as the vocabulary
    allows. They are returned as 32-bit integers.
    """
    id_bytes = bytes_per_id(tokenizer_path, end_id)
    n_streams = estimate_stream_count(docs)

    def pack_partition(batches: Batches) -> Batches:
        for packed in _pack_stream(batches, max_tokens, n_streams, open_bins):
            chunks = pa.RecordBatch.from_struct_array(packed["document"])
            token_ids = np.frombuffer(
                b"".join(chunks["ids"].to_pylist()), f"<u{id_bytes}"
            )
            yield (
                chunks.drop_columns("ids")
                .append_column(
                    "ids", ids_as_bytes(token_ids, chunks["length"].to_numpy())
                )
                .append_column("sequence_id", packed["sequence_id"])
                .append_column("offset", packed["offset"])
            )

    compact_chunks = chunk_documents(docs, tokenizer_path, end_id, max_tokens, id_bytes)
    return map_batches(
        _partition_into_streams(compact_chunks, n_streams),
        pack_partition,
        _PACKED_CHUNK_SCHEMA,
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them every ``max_tokens`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (the chunk index), its ``start`` in the
    document, its ``length``, and its ``ids`` as little-endian integers of ``id_bytes`` bytes. An
    empty text produces a single chunk containing only ``end_id``.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids, token_counts = encoder.encode(batch["text"])
            n_chunks = -(-token_counts // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = (
                np.arange(len(row_indices))
                - (n_chunks.cumsum() - n_chunks)[row_indices]
            )
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": ids_as_bytes(token_ids, lengths, id_bytes),
                }
            )

    return map_batches(
        docs.select(tables.doc_id(), tables.text()), chunk_batches, _CHUNK_SCHEMA
    )


def estimate_stream_count(docs: DataFrame) -> int:
    """Estimate the number of packing streams from the document count."""
    return docs.count() // DOCS_PER_STREAM + 1


def pack_chunks(
    chunks: DataFrame, max_tokens: int, n_streams: int, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it."""
    streams = _partition_into_streams(chunks, n_streams)
    pack_partition = partial(
        _pack_stream, max_tokens=max_tokens, n_streams=n_streams, open_bins=open_bins
    )
    schema = streams.selectExpr("document", "0L AS sequence_id", "0L AS offset").schema
    input_cols = [
        F.col("document")[name].alias(name)
        for name in chunks.drop(*schema.names[1:]).columns
    ]
    return map_batches(streams, pack_partition, schema).select(
        *input_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks by sequence into ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _partition_into_streams(chunks: DataFrame, n_streams: int) -> DataFrame:
    """Repartition chunks into streams, sorted deterministically so retries pack identically."""
    return (
        chunks.select(tables.row_as_struct(), F.xxhash64("*").alias("turn"))
        .repartition(n_streams)
        .sortWithinPartitions(
            F.pmod("turn", F.lit(_RUNS_PER_STREAM)), F.desc("document.length"), "turn"
        )
        .select("document", F.spark_partition_id().alias("stream"))
    )


def _pack_stream(
    batches: Batches, max_tokens: int, n_streams: int, open_bins: int
) -> Batches:
    packer = BinPacker(max_tokens, open_bins)
    for batch in batches:
        lengths = batch["document"].field("length").to_pylist()
        bin_ids, offsets = (
            np.array(list(map(packer.place, lengths)), np.int64).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "sequence_id": bin_ids * n_streams + batch["stream"].to_numpy(),
                "offset": offsets,
            }
        )
