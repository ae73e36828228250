"""Tests for cached tokenization, packing and token files against full-text tokenization."""

import functools
import itertools
import json
import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclake.llm import jobs, packing, range_coder, token_files
from civiclake.llm.tokenizing import Encoder, bytes_per_id, resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, read_sample_rows

FRAGMENTS = [*"  \n\t.,'sA1<~é́  　\x85\x01\x1fΣ森🌻", "<|endoftext|>", "\x01 ~"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@functools.cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@functools.cache
def _load_encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def _reference_token_ids(name, text, *end_ids):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids + list(
        end_ids
    )


def _pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def _expected_chunks(rows, max_tokens, end_id=1):
    return [
        (doc_id, chunk_index, chunk_index * max_tokens, len(ids), _pack_token_ids(ids))
        for doc_id, text, *_ in rows
        for all_ids in [_reference_token_ids(jobs.SEQUENCE_TOKENIZER, text, end_id)]
        for chunk_index, ids in enumerate(itertools.batched(all_ids, max_tokens))
    ]


@pytest.mark.parametrize("name", [jobs.FILE_TOKENIZER, jobs.SEQUENCE_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = _load_encoder(name).encode(pa.array(["skipped", *texts])[1:])
    expected = [_reference_token_ids(name, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(_tokenizer(jobs.FILE_TOKENIZER).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(tokenizer_config)).encode(pa.array(["one, two."]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(json.dumps(tokenizer_config)).encode("one, two.").ids
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_packer_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    packer, fill_levels, end_offsets = packing.BinPacker(20, max_open_bins), [], {}
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        if best_fill or len(fill_levels) == max_open_bins:
            fill_levels.remove(best_fill or max(fill_levels))
        fill_levels += [best_fill + length] * (best_fill + length < 20)
        bin_id, offset = packer.place(length)
        assert offset == best_fill == end_offsets.get(bin_id, 0)
        assert packer.n_open == len(fill_levels) <= max_open_bins
        end_offsets[bin_id] = offset + length


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_data, data_dir):
    packed_rows = (
        jobs.packed_sequences(spark, data_dir).sort("sequence_id", "offset").collect()
    )
    expected = _expected_chunks(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_data)], 4096
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    end_offsets = {}
    for row in packed_rows:
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert max(end_offsets.values()) == 4096
    assert len(end_offsets) <= math.ceil(1.01 * sum(end_offsets.values()) / 4096)


def test_assembles_sequences_from_edge_case_rows_across_streams(odd_docs):
    chunks_df = packing.chunk_documents(
        odd_docs, resolve_tokenizer_path(jobs.SEQUENCE_TOKENIZER), 1, 1000
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "0 AS offset"), 1000, 3, open_bins=2
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.n_tokens <= 4000 for row in sequences.values())
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_rows_equal(unpacked_chunks, _expected_chunks(EDGE_CASE_ROWS, 1000))


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (2**16 - 1, 2), (2**16, 4)])
def test_compact_token_id_encoding_is_lossless(odd_docs, end_id, id_bytes):
    tokenizer_path = resolve_tokenizer_path(jobs.SEQUENCE_TOKENIZER)
    assert bytes_per_id(tokenizer_path, end_id) == id_bytes
    packed_rows = packing.pack_documents(
        odd_docs, tokenizer_path, end_id, 1000
    ).collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows], _expected_chunks(EDGE_CASE_ROWS, 1000, end_id)
    )
    end_offsets = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets.get(row.sequence_id, 0)
        end_offsets[row.sequence_id] = row.offset + row.length
    assert max(end_offsets.values()) == 1000


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [range_coder.MAX_ID] * 401,
        np.random.default_rng(0).integers(0, range_coder.MAX_ID, 400_000),
        np.random.default_rng(0).zipf(1.3, 123_457) % 50_000,
    ],
    ids=["single", "constant", "uniform", "skewed"],
)
def test_range_coder_block_round_trips(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(range_coder.decode_block(range_coder.encode_block(ids)), ids)


@pytest.mark.parametrize("order", [1, 2])
def test_range_coder_compresses_ids_predictable_from_context(order):
    ids = [1, 1]
    while len(ids) < 100_000:
        ids.append((3 * ids[-1] + 1 + (order - 1) * ids[-2]) % 101)
    bits_per_id = 8 * len(range_coder.encode_block(np.array(ids, np.uint32))) / len(ids)
    assert bits_per_id < 0.25 * math.log2(len(set(ids)))


def _expected_file_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [_reference_token_ids(jobs.FILE_TOKENIZER, row[1], 0) for row in sorted_rows]
    start_offsets = itertools.accumulate(map(len, ids), initial=0)
    return list(
        zip(
            (row[0] for row in sorted_rows),
            start_offsets,
            map(len, ids),
            map(_pack_token_ids, ids),
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sample_round_trips_across_multiple_files_and_blocks(
    spark, sample_data, data_dir, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    expected = _expected_file_rows(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_data)]
    )
    result_df = jobs.encoded_documents(spark, data_dir)
    assert_rows_equal(result_df, [(*row[:3], zlib.crc32(row[3])) for row in expected])


def test_edge_case_rows_round_trip_and_corruption_is_detected(
    spark, odd_docs, tmp_path
):
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        odd_docs, str(output_dir), resolve_tokenizer_path(jobs.FILE_TOKENIZER), 0
    )
    assert_rows_equal(
        token_files.read_token_files(spark, str(output_dir)),
        _expected_file_rows(EDGE_CASE_ROWS),
    )

    # Flip one bit to simulate corruption.
    largest_file = max(output_dir.glob("*.tok"), key=lambda path: path.stat().st_size)
    content = bytearray(largest_file.read_bytes())
    content[-20] ^= 1
    largest_file.write_bytes(content)
    with pytest.raises(
        Exception, match=f"{largest_file.name} at byte .* fails its checksum"
    ):
        token_files.read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert packing.pack_chunks(
        jobs.chunk_standard_documents(no_docs), 4096, 1
    ).isEmpty()
    assert jobs.pack_standard_sequences(no_docs).isEmpty()
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        no_docs, output_dir, resolve_tokenizer_path(jobs.FILE_TOKENIZER), 0
    )
    assert token_files.read_token_files(spark, output_dir).isEmpty()
