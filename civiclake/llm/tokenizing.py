"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once.

Byte-pair merging dominates the cost of tokenization, and most words are repeats. Texts are
therefore pre-tokenized at boundaries where the tokenizer would split them anyway, and each worker
caches the token ids per word. The output is identical to encoding whole texts.
"""

import itertools
import json
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 64
# Delimits the words in one tokenizer call. No word can contain it, as texts are split at its space.
_SEPARATOR = "\x01 ~"
# The only split pattern, besides the byte-level default, for which pre-tokenizing is known to be safe.
_WORD_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Possible UTF-8 lead bytes of a control or whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors, where each worker caches one ``Encoder``."""

    def __init__(self, spark: SparkSession, path: str, eos_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end_id = eos_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with EOS after each text, and the token count per text."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, counts = state["encoder"].encode(texts)
        return np.insert(ids, counts.cumsum(), self._end_id), counts + 1


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(definition))
        if self._is_wordwise:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._known = _empty_word_cache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self._is_wordwise:
            ids = pa.array(
                map(self._encode_whole, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), np.diff(ids.offsets).astype(np.int64)
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        counts = np.diff(ids.offsets.to_numpy()[word_offsets])
        return ids.flatten().to_numpy(), counts.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding cache misses. A full cache is cleared."""
        if self._known.get_total_buffer_size() > _CACHE_BYTES:
            self._known = _empty_word_cache()
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        return ids.take(
            pc.inverse_permutation(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_words(self, words: Iterable[str]) -> pa.ListArray:
        inputs = (
            _SEPARATOR.join((*batch, ""))
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(map(self._encode_whole, inputs)), np.uint32
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def bytes_per_id(tokenizer_path: str, eos_id: int) -> int:
    """Return the byte width of the smallest unsigned integer that fits all token ids and EOS."""
    ids = Tokenizer.from_file(tokenizer_path).get_vocab().values()
    return np.min_scalar_type(max([eos_id, *ids])).itemsize


def ids_as_bytes(ids: np.ndarray, counts: np.ndarray, id_bytes: int = 4) -> pa.Array:
    """Split ``ids`` by ``counts`` and serialize each sequence as little-endian unsigned integers."""
    buffers = [
        np.append(0, counts.cumsum() * id_bytes),
        np.ascontiguousarray(ids, f"<u{id_bytes}"),
    ]
    sequences = pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    )
    return sequences.cast(pa.binary())


def _empty_word_cache() -> pa.Table:
    return pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())}).empty_table()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (zero-copy) and return the words with each text's offsets into them.

    Splits before a space that precedes a word, and between a letter and a comma or full stop.
    Does not split at a space before ``<``, which may start a special token.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data[int(text_offsets[0]) : int(text_offsets[-1])]
    text_offsets = text_offsets - text_offsets[0]
    utf8_bytes = np.frombuffer(data, np.uint8)
    can_start_word = np.ones(256, bool)
    can_start_word[[*_WHITESPACE_LEAD_BYTES, ord("<")]] = False

    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    space_indices = np.flatnonzero(utf8_bytes[:-1] == ord(" "))
    is_boundary[space_indices] = can_start_word[utf8_bytes[space_indices + 1]]
    is_letter = (utf8_bytes[:-1] | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter & (
        (utf8_bytes[1:] == ord(",")) | (utf8_bytes[1:] == ord("."))
    )
    # Don't split at a trailing space: the word after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _is_wordwise(definition: dict) -> bool:
    """Return whether the tokenizer encodes the words from ``_pretokenize`` independently."""

    def get_steps(component: str) -> list[dict]:
        step = definition[component]
        return step.get(f"{component.replace('_', '')}s", [step]) if step else []

    match get_steps("pre_tokenizer"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            splits_at_boundaries = not get_steps("normalizer")
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_SPLIT
        ):
            splits_at_boundaries = all(
                step in _WORDWISE_NORMALIZERS for step in get_steps("normalizer")
            )
        case _:
            splits_at_boundaries = False
    preserves_added_tokens = all(
        token["content"].startswith("<")
        and not set(token["content"]) & set(" ,.")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        splits_at_boundaries
        and preserves_added_tokens
        and not definition["model"].get("dropout")
    )
