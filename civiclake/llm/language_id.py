"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For every bit, a naive Bayes classifier over hashed byte
n-grams separates the languages that set the bit from those that clear it. The predicted language is
the one whose codeword has the lowest loss against the predicted bits, with each bit weighted by its
training accuracy for that language. Codewords differ in many bits, so decoding tolerates errors.

Predictions depend only on the text. Training and inference treat each row independently, including
duplicates. Training ignores rows with a null language or no letters.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.texts import Batches, map_batches, map_texts, split_words

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.9
# With the fixed n-gram bucket count, this bounds the size of the collected and broadcast model.
MAX_LANGUAGES = 512

_BUCKET_BITS = 16
# Extract the 2-, 3- and 4-gram from a 4-byte window and hash each with its own odd multiplier.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_BYTES_PER_SLICE = 2**14
# Probability mass spread uniformly over each language's distribution to cover unseen n-grams.
_SMOOTHING = 0.01
# A bit nearly saturates at a mean log odds of 0.5 per n-gram, given well over 30 n-grams.
_STEEPNESS, _DOUBT = 4, 30
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (1 or -1) and bit weights per language, and log odds per n-gram bucket and bit."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    log_odds: np.ndarray


def fit_language_model(train_df: DataFrame) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns in two passes over the data."""
    train_df = train_df.select(F.col("lang").cast("string"), tables.text()).dropna()
    counts = map_batches(
        train_df, _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    counts = tables.stored(
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("n")), "grams"
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel(
            [], np.ones((0, 1)), np.ones((0, 1)), np.zeros((2**_BUCKET_BITS, 1))
        )

    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("place")
    lang_indices, buckets, ngram_counts = (
        counts.select(lang_index, "bucket", "n").toArrow().columns
    )
    frequencies = np.zeros((len(languages), 2**_BUCKET_BITS))
    frequencies[lang_indices.to_numpy(), buckets.to_numpy()] = ngram_counts.to_numpy()
    codewords = make_codewords(len(languages))
    log_odds = _fit_bit_classifiers(frequencies, codewords)
    accuracy = _compute_bit_accuracy(
        train_df.select(lang_index, "text"), codewords, log_odds
    )
    return LanguageModel(
        languages, codewords, accuracy / accuracy.mean(1, keepdims=True), log_odds
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` in [0, 1] and an ``ambiguous`` flag per row.

    The prediction is ``und`` with a score of 0 if the text has no letters or the model is empty.
    """
    log_odds_bc = docs.sparkSession.sparkContext.broadcast(model.log_odds)
    languages = model.languages
    codewords = model.codewords
    bit_weights = model.bit_weights

    def predict_language(text: str) -> tuple[str, float]:
        if not (languages and _has_letter(text)):
            return UNDETERMINED, 0.0
        best, score = decode_bits(
            _predict_bits(text, log_odds_bc.value), codewords, bit_weights
        )
        return languages[best], score

    texts = docs.select(tables.doc_id(), tables.text())
    predictions = map_texts(texts, predict_language, "lang_pred string, score double")
    return predictions.withColumn("ambiguous", F.col("score") < min_confidence)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, or else sample the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            (1, *rest) for rest in itertools.product((1, -1), repeat=n_languages - 1)
        ]
        return np.array(splits[1:] or splits).T
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.resize([1, -1], (n_languages, 1)).repeat(n_bits, axis=1)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def decode_bits(
    bits: np.ndarray, codewords: np.ndarray, weights: np.ndarray
) -> tuple[int, float]:
    """Return the index and softmax score of the codeword with minimum weighted exponential loss."""
    losses = (weights * np.exp(-codewords * bits)).sum(axis=1)
    best = int(losses.argmin())
    return best, float(1 / np.exp(losses[best] - losses).sum())


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the byte n-grams of the lowercased words, one slice at a time."""
    padded = b" %s  " % b" ".join(split_words(text.lower()))
    byte_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    for start in range(0, len(byte_windows), _BYTES_PER_SLICE):
        ngrams = byte_windows[start : start + _BYTES_PER_SLICE].copy() & _NGRAM_MASKS
        yield (ngrams * _NGRAM_MULTIPLIERS >> 32 - _BUCKET_BITS).ravel()


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for buckets in _hash_ngrams(text) if _has_letter(text) else ():
                np.add.at(counts[lang], buckets, 1)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    for lang, histogram in counts.items():
        seen = np.flatnonzero(histogram)
        yield pa.record_batch(
            {"lang": [lang] * len(seen), "bucket": seen, "count": histogram[seen]}
        )


def _fit_bit_classifiers(frequencies: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each bit's log odds, weighting languages equally regardless of training data size."""
    ngram_probs = frequencies / frequencies.sum(axis=1, keepdims=True)
    positive_probs, negative_probs = (
        ngram_probs.T @ (mask / np.maximum(mask.sum(axis=0), 1))
        + _SMOOTHING / ngram_probs.shape[1]
        for mask in (codewords > 0, codewords < 0)
    )
    return np.ascontiguousarray(np.log(positive_probs / negative_probs), np.float32)


def _predict_bits(text: str, log_odds: np.ndarray) -> np.ndarray:
    """Return a soft prediction in [-1, 1] for each bit."""
    total, n_grams = np.zeros(log_odds.shape[1]), 0
    for buckets in _hash_ngrams(text):
        total += np.ones(len(buckets), np.float32) @ log_odds.take(buckets, axis=0)
        n_grams += len(buckets)
    return np.tanh(_STEEPNESS * total / (n_grams + _DOUBT))


def _compute_bit_accuracy(
    train_df: DataFrame, codewords: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the Laplace-smoothed training accuracy for each language and bit."""
    log_odds_bc = train_df.sparkSession.sparkContext.broadcast(log_odds)

    def predict(text: str) -> tuple[list[bool]]:
        return (
            (
                (_predict_bits(text, log_odds_bc.value) > 0).tolist()
                if _has_letter(text)
                else []
            ),
        )

    rates_df = (
        map_texts(train_df, predict, "bits array<boolean>")
        .select("place", F.posexplode("bits").alias("bit", "is_set"))
        .groupBy("place", "bit")
        .agg(F.expr("(count_if(is_set) + 1) / (count(*) + 2)"))
    )
    positive_rates = np.zeros(codewords.shape)
    for lang_index, bit, rate in rates_df.collect():
        positive_rates[lang_index, bit] = rate
    return np.where(codewords > 0, positive_rates, 1 - positive_rates)
