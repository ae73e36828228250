"""Compression-based toxicity classification.

Two zstandard dictionaries are trained, one from toxic documents and one from non-toxic ones. Each
window of a text is compressed with both. A window is suspect if the toxic dictionary saves enough
bytes, and a text is toxic if it has enough suspect windows. Both thresholds are calibrated on all
examples. A window is one word plus its surrounding whitespace: an insult saves only a few bytes,
which would be lost in the noise of random matches in a longer window. Identical windows count at
most twice, so a repeated insult adds signal but a frequent random match does not accumulate. In
scripts written without spaces, each character bigram counts as a word.

A toxic document is mostly non-toxic text, so dictionaries of each class's most frequent content
would differ mainly by chance. They are therefore trained contrastively. The toxic dictionary holds
the windows that distinguish toxic documents. The non-toxic (``ordinary``) dictionary holds the
substrings of non-toxic text that also match the toxic one, which cancels out those matches.

Scores depend only on the text. Rows are scored independently, duplicates included; an empty text
has no windows. Unless both classes have examples, nothing is learned and no text is flagged.
"""

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.sieve import IdBitmapFilter
from civiclake.llm.texts import map_texts, split_normalised_words

DICTIONARY_ENTRIES = 8192

# With this gap around each word, the shortest match covers a word's first or last three bytes.
_GAP, _MIN_MATCH = b"   ", 6
# Makes every window compressible, so its compressed size reflects small matches as well as large ones.
_PADDING = b"\x01" * 32
# Candidate thresholds, in bytes saved, for a suspect window. A 1-byte saving may be just rounding.
_SAVINGS_THRESHOLDS = (2, 3, 4, 5, 6)
_WINDOW_CACHE_SIZE = 400_000
# Thai, Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED_RUN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)

_STEM_LETTERS, _MAX_WORD_BYTES = range(4, 9), 40
_MIN_TOXIC_SHARE = 0.6
_MARKERS_PER_EXAMPLE, _WEAKEST_MARKER = 8, 1 / 16
_MAX_MIN_SUPPORT = 32


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and the calibrated byte-saving and window-count thresholds."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    min_saving: int
    min_windows: int


def extract_labelled_words(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ``toxic`` flag and ``words`` of each labelled document, one row per label.

    Few documents are labelled, so a bitmap filter drops most unlabelled ones, and the remaining
    texts are reduced to the words used for scoring before the shuffle.
    """
    labels_df = labels_df.select(
        tables.doc_id(), F.col("toxic").cast("boolean")
    ).dropna()
    candidates_df = IdBitmapFilter(labels_df).suspects(
        docs_df.select(tables.doc_id(), tables.text())
    )
    words_df = map_texts(
        candidates_df,
        lambda text: (b" ".join(_words_with_repeats(text)),),
        "words string",
    )
    return words_df.join(labels_df, "doc_id").select("toxic", "words")


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    dictionary_entries: int = DICTIONARY_ENTRIES,
) -> ToxicityModel:
    """Train and calibrate a model on all documents whose ``doc_id`` has a ``toxic`` label.

    Each dictionary keeps its ``dictionary_entries`` most frequent entries, bounding the model size.
    """
    examples_df = tables.materialize_with_row_id(
        extract_labelled_words(docs_df, labels_df), "toxicity-examples"
    )
    words_df = examples_df.selectExpr(
        "row_id", "toxic", "explode(array_distinct(split(words, ' '))) AS word"
    ).filter(f"octet_length(word) BETWEEN 1 AND {_MAX_WORD_BYTES}")
    word_counts_df = words_df.groupBy("word").agg(
        F.expr("count_if(toxic) AS n_toxic"), F.expr("count(*) AS n_examples")
    )
    word_counts_df = tables.stored(word_counts_df, "word-counts")

    markers = _find_toxic_markers(
        words_df.filter("toxic"), word_counts_df, dictionary_entries
    )
    toxic_dict = _build_dictionary([_GAP + marker + _GAP for marker in markers])
    benign_dict = _build_dictionary(
        _find_benign_overlaps(word_counts_df, markers, dictionary_entries)
    )

    texts_df = examples_df.selectExpr("toxic", "words AS text")
    window_counts_df = _count_suspect_windows(texts_df, toxic_dict, benign_dict)
    by_saving_df = window_counts_df.select(
        "toxic", F.explode("windows").alias("saving", "n_windows")
    )
    histogram = by_saving_df.groupBy("saving", "n_windows", "toxic").count().collect()
    return ToxicityModel(toxic_dict, benign_dict, *calibrate_thresholds(histogram))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``n_suspect_windows`` per row."""
    texts_df = docs_df.select(tables.doc_id(), tables.text())
    window_counts_df = _count_suspect_windows(
        texts_df, model.toxic_dictionary, model.ordinary_dictionary
    )
    n_windows = F.col("windows")[model.min_saving]
    score = 1 / (1 + F.exp(2 * (model.min_windows - 0.5 - n_windows)))
    return window_counts_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        n_windows.alias("n_suspect_windows"),
    )


def calibrate_thresholds(
    histogram: Sequence[tuple[int, int, bool, int]],
) -> tuple[int, int]:
    """Return the lowest ``(min_saving, min_windows)`` that minimises misclassified examples.

    Each histogram row is (saving threshold, windows reaching it, toxic label, example count).
    """

    def count_errors(thresholds: tuple[int, int]) -> int:
        min_saving, min_windows = thresholds
        return sum(
            n_examples
            for saving, n_windows, is_toxic, n_examples in histogram
            if saving == min_saving and (n_windows >= min_windows) != is_toxic
        )

    candidates = sorted(
        {(saving, n_windows + 1) for saving, n_windows, _, _ in histogram}
    )
    return min(candidates, key=count_errors, default=(_SAVINGS_THRESHOLDS[0], 1))


def _words_with_repeats(text: str) -> list[bytes]:
    """Return the normalised words of a text, keeping at most two occurrences of each."""
    counts = Counter(
        split_normalised_words(
            text if text.isascii() else _UNSPACED_RUN.sub(_to_char_bigrams, text)
        )
    )
    return [*counts, *(word for word, count in counts.items() if count > 1)]


def _to_char_bigrams(run: re.Match[str]) -> str:
    bigrams = " ".join(map("".join, itertools.pairwise(run[0])))
    return f" {bigrams or run[0]} "


def _find_toxic_markers(
    toxic_words_df: DataFrame, word_counts_df: DataFrame, limit: int
) -> list[bytes]:
    """Return the words most indicative of toxic examples, most frequent first.

    A mostly toxic word's support is the highest toxic example count among its stems, so rare
    variants of an insult qualify. Any rare word in a heavily duplicated toxic document also looks
    toxic, so each example contributes only its top few words by support.
    """
    stems = F.array_distinct(
        F.array("word", *(F.left("word", F.lit(n)) for n in _STEM_LETTERS))
    )
    stemmed_df = word_counts_df.withColumn("stem", F.explode(stems))
    stem_counts_df = stemmed_df.groupBy("stem").agg(
        F.expr("sum(n_toxic) AS n_toxic"), F.expr("sum(n_examples) AS n_examples")
    )
    stem_counts_df = tables.stored(
        stem_counts_df.filter("n_examples > 1"), "stem-counts"
    )
    is_mostly_toxic = f"n_toxic >= {_MIN_TOXIC_SHARE} * n_examples"
    toxic_stems_df = stem_counts_df.filter(
        f"{is_mostly_toxic} AND n_toxic >= {_compute_min_support(stem_counts_df)}"
    )
    candidates_df = (
        stemmed_df.filter(is_mostly_toxic)
        .join(toxic_stems_df.selectExpr("stem", "n_toxic AS support"), "stem")
        .groupBy("word")
        .agg(F.max("support").alias("support"))
    )
    support_window = Window.partitionBy("row_id").orderBy(F.desc("support"), "word")
    top_words_df = (
        toxic_words_df.join(tables.stored(candidates_df, "suspect-words"), "word")
        .withColumn("place", F.row_number().over(support_window))
        .withColumn("best", F.first("support").over(support_window))
        .filter(
            f"place <= {_MARKERS_PER_EXAMPLE} AND support >= {_WEAKEST_MARKER} * best"
        )
    )
    return _most_common(
        top_words_df.groupBy(F.expr("binary(word) AS entry")).count(), limit
    )


def _compute_min_support(stem_counts_df: DataFrame) -> int:
    """Return the minimum toxic example count that stems are unlikely to reach by chance."""
    histogram = (
        stem_counts_df.groupBy(
            F.least("n_examples", F.lit(_MAX_MIN_SUPPORT)).alias("n")
        )
        .agg(
            *map(
                F.expr,
                ("count(*) stems", "sum(n_toxic) toxic", "sum(n_examples) total"),
            )
        )
        .collect()
    )
    n_toxic = sum(row.toxic for row in histogram)
    total = sum(row.total for row in histogram)
    if n_toxic == total:
        return total + 1
    for support in range(2, _MAX_MIN_SUPPORT):
        if (
            sum(row.stems for row in histogram if row.n >= support)
            * (n_toxic / total) ** support
            < 1
        ):
            return support
    return _MAX_MIN_SUPPORT


def _find_benign_overlaps(
    word_counts_df: DataFrame, markers: list[bytes], limit: int
) -> list[bytes]:
    """Return the substrings that non-marker words in non-toxic examples share with marker windows."""
    marker_substrings = {
        window[start:end]
        for window in (_GAP + marker + _GAP for marker in markers)
        for start in range(len(window))
        for end in range(start + _MIN_MATCH, len(window) + 1)
    }

    def iter_maximal_matches(window: bytes) -> Iterator[bytes]:
        last_end = 0
        for start in range(len(window) - _MIN_MATCH + 1):
            if window[start : (end := start + _MIN_MATCH)] in marker_substrings:
                while (
                    end < len(window) and window[start : end + 1] in marker_substrings
                ):
                    end += 1
                if end > last_end:
                    yield window[start : (last_end := end)]

    def find_overlaps(word: str) -> tuple[list[bytes]]:
        window = _GAP + word.encode() + _GAP
        return (
            [] if window in marker_substrings else list(iter_maximal_matches(window)),
        )

    benign_words_df = word_counts_df.selectExpr(
        "n_examples - n_toxic AS n", "word AS text"
    ).filter("n > 0")
    overlaps_df = map_texts(benign_words_df, find_overlaps, "stretches array<binary>")
    entries_df = overlaps_df.select("n", F.explode("stretches").alias("entry"))
    return _most_common(
        entries_df.groupBy("entry").agg(F.sum("n").alias("count")), limit
    )


def _most_common(counts_df: DataFrame, limit: int) -> list[bytes]:
    return [
        bytes(row.entry)
        for row in counts_df.orderBy(F.desc("count"), "entry").take(limit)
    ]


def _build_dictionary(entries: list[bytes]) -> bytes:
    """Concatenate entries in reverse order, since matches near a dictionary's end are cheapest."""
    return b"\0".join([bytes(8), *reversed(entries), bytes(8)])


class _CompressionSavings(dict):
    """Lazily populated cache of the bytes that the toxic dictionary saves on each word's window."""

    def __init__(self, toxic_dict: bytes, benign_dict: bytes):
        super().__init__()
        # A deep search finds the longest match even when many entries share a prefix.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=_MIN_MATCH,
            search_log=9,
            hash_log=14,
            chain_log=16,
        )
        self._as_toxic, self._as_ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=parameters,
            ).compress
            for content in (toxic_dict, benign_dict)
        )

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        window = _GAP.join((b"\x01", word, _PADDING))
        saving = len(self._as_ordinary(window)) - len(self._as_toxic(window))
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = saving
        return saving


def _count_suspect_windows(
    df: DataFrame, toxic_dict: bytes, benign_dict: bytes
) -> DataFrame:
    """Replace ``text`` with ``windows``, a map from saving threshold to suspect window count."""
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        {"dictionaries": (toxic_dict, benign_dict)}
    )

    def count_windows(text: str) -> tuple[list[tuple[int, int]]]:
        # Workers reuse broadcast values across tasks, so the savings cache persists too.
        state = broadcast_state.value
        if "savings" not in state:
            state["savings"] = _CompressionSavings(*state["dictionaries"])
        savings = map(state["savings"].__getitem__, _words_with_repeats(text))
        candidates = [saving for saving in savings if saving >= _SAVINGS_THRESHOLDS[0]]
        return (
            [
                (threshold, sum(saving >= threshold for saving in candidates))
                for threshold in _SAVINGS_THRESHOLDS
            ],
        )

    return map_texts(df, count_windows, "windows map<int, bigint>")
