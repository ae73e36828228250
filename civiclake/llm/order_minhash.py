"""Order MinHash sketching and banded alignment for texts represented as word shingle sequences.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019). The alignment uses the bit-parallel diagonal band algorithm from Hyyrö, "A
bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from civiclake.llm.texts import split_normalised_words

# SplitMix64 generator constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_HASH_BATCH_SIZE = 2**18
_NARROW_BAND_MARGIN = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The similarity of two texts is ``1 - edit_distance / max_length`` over their shingle sequences.
    Each of ``n_sketches`` hash functions selects the ``sketch_shingles`` shingles with the smallest
    hashes. Two texts are candidates if any function selects the same shingles in the same order.
    With the defaults, the false negative rate exactly at the threshold is about 1 in 4,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 24
    sketch_shingles: int = 3

    def max_edits(self, n_shingles: int) -> int:
        return math.floor((1 - self.threshold) * n_shingles + 1e-9)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each window of ``shingle_words`` words, or all words at once if there are fewer."""
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = hashes * _STEP + words[offset : offset + len(hashes)]
        return _mix_hash(hashes)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per hash function, combining its min-hash shingles in text order."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        labelled = label_occurrences(shingles)
        n_selected = min(self.sketch_shingles, len(shingles))
        seeds = (
            _mix_hash(np.arange(1, self.n_sketches + 1, dtype=np.uint64) * _STEP) | 1
        )
        seeds_per_batch = max(_HASH_BATCH_SIZE // len(labelled), 1)
        selected_indices = []
        for start in range(0, len(seeds), seeds_per_batch):
            hashes = seeds[start : start + seeds_per_batch, None] * labelled
            selected_indices.append(
                np.sort(hashes.argpartition(n_selected - 1)[:, :n_selected])
            )
        buckets = seeds
        for selected in labelled[np.concatenate(selected_indices)].T:
            buckets = buckets * _STEP + selected
        return buckets.view(np.int64)

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences are within the maximum allowed edit distance."""
        shorter, longer = sorted((first, second), key=len)
        max_distance = self.max_edits(len(longer))
        shared = np.intersect1d(
            *map(label_occurrences, (shorter, longer)), assume_unique=True
        )
        if len(longer) - len(shared) > max_distance:
            return False
        # Any alignment more than max_margin away from the main diagonals exceeds max_distance.
        max_margin = (max_distance - (len(longer) - len(shorter))) // 2
        margin = _NARROW_BAND_MARGIN
        sequences = longer.tolist(), shorter.tolist()
        while (
            banded_edit_distance(*sequences, min(margin, max_margin), max_distance)
            > max_distance
        ):
            if margin >= max_margin:
                return False
            margin *= 16
        return True


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each word, ignoring case and surrounding punctuation."""
    words = split_normalised_words(text)
    return np.fromiter(map(xxhash.xxh32_intdigest, words), "<u4", len(words))


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by mixing each one's occurrence index into its hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    occurrence_index[shingles.argsort(stable=True)] = np.arange(
        len(shingles)
    ) - sorted_shingles.searchsorted(sorted_shingles)
    return shingles ^ _mix_hash(shingles * occurrence_index)


def banded_edit_distance(
    longer: list[int], shorter: list[int], margin: int, max_distance: int
) -> int:
    """Return the edit distance over alignments that stay within ``margin`` of the main diagonals.

    Each column of the band is stored as two bit vectors, ``vp`` and ``vn``, which mark the positive
    and negative vertical deltas. ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero
    diagonal deltas. The loop exits early once the distance exceeds ``max_distance``.
    """
    distance = len(longer) - len(shorter)
    lookahead = distance + margin
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << width - 1
    target_bit = 1 << lookahead
    vp, vn = band_mask >> margin << margin, 0
    # Shingle of the longer sequence -> (column where it last entered the band, its row mask there).
    match_masks = {}
    for column in range(-lookahead, len(shorter)):
        if column + lookahead < len(longer):
            next_shingle = longer[column + lookahead]
            last_column, row_mask = match_masks.get(next_shingle, (column, 0))
            match_masks[next_shingle] = (
                column,
                row_mask >> column - last_column | high_bit,
            )
        if column < 0:
            continue
        last_column, row_mask = match_masks.get(shorter[column], (column, 0))
        matches = row_mask >> column - last_column
        d0 = (((matches & vp) + vp ^ vp) | matches | vn) & band_mask
        if not d0 & target_bit:
            distance += 1
            if distance > max_distance:
                break
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        vp = hn | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return distance


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
