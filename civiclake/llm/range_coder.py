"""An adaptive, context-mixing range coder for one block of token ids.

Three models predict each id. Order 0 counts the ids seen so far. Orders 1 and 2 store the id that
usually follows the previous one or two ids. Their predictions are mixed with weights learned from
how often each was correct in the same mixer context. All state is reset for every block and only
integer arithmetic is used, so each block can be decoded independently on any platform.

A block is split into lanes of consecutive ids. Each lane has its own coder, but the lanes share
the models and advance in lockstep, so one vectorized NumPy step codes thousands of ids.

An encoded block consists of a header, a zlib-compressed table of the distinct ids and each lane's
code word count, and the lanes' 32-bit code words. The header holds the CRC-32 of the ids.
"""

import struct
import zlib

import numpy as np

MAX_ID = 2**19 - 1

# Header fields: id count, distinct id count, table size in bytes, checksum.
_HEADER_FORMAT = "<4I"
_IDS_PER_LANE = 400
_MAX_LANES = 8192
# A coder's range has 62 bits. Below 30 bits, it is renormalized by shifting out one code word.
_RANGE_BITS = 62
_LEAST_RANGE_BITS = 30
_WORD_BITS = 32
_WEIGHT_BITS = 7
# The three orders' weights are packed into one integer, since lookups dominate the cost of a step.
_WEIGHT_SHIFTS = np.array([[0], [8], [16]], np.int32)
_ORDER_2_SLOTS = 2**16
_STEPS_PER_REFRESH = 32


def encode_block(token_ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each at most ``MAX_ID``."""
    if token_ids.max() > MAX_ID:
        raise ValueError(f"Token ids go up to {MAX_ID}, not {token_ids.max()}")
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    n_lanes, n_steps = _compute_lane_layout(len(token_ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(token_ids)] = (is_present.cumsum(dtype=np.int32) - 1).take(token_ids)

    model = _ContextModel(len(alphabet), n_lanes)
    encoder = _RangeEncoder(n_lanes, n_steps)
    for step_symbols in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        model.predict()
        encoder.narrow(*model.observe(step_symbols), model.total_bits)
    words, words_per_lane = encoder.finish()

    table = np.concatenate([np.diff(alphabet, prepend=0), words_per_lane])
    table = zlib.compress(table.astype("<u4").tobytes())
    header = struct.pack(
        _HEADER_FORMAT, len(token_ids), len(alphabet), len(table), _checksum(token_ids)
    )
    return header + table + words.astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, raising ``ValueError`` on a checksum mismatch."""
    n_ids, n_symbols, table_size, checksum = struct.unpack_from(_HEADER_FORMAT, block)
    words_start = struct.calcsize(_HEADER_FORMAT) + table_size
    table = np.frombuffer(
        zlib.decompress(block[words_start - table_size : words_start]), "<u4"
    )
    n_lanes, n_steps = _compute_lane_layout(n_ids)

    model = _ContextModel(n_symbols, n_lanes)
    decoder = _RangeDecoder(
        np.frombuffer(block, "<u4", offset=words_start), table[n_symbols:]
    )
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        step_symbols[:] = model.symbols_at(decoder.points(model.total_bits))
        decoder.narrow(*model.observe(step_symbols))

    token_ids = (
        table[:n_symbols].cumsum(dtype=np.uint32).take(symbols.T.ravel()[:n_ids])
    )
    if _checksum(token_ids) != checksum:
        raise ValueError("The decoded ids fail their checksum")
    return token_ids


def _compute_lane_layout(n_ids: int) -> tuple[int, int]:
    n_lanes = min(n_ids // _IDS_PER_LANE + 1, _MAX_LANES)
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(token_ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(token_ids, "<u4"))


class _ContextModel:
    """The mixture distribution of each lane's next symbol, as intervals of ``2 ** total_bits``.

    A symbol's interval width is its weighted order-0 frequency, plus the full weight of each
    higher-order model that predicts it. Two-row arrays hold the order-1 and order-2 values.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = max(16, n_symbols.bit_length() + 4)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # One entry per context: predicted symbol * 4 + confidence (0 to 3).
        self._memory = np.zeros(n_symbols + _ORDER_2_SLOTS, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        # One row per mixer context (both confidences, and whether the predictions agree): counts
        # of how often neither prediction, only order 1, only order 2 or both were correct.
        self._outcomes = np.tile(np.array([4, 1, 1, 0]), (32, 1))
        self._unlearned, self._n_steps = [], 0
        self._refresh()

    def predict(self) -> None:
        entries = self._memory.take(self._contexts)
        predictions, confidences = self._guesses, self._confidences = (
            entries >> 2,
            entries & 3,
        )
        self._situations = (
            confidences[0] * 8 + confidences[1] * 2 + (predictions[0] == predictions[1])
        )
        weights = self._mixes.take(self._situations) >> _WEIGHT_SHIFTS & 0xFF
        self._weight, self._masses = weights[0], weights[1:] << self._frequency_bits

    def symbols_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given cumulative frequencies.

        Subtracting the higher-order mass below each value maps it onto the order-0 distribution.
        """
        if self._symbol_at is None:
            self._symbol_at = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._widths
            )
        starts = self._starts.take(self._guesses) * self._weight
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += self._masses[1] * ~in_order
        starts[1] += self._masses[0] * in_order
        mass_below = np.minimum(np.maximum(cum_freqs - starts, 0), self._masses)
        return self._symbol_at.take(
            (cum_freqs - mass_below[0] - mass_below[1]) // self._weight
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return the symbols' pre-update interval starts and widths."""
        hits = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        mass_within = self._masses * hits
        indices = symbols.astype(np.intp)
        starts, widths = self._intervals.take(indices, axis=0).T
        starts = starts * self._weight + mass_below[0] + mass_below[1]
        widths = widths * self._weight + mass_within[0] + mass_within[1]
        self._learn(symbols, indices, hits)
        return starts, widths

    def _learn(
        self, symbols: np.ndarray, indices: np.ndarray, hits: np.ndarray
    ) -> None:
        """Raise confidence on a hit; on a miss, lower it or, if zero, replace the prediction."""
        hits = hits.astype(np.int32)
        confidences = np.minimum(self._confidences + hits + hits - 1, 3)
        replace_mask = confidences >> 31
        predictions = self._guesses ^ ((self._guesses ^ symbols) & replace_mask)
        # When several lanes share a context, the last write wins.
        self._memory[self._contexts.ravel()] = (
            predictions * 4 + confidences - replace_mask
        ).ravel()
        bigram_hashes = (self._contexts[0] * 40503 + indices) & (_ORDER_2_SLOTS - 1)
        self._contexts[0], self._contexts[1] = indices, bigram_hashes + len(
            self._counts
        )

        self._unlearned.append((indices, self._situations * 4 + hits[0] + hits[1] * 2))
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_REFRESH == 0 or self._n_steps.bit_count() == 1:
            seen_symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(seen_symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearned = []
            self._refresh()

    def _refresh(self) -> None:
        """Recompute order-0 intervals from the counts, and mixing weights from the outcomes."""
        remaining_mass = 2**self._frequency_bits - len(self._counts)
        self._widths = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = self._widths.cumsum(dtype=np.int32) - self._widths
        self._intervals = np.column_stack([self._starts, self._widths])
        self._symbol_at = None

        _, order1_hits, order2_hits, both_hits = self._outcomes.T
        total_weight = 2**_WEIGHT_BITS
        weights = (
            np.array([order1_hits, order2_hits + both_hits])
            * (total_weight - 1)
            // self._outcomes.sum(axis=1)
        )
        weights = np.array([total_weight - weights.sum(axis=0), *weights])
        self._mixes = (weights << _WEIGHT_SHIFTS).sum(axis=0, dtype=np.int32)


class _RangeEncoder:
    """One range encoder per lane. Carries stay in each code word's high bits until ``finish``."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.int64)
        self._range = np.full(n_lanes, 2**_RANGE_BITS)
        self._words = np.empty((n_steps + 1, n_lanes), np.int64)
        self._n_words = np.zeros(n_lanes, np.int64)

    def narrow(self, starts: np.ndarray, widths: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        self._low += unit * starts
        self._range = unit * widths
        self._shift_out(np.flatnonzero(self._range < 2**_LEAST_RANGE_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders and return all code words in lane order, and the count per lane."""
        # Round up so that one final word, padded with zeros, falls within the range.
        self._low += 2**_LEAST_RANGE_BITS - 1
        self._shift_out(np.arange(len(self._low)))
        words_by_lane = self._words[: self._n_words.max()].T
        words = words_by_lane[
            np.arange(words_by_lane.shape[1]) < self._n_words[:, None]
        ]
        while (carry_indices := np.flatnonzero(words >> _WORD_BITS)).size:
            words[carry_indices] -= 2**_WORD_BITS
            words[carry_indices - 1] += 1
        return words, self._n_words

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._n_words[lanes]
        self._words.put(positions * len(self._low) + lanes, low >> _LEAST_RANGE_BITS)
        self._n_words[lanes] = positions + 1
        self._low[lanes] = (low & (2**_LEAST_RANGE_BITS - 1)) << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _RangeDecoder:
    """One range decoder per lane, tracking the code value's offset from the range's lower bound."""

    def __init__(self, words: np.ndarray, words_per_lane: np.ndarray):
        lane_ends = words_per_lane.cumsum(dtype=np.int64)
        padded = np.insert(words.astype(np.int64), lane_ends.repeat(2), 0)
        lane_starts = lane_ends - words_per_lane + 2 * np.arange(len(lane_ends))
        # The range is two bits narrower than two words, so each refill spans two adjacent words.
        self._incoming = (padded[:-1] & 3) << _LEAST_RANGE_BITS | padded[1:] >> 2
        self._code = (
            padded[lane_starts] << _LEAST_RANGE_BITS | padded[lane_starts + 1] >> 2
        )
        self._next = lane_starts + 1
        self._range = np.full(len(lane_ends), 2**_RANGE_BITS)

    def points(self, total_bits: int) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._code.view(np.uint64) // self._unit.view(np.uint64)).astype(
            np.int32
        )

    def narrow(self, starts: np.ndarray, widths: np.ndarray) -> None:
        self._code -= self._unit * starts
        self._range = self._unit * widths
        lanes = np.flatnonzero(self._range < 2**_LEAST_RANGE_BITS)
        positions = self._next[lanes]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._incoming[positions]
        self._next[lanes] = positions + 1
        self._range[lanes] <<= _WORD_BITS
