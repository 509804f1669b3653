"""Compress blocks of token ids with an adaptive context-mixing range coder.

The probability of an id is a mixture of three predictions: its frequency so far (order 0), and the ids that
tend to follow the previous id (order 1) and the previous two (order 2). The mixture weights are learned from
the hit rate of these predictions at their current confidence. Every block starts from an empty model.

A block is split into lanes of consecutive ids. Each lane has its own 64-bit coder. All lanes share the model
and advance in lockstep, so that each NumPy operation is vectorized over thousands of ids.

    magic | CRC-32 of the rest | id count | CRC-32 of the ids | alphabet size | table bytes |
    deflated table: the alphabet, then each lane's word count | the lanes' words

Every field is a little-endian unsigned 32-bit integer, or an array of them.
"""

import struct
import zlib

import numpy as np

from paged_events.llm.arrays import factorize, lengths_to_offsets

MAGIC = b"CMR1"

_HEADER = struct.Struct("<4I")
# Not a power of two, which would cause cache conflict misses when transposing lanes into steps.
_IDS_PER_LANE = 1000
_STEPS_PER_REFRESH = 128
_WEIGHT_BITS = 9
_SYMBOL_BITS = 22
_CONFIDENCE_LEVELS = 16
_ORDER_2_BITS = 17
_WORD_BITS = np.uint64(32)
_WORD_BASE = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block fails format or checksum validation."""


def compress(ids: np.ndarray) -> bytes:
    """Compress 32-bit ``ids`` into one block. A block supports up to about four million distinct ids."""
    ids = ids.astype("<u4")
    symbols, alphabet = factorize(ids)
    if len(alphabet) >= 1 << _SYMBOL_BITS:
        raise ValueError("too many distinct ids for one block")
    num_lanes, steps = _lane_shape(len(ids))
    by_step = (
        np.pad(symbols.astype(np.int32), (0, num_lanes * steps - len(ids)))
        .reshape(num_lanes, steps)
        .T.copy()
    )
    model = _Model(len(alphabet), num_lanes)
    encoder = _Encoder(num_lanes, steps)
    for row in by_step:
        step_symbols = row.astype(np.int64)
        model.predict()
        encoder.put(*model.learn(step_symbols), model.total_bits)
    words, word_counts = encoder.finish()
    table = zlib.compress(
        np.concatenate([alphabet.to_numpy(), word_counts]).astype("<u4")
    )
    body = (
        _HEADER.pack(len(ids), zlib.crc32(ids), len(alphabet), len(table))
        + table
        + words.astype("<u4").tobytes()
    )
    return MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises CorruptBlockError if the magic bytes or either checksum do not match."""
    body = block[8:]
    if block[:8] != MAGIC + struct.pack("<I", zlib.crc32(body)):
        raise CorruptBlockError("the block is damaged or of another format")
    num_ids, checksum, alphabet_size, table_bytes = _HEADER.unpack_from(body)
    table = np.frombuffer(
        zlib.decompress(body[_HEADER.size : _HEADER.size + table_bytes]), "<u4"
    )
    num_lanes, steps = _lane_shape(num_ids)
    model = _Model(alphabet_size, num_lanes)
    decoder = _Decoder(
        np.frombuffer(body[_HEADER.size + table_bytes :], "<u4"), table[alphabet_size:]
    )
    by_step = np.empty((steps, num_lanes), "<u4")
    for row in by_step:
        model.predict()
        step_symbols = model.symbols_at(decoder.peek(model.total_bits))
        decoder.skip(*model.learn(step_symbols))
        row[:] = table.take(step_symbols)
    ids = by_step.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids differ from those that were written")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // max(num_lanes, 1))


class _SuccessorTable:
    """Tracks the likely next symbol per context. A miss lowers the confidence, and at zero the symbol is replaced."""

    _NEXT_CONFIDENCE = (
        np.clip(
            np.arange(_CONFIDENCE_LEVELS)[:, None] + [-1, 2], 0, _CONFIDENCE_LEVELS - 1
        ).ravel()
        << _SYMBOL_BITS
    )

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int64)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts = contexts
        self.guess, self.confidence = (
            entries & (1 << _SYMBOL_BITS) - 1,
            entries >> _SYMBOL_BITS,
        )

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the table and return a mask of correct predictions. If lanes share a context, the last write wins."""
        hit = self.guess == symbols
        next_guess = self.guess + (symbols - self.guess) * (self.confidence == 0)
        self._entries.put(
            self._contexts,
            self._NEXT_CONFIDENCE.take(2 * self.confidence + hit) | next_guess,
        )
        return hit


class _Model:
    """Distributes a probability mass of ``2 ** total_bits`` over the symbols per lane, using only integer arithmetic."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._frequency_bits = min(alphabet_size.bit_length() + 5, _SYMBOL_BITS + 1)
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._one = _SuccessorTable(alphabet_size)
        self._two = _SuccessorTable(1 << _ORDER_2_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._symbol_counts = np.zeros(alphabet_size, np.int64)
        # Hit counts for each order, per mixing context (both confidences, and whether the predictions agree).
        self._outcome_counts = np.ones((2 * _CONFIDENCE_LEVELS**2, 3), np.int64)
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Compute the mixture distribution for each lane's next symbol."""
        order1, order2 = self._one, self._two
        order1.predict(self._last)
        order2.predict(
            (self._last * 0x9E3779B1 + self._before_last * 0x85EBCA6B) >> 14
            & (1 << _ORDER_2_BITS) - 1
        )
        self._situation = 2 * (
            order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        ) + (order1.guess == order2.guess)
        self._scale, self._mass_one, self._mass_two = (
            weights.take(self._situation) for weights in self._weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``. Subtracting both predictions' masses leaves an order-0 lookup."""
        guess1, guess2 = self._one.guess, self._two.guess
        offset1 = (
            points
            - self._scale * self._below.take(guess1)
            - self._mass_two * (guess2 < guess1)
        )
        offset2 = (
            points
            - self._scale * self._below.take(guess2)
            - self._mass_one * (guess1 <= guess2)
        )
        guess_mass = np.minimum(np.maximum(offset1, 0), self._mass_one)
        guess_mass += np.minimum(np.maximum(offset2, 0), self._mass_two)
        return self._symbol_at.take((points - guess_mass) // self._scale).astype(
            np.int64
        )

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbols, and return their interval starts and sizes from before the update."""
        starts = self._scale * self._below.take(symbols)
        starts += self._mass_one * (self._one.guess < symbols) + self._mass_two * (
            self._two.guess < symbols
        )
        hit1 = self._one.learn(symbols)
        hit2 = self._two.learn(symbols)
        sizes = (
            self._scale * self._frequencies.take(symbols)
            + self._mass_one * hit1
            + self._mass_two * hit2
        )

        # The statistics converge quickly, so after the warm-up it is enough to sample every fourth step.
        if self._steps < _STEPS_PER_REFRESH or self._steps % 4 == 0:
            np.add.at(self._symbol_counts, symbols, 1)
            np.add.at(
                self._outcome_counts.ravel(),
                3 * self._situation + (hit1 | hit2) + hit2,
                1,
            )
        self._before_last, self._last = self._last, symbols
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()
        return starts.view(np.uint64), sizes.view(np.uint64)

    def _refresh(self) -> None:
        free_mass = (1 << self._frequency_bits) - len(self._symbol_counts)
        self._frequencies = 1 + (4 * self._symbol_counts + 1) * free_mass // max(
            (4 * self._symbol_counts + 1).sum(), 1
        )
        self._below = lengths_to_offsets(self._frequencies)
        symbols = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        self._symbol_at = symbols.repeat(self._frequencies)
        _, weight1, weight2 = (
            self._outcome_counts.T
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcome_counts.sum(axis=1)
        )
        self._weights = (
            (1 << _WEIGHT_BITS) - weight1 - weight2,
            weight1 << self._frequency_bits,
            weight2 << self._frequency_bits,
        )


class _Encoder:
    """One range encoder per lane. Carries are added to the last word written and propagated in `finish`."""

    def __init__(self, num_lanes: int, steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self._words = np.zeros((steps + 2, num_lanes), np.uint64)
        self._next = np.arange(num_lanes)

    def put(self, starts: np.ndarray, sizes: np.ndarray, total_bits: np.uint64) -> None:
        unit = self._range >> total_bits
        low = self._low + unit * starts
        self._words.ravel()[
            self._next[(low < self._low).nonzero()] - len(low)
        ] += np.uint64(1)
        self._low, self._range = low, unit * sizes
        self._shift_out((self._range < _WORD_BASE).nonzero()[0])

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the words, concatenated in lane order, and each lane's word count."""
        lanes = np.arange(len(self._low))
        self._shift_out(lanes)
        self._shift_out(lanes)
        word_counts = self._next // max(len(lanes), 1)
        words = self._words[: word_counts.max(initial=0)]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        return (
            words.astype(np.uint32).T[np.arange(len(words)) < word_counts[:, None]],
            word_counts,
        )

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next[lanes]
        self._words.put(positions, low >> _WORD_BITS)
        self._low[lanes], self._next[lanes] = low << _WORD_BITS, positions + len(
            self._low
        )
        self._range[lanes] <<= _WORD_BITS


class _Decoder:
    """One range decoder per lane. ``_value`` is the code's offset from the lower bound of the range."""

    def __init__(self, words: np.ndarray, word_counts: np.ndarray):
        self._words = words.astype(np.uint64)
        lane_starts = lengths_to_offsets(word_counts)[:-1]
        self._value = (
            self._words[lane_starts] << _WORD_BITS | self._words[lane_starts + 1]
        )
        self._range = np.full(len(lane_starts), 2**64 - 1, np.uint64)
        self._next = lane_starts + 2

    def peek(self, total_bits: np.uint64) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._value // self._unit).view(np.int64)

    def skip(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._value -= self._unit * starts
        self._range = self._unit * sizes
        lanes = (self._range < _WORD_BASE).nonzero()[0]
        positions = self._next[lanes]
        self._value[lanes], self._next[lanes] = (
            self._value[lanes] << _WORD_BITS | self._words[positions],
            positions + 1,
        )
        self._range[lanes] <<= _WORD_BITS
