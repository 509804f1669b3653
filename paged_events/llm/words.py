"""Character classification, word splitting and word n-grams for batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

from paged_events.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    RaggedArray,
    factorize,
    sliding_uint64,
    mix64,
    concat_ranges,
    gather_slices,
)

_LONG_WORD_BYTES = 32


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the class of the character each byte belongs to, calling ``classify`` once per distinct character."""
    table = bytes(classify(chr(code) if code < 128 else "�") for code in range(256))
    classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = np.minimum(
        2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0),
        len(data) - lead_offsets,
    )
    ids, distinct = factorize(
        sliding_uint64(data)[lead_offsets] & LOW_BYTE_MASKS[widths]
    )
    char_classes = [
        classify(code.to_bytes(4, "little").decode(errors="replace")[0])
        for code in distinct.to_pylist()
    ]
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        np.array(char_classes, np.uint8)[ids], widths
    )
    return classes


@dataclass(frozen=True)
class Words:
    """Word spans within ``data``. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, texts: RaggedArray, word_mask: np.ndarray) -> Words:
        """Split each text into maximal runs of the bytes selected by ``word_mask``."""
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        inclusive_ends = np.flatnonzero(word_mask & ~is_continuation[1:])
        return cls(
            texts.values,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, texts.offsets),
        )

    @classmethod
    def between_spaces(cls, texts: RaggedArray) -> Words:
        """Split each text on ASCII whitespace."""
        data = texts.values
        return cls.where(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    def spellings(self) -> RaggedArray:
        """Return one row of bytes per word."""
        return gather_slices(self.data, self.starts, self.lengths)

    def hashes(self) -> RaggedArray:
        """Return each text's words as 64-bit hashes that are stable across batches."""
        chunks = sliding_uint64(self.data)
        hashes = self.lengths.astype(np.uint64) * ODD_MULTIPLIER
        pending = np.arange(len(hashes))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: self.lengths[index]]
            )
        return RaggedArray(hashes, self.offsets)


def ngram_hashes(words: RaggedArray, size: int) -> RaggedArray:
    """Return the hash of every n-gram of ``size`` words in each row, in order."""
    count = max(len(words.values) - size + 1, 0)
    hashes = words.values[:count].copy()
    for offset in range(1, size):
        hashes *= ODD_MULTIPLIER
        hashes += words.values[offset : offset + count]
    return gather_slices(
        mix64(hashes), words.offsets[:-1], np.maximum(words.lengths - size + 1, 0)
    )


def ngram_ids(words: RaggedArray, size: int) -> RaggedArray:
    """Map word ids to n-gram ids. Unlike `ngram_hashes`, these are collision-free but only valid within the batch."""
    count = max(len(words.values) - size + 1, 0)
    ids = words.values[:count]
    for offset in range(1, size):
        ids, _ = factorize(mix64(ids << 32 | words.values[offset : offset + count]))
    return gather_slices(
        ids, words.offsets[:-1], np.maximum(words.lengths - size + 1, 0)
    )
