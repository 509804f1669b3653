"""A run-length compressed Burrows-Wheeler transform (BWT) that samples the suffix array only at run boundaries.

A pattern is scanned from right to left to compute its matching statistics: the longest match starting at each
position (Bannai, Gagie and I, 2020; Boucher et al., DCC 2021). While the BWT has the pattern's next byte at the
current row, the match is extended. Otherwise the best match is at the nearest row above or below that has this
byte. Those rows are run boundaries, so their text positions are among the samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paged_events.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64,
    run_starts,
    runs,
)

_NO_SYMBOL = -1
_ROW_BITS = 30


@dataclass(frozen=True)
class RunLengthIndex:
    """An index over several collections of strings. Matches never cross a string or collection boundary.

    All fields except ``text`` have one value per run. The runs are sorted by ``keys``.
    """

    keys: np.ndarray
    """The run's symbol (collection and byte) in the high bits, and its first row in the low bits."""
    lengths: np.ndarray
    targets: np.ndarray
    """The LF mapping of the run's first row. The rest of the run maps to the consecutive rows after it."""
    first_samples: np.ndarray
    """The text position of the run's first suffix."""
    last_samples: np.ndarray
    text: _ConcatenatedText

    @classmethod
    def build(cls, strings: RaggedArray, collection_ids: np.ndarray) -> RunLengthIndex:
        """Index ``strings`` by collection. The full suffix array is held in memory only during this call."""
        text = _ConcatenatedText(strings)
        byte_collection_ids = collection_ids.repeat(strings.lengths + 1)
        suffixes, ranks = _build_suffix_array(text, byte_collection_ids)
        bwt = np.where(
            text.remaining > 0, byte_collection_ids << 8 | text.data, _NO_SYMBOL
        )[suffixes - 1]
        starts, lengths = runs(bwt)
        keys = bwt[starts] << _ROW_BITS | starts
        order = np.argsort(keys)
        first_samples = suffixes[starts[order]]
        last_samples = suffixes[(starts + lengths - 1)[order]]
        return cls(
            keys[order],
            lengths[order],
            ranks[first_samples - 1],
            first_samples,
            last_samples,
            text,
        )

    def matching_statistics(
        self, patterns: RaggedArray, collection_ids: np.ndarray
    ) -> RaggedArray:
        """Return the length of the longest match starting at each byte of each pattern, within the pattern's collection.

        All patterns are processed in lockstep, each with its own current row, text position and match length.
        """
        statistics = np.zeros(len(patterns.values), np.int64)
        collection_bits = collection_ids << 8
        starts = patterns.offsets[:-1]
        cursors = patterns.offsets[1:]
        row = np.full(len(cursors), -1)
        position = np.zeros_like(cursors)
        length = np.zeros_like(cursors)
        while len(active := np.flatnonzero(cursors > starts)):
            starts = starts[active]
            cursors = cursors[active] - 1
            collection_bits = collection_bits[active]
            symbols = collection_bits | patterns.values[cursors]
            row, position, length = self._extend(
                symbols, row[active], position[active], length[active]
            )
            statistics[cursors] = length
        return RaggedArray(statistics, patterns.offsets)

    def _extend(
        self,
        symbols: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple:
        """Prepend one symbol to each match, truncating the match only as much as necessary."""
        search_keys = (symbols << _ROW_BITS) + row
        above = np.searchsorted(self.keys, search_keys, "right") - 1
        run_offsets = search_keys - self.keys[above]
        row = self.targets[above] + run_offsets
        misses = np.flatnonzero(run_offsets >= self.lengths[above])

        above, below = above[misses], np.minimum(above[misses] + 1, len(self.keys) - 1)
        lcp_above, lcp_below = (
            self.text.common_prefixes(
                position[misses],
                samples[run],
                np.where(
                    self.keys[run] >> _ROW_BITS == symbols[misses], length[misses], -1
                ),
            )
            for run, samples in (
                (above, self.last_samples),
                (below, self.first_samples),
            )
        )
        use_above = lcp_above >= lcp_below
        row[misses] = np.where(
            use_above,
            self.targets[above] + self.lengths[above] - 1,
            self.targets[below],
        )
        position[misses] = np.where(
            use_above, self.last_samples[above], self.first_samples[below]
        )
        length[misses] = np.maximum(lcp_above, lcp_below)
        return np.where(length < 0, -1, row), position - 1, length + 1


class _ConcatenatedText:
    """The concatenated strings, each followed by a terminator that represents its empty suffix."""

    def __init__(self, strings: RaggedArray):
        self.data = np.insert(strings.values, strings.offsets[1:], 0)
        ends = strings.offsets[1:] + np.arange(len(strings))
        self.remaining = ends.repeat(strings.lengths + 1) - np.arange(len(self.data))
        self.loads = sliding_uint64(self.data)[:-1].copy()

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's common prefix length, capped at ``limits``, which must not overrun the ``left`` suffixes."""
        limits = np.minimum(limits, self.remaining[right])
        lcp = np.zeros(len(left), np.int64)
        active_pairs = np.flatnonzero(limits > 0)
        offset = 0
        while len(active_pairs):
            diff_bits = (
                self.loads[left[active_pairs] + offset]
                ^ self.loads[right[active_pairs] + offset]
            )
            lcp[active_pairs] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (limits[active_pairs] > offset)
            ]
        return np.minimum(lcp, limits)


def _build_suffix_array(
    text: _ConcatenatedText, collection_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling within each collection. Ties are broken by position."""
    depth, size = 4, len(text.data)
    prefix_lengths = np.minimum(text.remaining, depth)
    prefixes = (
        (text.loads & LOW_BYTE_MASKS[prefix_lengths]).astype(np.uint32).byteswap()
    )
    keys = (collection_ids << 32 | prefixes) << 3 | prefix_lengths
    suffixes = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(slots):
        order = np.argsort(keys)
        tied = suffixes[slots][order]
        is_group_start = run_starts(keys[order])
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        suffixes[slots], ranks[tied] = tied, group_ranks
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, tied = slots[unresolved], tied[unresolved]
        next_ranks = np.where(
            text.remaining[tied] > depth,
            ranks.take(tied + depth, mode="clip") + size,
            tied,
        )
        keys = group_ranks[unresolved] << 32 | next_ranks
        depth = 2 * depth
    return suffixes, ranks
