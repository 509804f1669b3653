"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile pairs a token span in the pattern with an identical span in the text. Longer tiles are selected first, and
tiles never overlap. Matches may occur in any order, so a passage with reordered sentences is still covered.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

Tokens = list[int | None]
"""None marks a token that is excluded from matching or already covered by a tile."""


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens in selection order, breaking ties by leftmost position.

    The search starts with a large window, which finds long matches with few candidates, then halves it on each pass.
    """
    pattern, text, tiles = list(pattern), list(text), []
    for window in (4 * min_length, 2 * min_length, min_length):
        matches = [
            (-length, left, right)
            for left, right, length in _maximal_matches(pattern, text, window)
        ]
        heapq.heapify(matches)
        while matches:
            neg_length, left, right = heapq.heappop(matches)
            match = Tile(left, right, -neg_length)
            for part in _uncovered_parts(match, pattern, text):
                if part == match:
                    pattern[left : left + part.length] = text[
                        right : right + part.length
                    ] = [None] * part.length
                    tiles.append(match)
                elif part.length >= window:
                    heapq.heappush(
                        matches, (-part.length, part.pattern_start, part.text_start)
                    )
    return tiles


def _maximal_matches(pattern: Tokens, text: Tokens, window: int) -> Iterator[Tile]:
    def tokens_match(left: int, right: int) -> bool:
        in_bounds = 0 <= left < len(pattern) and 0 <= right < len(text)
        return in_bounds and pattern[left] is not None and pattern[left] == text[right]

    positions_by_hash = defaultdict(list)
    for left, fingerprint in _rolling_hashes(pattern, window):
        positions_by_hash[fingerprint].append(left)
    for right, fingerprint in (
        _rolling_hashes(text, window) if positions_by_hash else ()
    ):
        for left in positions_by_hash.get(fingerprint, ()):
            if not tokens_match(left - 1, right - 1):
                length = 0
                while tokens_match(left + length, right + length):
                    length += 1
                if length >= window:
                    yield Tile(left, right, length)


def _rolling_hashes(tokens: Tokens, window: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of unmasked tokens."""
    outgoing_weight = pow(_BASE, window, _MODULUS)
    fingerprint = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[index - window] if run_length > window else 0
        fingerprint = (
            fingerprint * _BASE + token - outgoing_weight * outgoing_token
        ) % _MODULUS
        if run_length >= window:
            yield index - window + 1, fingerprint


def _uncovered_parts(match: Tile, pattern: Tokens, text: Tokens) -> list[Tile]:
    left, right, length = match
    spans = groupby(
        range(length),
        lambda offset: None not in (pattern[left + offset], text[right + offset]),
    )
    uncovered = (list(offsets) for is_uncovered, offsets in spans if is_uncovered)
    return [
        Tile(left + offsets[0], right + offsets[0], len(offsets))
        for offsets in uncovered
    ]
