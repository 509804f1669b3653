"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split at pre-token boundaries into short, independently encoded segments. Two segment trees
store their character and token counts. An edit locates the affected segments in the character tree, re-encodes
only those segments and a small amount of context, and updates the ancestor sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import zip_longest
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paged_events.llm.arrays import RaggedArray, concat_ranges
from paged_events.llm.bpe import Vocabulary
from paged_events.llm.pretokens import CONTRACTIONS
from paged_events.llm.tasks import Columns, replace_columns

_TOKEN_COUNT_SCHEMA = (
    "text string, n_tokens bigint, char_tree array<int>, token_tree array<int>"
)
_PRETOKENS_PER_SEGMENT = 16


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` and the segment trees ``char_tree`` and ``token_tree``. Store the result for later edits.

    Null text becomes an empty string with zero tokens. Each input row produces one output row without a shuffle.
    Other columns are preserved unless their names conflict with an output column. Texts are never truncated, and
    empty input returns no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_file)
    )

    def build_trees(column: pa.Array) -> Columns:
        texts = column.fill_null("")
        segments = zip(
            texts.to_pylist(),
            _compute_segment_counts(texts, vocabulary.value),
            strict=True,
        )
        return _to_columns(
            [_Document(text, *map(SumTree.over, leaves)) for text, leaves in segments]
        )

    return replace_columns(docs, ["text"], build_trees, _TOKEN_COUNT_SCHEMA)


def apply_edits(counted_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply each document's ``edits`` and update its text, token count and segment trees without a shuffle.

    An edit is a struct of ``start``, ``stop`` and ``replacement``. Edits apply sequentially, using code point offsets
    into the result of the previous edit, clamped to the text bounds. A null ``stop`` means an insertion and a null
    ``replacement`` a deletion; a null list, edit or ``start`` is a no-op. The ``edits`` column is replaced by
    ``reencoded_chars``, the number of characters that were re-encoded.
    """
    vocabulary = counted_docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_file)
    )

    def update_batch(
        texts: pa.Array,
        char_trees: pa.Array,
        token_trees: pa.Array,
        edit_lists: pa.Array,
    ) -> Columns:
        # Maximum distance at which a character can affect a pre-token boundary.
        context_chars = 2 + max(
            map(len, [*CONTRACTIONS, *vocabulary.value.special_ids])
        )
        char_nodes = RaggedArray.of_lists(char_trees)
        token_nodes = RaggedArray.of_lists(token_trees)
        documents = [
            _Document(
                text,
                SumTree(char_nodes[row].tolist()),
                SumTree(token_nodes[row].tolist()),
            )
            for row, text in enumerate(texts.to_pylist())
        ]
        pending = [
            (
                document,
                [
                    edit
                    for edit in reversed(edits or ())
                    if edit and edit["start"] is not None
                ],
            )
            for document, edits in zip(documents, edit_lists.to_pylist(), strict=True)
        ]
        while pending := [(document, queue) for document, queue in pending if queue]:
            dirty = [
                document.edit(context_chars, **queue.pop())
                for document, queue in pending
            ]
            new_counts = _compute_segment_counts(
                pa.array([region for _, region in dirty], pa.string()), vocabulary.value
            )
            for (document, _), (leaves, _), segment_counts in zip(
                pending, dirty, new_counts, strict=True
            ):
                document.replace_segments(leaves, *segment_counts)
        return [
            *_to_columns(documents),
            [document.reencoded_chars for document in documents],
        ]

    input_cols = ["text", "char_tree", "token_tree", "edits"]
    return replace_columns(
        counted_docs,
        input_cols,
        update_batch,
        f"{_TOKEN_COUNT_SCHEMA}, reencoded_chars bigint",
    )


class SumTree:
    """An array-backed segment tree: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def over(cls, leaves: list[int]) -> SumTree:
        level = nodes = leaves + [0] * (
            (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        )
        while len(level) > 1:
            level = list(map(add, level[::2], level[1::2]))
            nodes = level + nodes
        return cls([0, *nodes])

    @property
    def total(self) -> int:
        return self.nodes[1]

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index of the leaf containing ``position`` and its exclusive and inclusive prefix sums."""
        node, prefix_sum = 1, 0
        while node < self._first_leaf:
            node *= 2
            if prefix_sum + self.nodes[node] <= position:
                prefix_sum = prefix_sum + self.nodes[node]
                node = node + 1
        return node - self._first_leaf, prefix_sum, prefix_sum + self.nodes[node]

    def replaced(self, leaves: range, values: list[int]) -> SumTree:
        """Update ``leaves`` and their ancestor sums in place, or build a new tree if ``values`` do not fit."""
        if len(values) > len(leaves):
            old = self.nodes[self._first_leaf :]
            return SumTree.over(
                [
                    value
                    for value in [*old[: leaves.start], *values, *old[leaves.stop :]]
                    if value
                ]
            )
        for leaf, value in zip_longest(leaves, values, fillvalue=0):
            node = self._first_leaf + leaf
            delta = value - self.nodes[node]
            while node:
                self.nodes[node] += delta
                node //= 2
        return self


@dataclass
class _Document:
    text: str
    chars: SumTree
    tokens: SumTree
    reencoded_chars: int = 0

    def edit(
        self, context_chars: int, start: int, stop: int | None, replacement: str | None
    ) -> tuple[range, str]:
        """Apply an edit and return the range of stale leaves and the updated text they cover."""
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop or 0, start), len(self.text))
        first_leaf, left, _ = self.chars.find(max(start - context_chars, 0))
        last_leaf, _, right = self.chars.find(
            max(min(stop + context_chars, len(self.text) - 1), 0)
        )
        region = self.text[left:start] + (replacement or "") + self.text[stop:right]
        self.text = self.text[:left] + region + self.text[right:]
        self.reencoded_chars += len(region)
        return range(first_leaf, last_leaf + 1), region

    def replace_segments(
        self, leaves: range, char_counts: list[int], token_counts: list[int]
    ) -> None:
        # Merge a single short overflow segment into its neighbour, so small insertions don't force a tree rebuild.
        if len(char_counts) == len(leaves) + 1 and char_counts[-1] < char_counts[-2]:
            char_counts, token_counts = (
                [*sizes[:-2], sizes[-2] + sizes[-1]]
                for sizes in (char_counts, token_counts)
            )
        self.chars, self.tokens = self.chars.replaced(
            leaves, char_counts
        ), self.tokens.replaced(leaves, token_counts)


def _compute_segment_counts(
    column: pa.Array, vocabulary: Vocabulary
) -> list[tuple[list[int], list[int]]]:
    """Return the per-segment character and token counts for each text."""
    texts = RaggedArray.of_bytes(column)
    boundaries, is_stable = vocabulary.pretoken_cuts(texts)
    positions = np.flatnonzero(is_stable[:-1])
    stable_boundaries = RaggedArray(
        positions, np.searchsorted(positions, texts.offsets)
    )
    starts = stable_boundaries.where(
        concat_ranges(0, stable_boundaries.lengths) % _PRETOKENS_PER_SEGMENT == 0
    )
    segments = RaggedArray(texts.values, np.append(starts.values, len(texts.values)))
    char_counts = segments.totals(texts.values & 0xC0 != 0x80).tolist()
    token_counts = vocabulary.encode(segments, boundaries).lengths.tolist()
    offsets = starts.offsets.tolist()
    return [
        (char_counts[start:stop], token_counts[start:stop])
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


def _to_columns(documents: list[_Document]) -> Columns:
    rows = (
        (doc.text, doc.tokens.total, doc.chars.nodes, doc.tokens.nodes)
        for doc in documents
    )
    return [list(column) for column in zip(*rows, strict=True)]
