"""Detect documents that contain benchmark test items, even if partly reworded or reordered.

Tokens are lowercased runs of letters and digits, so punctuation and layout are ignored. Documents and items are
joined on seeds (short token n-grams), which gives an upper bound on how much of an item a document can cover. Only
pairs whose bound reaches the threshold are verified with greedy string tiling (see `string_tiling`).

The join is a map-side hash join against a size-limited block of the benchmark, so documents are never shuffled.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from paged_events.llm.arrays import RaggedArray, merge_intervals, concat_ranges, runs
from paged_events.llm.string_tiling import Tile, greedy_tiles
from paged_events.llm.tasks import Columns, join_results, map_batches
from paged_events.llm.words import Words, classify_bytes, ngram_hashes
from paged_events.storage.scratch import materialize_as_table

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_token: int, token: int, length: int>>"


@dataclass(frozen=True)
class OverlapCriteria:
    """A document leaks an item if tiles of at least ``tile_tokens`` cover at least ``coverage`` of the item's tokens.

    Null items and items shorter than ``tile_tokens`` never match.
    """

    tile_tokens: int = 4
    coverage: float = 0.5

    def __post_init__(self):
        if self.tile_tokens < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "tiles need at least one token, and the coverage must be above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and leaked item, with the item's ``coverage`` and the matching ``tiles``.

    The benchmark (``item_id``, ``text``) is broadcast in blocks of about ``block_bytes``, one at a time, and the
    documents are scanned once per block. Items are deduplicated. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.where(
            col("text").isNotNull()
            & (pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
        )
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(block_items.toArrow(), criteria)
        )
        try:
            return materialize_as_table(
                map_batches(
                    texts, partial(_find_batch_leaks, index_broadcast), _LEAKS_SCHEMA
                )
            )
        finally:
            index_broadcast.destroy()

    return reduce(DataFrame.union, map(find_block_leaks, range(num_blocks)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count and highest-coverage item.

    ``item_id`` and ``coverage`` are null for clean documents, including those with null or empty text. Ties go to the
    smallest ``item_id``. Rows with the same ``doc_id``, including null, are evaluated together. Texts are loaded in
    full regardless of length, and empty input returns no rows. Other columns are ignored.
    """
    top_match = F.min(struct((-col("coverage")).alias("negated"), "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, criteria).groupBy(
        col("doc_id").alias("leaking_id")
    )
    leak_summary = leaks_by_doc.agg(
        count_distinct("item_id").alias("n_items"), top_match.alias("worst")
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, col("doc_id").eqNullSafe(col("leaking_id")), "left")
        .select(
            "doc_id",
            col("worst").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "worst.item_id",
            (-col("worst.negated")).alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return join_results(
        docs, find_leaks(docs, benchmark, criteria).select("doc_id"), "left_anti"
    )


class _SeedIndex:
    """Inverted index from each seed to its start positions in the concatenated tokens of a block of items."""

    def __init__(self, items: pa.Table, criteria: OverlapCriteria):
        self.item_ids = items["item_id"].to_pylist()
        self.overlap = criteria
        self.tokens = _hash_tokens(items["text"].combine_chunks())
        self._seeds = ngram_hashes(self.tokens, criteria.tile_tokens)
        order = np.argsort(self._seeds.values)
        starts, lengths = runs(self._seeds.values[order])
        self._keys = self._seeds.values[order[starts]]
        self._places = RaggedArray.of_lengths(
            concat_ranges(self.tokens.offsets[:-1], self._seeds.lengths)[order], lengths
        )
        self._maybe = np.zeros(8 << len(self._keys).bit_length(), bool)
        self._maybe[self._slots(self._keys)] = True

    def promising_pairs(self, seeds: RaggedArray) -> Iterator[tuple[int, int]]:
        """Return candidate (row, item) pairs whose shared seeds, which may overlap, reach the coverage threshold."""
        hits = np.flatnonzero(self._maybe[self._slots(seeds.values)])
        key_idx = np.searchsorted(self._keys[:-1], seeds.values[hits])
        is_match = self._keys[key_idx] == seeds.values[hits]
        row_key_pairs = np.unique(
            seeds.row_at(hits[is_match]) << 32 | key_idx[is_match]
        )
        positions = self._places.take(row_key_pairs & 0xFFFFFFFF)
        row_position_pairs = np.sort(
            (row_key_pairs >> 32 << 32).repeat(positions.lengths) | positions.values
        )
        rows = row_position_pairs >> 32
        items = self.tokens.row_at(row_position_pairs & 0xFFFFFFFF)
        starts, lengths = runs(rows, items)
        covered_counts = np.minimum(
            np.diff(row_position_pairs, append=np.iinfo(np.int64).max),
            self.overlap.tile_tokens,
        )
        upper_bounds = (
            RaggedArray.of_lengths(covered_counts, lengths).totals(covered_counts)
            / self.tokens.lengths[items[starts]]
        )
        candidate_idx = starts[upper_bounds >= self.overlap.coverage]
        return zip(
            rows[candidate_idx].tolist(), items[candidate_idx].tolist(), strict=True
        )

    def tiles(self, item_idx: int, tokens: np.ndarray, seeds: np.ndarray) -> list[Tile]:
        """Tile an item against a document. Only spans covered by the item's seeds can match, so the rest is skipped."""
        hits = np.flatnonzero(np.isin(seeds, self._seeds[item_idx]))
        starts, stops = merge_intervals(hits, hits + self.overlap.tile_tokens)
        spans = (
            tokens[start:stop].tolist()
            for start, stop in zip(starts, stops, strict=True)
        )
        candidate_tokens = [token for span in spans for token in (*span, None)]
        positions = concat_ranges(starts, stops - starts + 1).tolist()
        tiles = greedy_tiles(
            self.tokens[item_idx].tolist(), candidate_tokens, self.overlap.tile_tokens
        )
        return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & len(self._maybe) - 1


def _find_batch_leaks(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    index: _SeedIndex = shared.value
    tokens, leaks = _hash_tokens(batch["text"]), []
    seeds = ngram_hashes(tokens, index.overlap.tile_tokens)
    for row, item_idx in index.promising_pairs(seeds):
        tiles = index.tiles(item_idx, tokens[row], seeds[row])
        coverage = sum(tile.length for tile in tiles) / len(index.tokens[item_idx])
        if coverage >= index.overlap.coverage:
            leaks.append(
                (
                    batch["doc_id"][row].as_py(),
                    index.item_ids[item_idx],
                    coverage,
                    tiles,
                )
            )
    return [[leak[column_idx] for leak in leaks] for column_idx in range(4)]


def _hash_tokens(column: pa.Array) -> RaggedArray:
    texts = RaggedArray.of_bytes(pc.utf8_lower(column))
    return Words.where(
        texts, classify_bytes(texts.values, _is_token_char).view(bool)
    ).hashes()


@cache
def _is_token_char(character: str) -> int:
    return int(unicodedata.category(character)[0] in "LMN")
