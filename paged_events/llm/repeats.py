"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

An index of the whole corpus would not fit in one task, so the index is sharded by content. A *window* is a substring
of the minimum match length, and its *minimizer* is the smallest hash of its half-length substrings. Equal windows
have equal minimizers, and adjacent windows usually share one. A *piece* is the text covered by such a run of windows.

1. Shuffle only the minimizers, to find the candidate spans that could contain duplicates.
2. Partition the pieces of those spans by minimizer. In each shard, build a run-length index over the pieces of
   earlier documents and query it with those of later ones (see `run_length_index`).
3. Merge the matches that reach the minimum length into spans and remove them.

A minimizer that occurs in very many documents, as in boilerplate, is a hot key that would skew its shard. Its windows
are partitioned individually instead. Hot keys are detected by sampling, which affects partitioning but never results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    unhex,
    xxhash64,
)

from paged_events.llm.arrays import (
    LOW_BYTE_MASKS,
    ODD_MULTIPLIER,
    RaggedArray,
    factorize,
    sliding_uint64,
    merge_intervals,
    mix64,
    concat_ranges,
    run_starts,
    runs,
    gather_slices,
)
from paged_events.llm.run_length_index import RunLengthIndex
from paged_events.llm.shared_keys import find_shared_entries
from paged_events.llm.tasks import (
    Columns,
    ScratchSpace,
    join_results,
    map_batches,
    map_partitions,
    replace_columns,
)
from paged_events.operators.keyed import join_summary

_INTERVALS_SCHEMA = "doc_id bigint, start int, stop int"
_SPANS_SCHEMA = "spans array<struct<start: int, stop: int>>"
_SAMPLES_PER_HOT_KEY = 16
_MAX_HOT_MINIMIZERS = 1 << 20
_ROWS_PER_INDEX = 4096
_PIECES_PER_BATCH = 1 << 17
_HASH_BATCH_SIZE = 1 << 15


def remove_repeats(
    docs: DataFrame, match_bytes: int = 50, crowd: int = 2048
) -> DataFrame:
    """Replace ``text`` with the ``kept`` UTF-8 bytes and the removed byte ``spans``, which are merged and sorted.

    A byte is removed if it lies in a window of ``match_bytes`` bytes that also occurs in a document with a smaller
    ``doc_id``. A span boundary may split a multi-byte character. Repeats within one document are kept. Null text is
    treated as empty. A row with a null ``doc_id`` is kept intact and does not affect other rows. Rows with the same
    ``doc_id`` are assumed to be duplicates, and each gets the result. Other columns are preserved unless their names
    collide with an output column. ``crowd`` is the approximate document count at which a minimizer is split as a hot
    key. Texts are read in full regardless of length, and empty input produces no rows.
    """

    def remove_spans(column: pa.Array, spans: pa.Array) -> Columns:
        texts = RaggedArray.of_bytes(column)
        spans = spans.fill_null(pa.scalar([], spans.type))
        rows, starts, stops = _flatten_spans(spans, texts)
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[concat_ranges(texts.offsets[rows] + starts, stops - starts)] = False
        return [
            RaggedArray.of_lengths(
                texts.values[keep_mask], texts.totals(keep_mask)
            ).to_binary(),
            spans,
        ]

    docs_with_spans = _with_spans(
        docs, repeated_spans(docs, match_bytes, crowd), "left"
    )
    return replace_columns(
        docs_with_spans,
        ["text", "spans"],
        remove_spans,
        f"kept binary, {_SPANS_SCHEMA}",
    )


def repeated_spans(docs: DataFrame, match_bytes: int, crowd: int) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` of each document that `remove_repeats` would remove bytes from."""
    if match_bytes < 1:
        raise ValueError("match_bytes must be at least 1")
    docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .dropna()
        .where(octet_length("text") >= match_bytes)
    )
    with ScratchSpace() as scratch:
        digest = unhex(sha2("text", 256)).alias("digest")
        digests = docs.select("doc_id", octet_length("text").alias("stop"), digest)
        duplicates = scratch.table(_find_exact_duplicates(scratch.table(digests)))
        originals = join_results(docs, duplicates.select("doc_id"), "left_anti")
        candidates = _with_spans(
            docs,
            scratch.table(
                _merge_into_spans(_find_candidate_intervals(originals, match_bytes))
            ),
            "inner",
        )
        pieces = _shard_pieces(
            candidates,
            match_bytes,
            _find_hot_minimizers(candidates, match_bytes, crowd),
        )
        return scratch.result(
            _merge_into_spans(
                _find_matched_intervals(pieces, match_bytes).unionByName(duplicates)
            )
        )


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Attach spans with a sort-merge join. Most documents in a large corpus have spans, so they are never broadcast."""
    return docs.drop("spans").join(spans.hint("merge"), "doc_id", how)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return a full-length interval for each exact duplicate of an earlier document. These need not be indexed again."""
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = join_summary(digests, first_ids, ["digest"]).where(
        col("doc_id") > col("first_id")
    )
    return duplicates.select("doc_id", lit(0).alias("start"), "stop")


def _find_candidate_intervals(docs: DataFrame, match_bytes: int) -> DataFrame:
    """Return the intervals of the pieces whose minimizer also occurs in another document."""

    def extract_entries(batch: pa.RecordBatch) -> Columns:
        rows, starts, sizes, minimizers = _split_by_minimizer(
            RaggedArray.of_bytes(batch["text"]), match_bytes
        )
        return [
            minimizers,
            batch["doc_id"].to_numpy()[rows],
            starts.astype(np.int32),
            sizes.astype(np.int32),
        ]

    shared = find_shared_entries(docs, extract_entries, "start int, size int")
    return shared.select("doc_id", "start", (col("start") + col("size")).alias("stop"))


def _find_hot_minimizers(
    candidates: DataFrame, match_bytes: int, crowd: int
) -> pa.Array:
    def list_minimizers(batch: pa.RecordBatch) -> Columns:
        doc_ids, _, span_bytes = _extract_span_bytes(batch)
        rows, _, _, minimizers = _split_by_minimizer(span_bytes, match_bytes)
        return [doc_ids[rows], minimizers]

    sample = candidates.where(
        pmod(xxhash64("doc_id"), lit(crowd)) < _SAMPLES_PER_HOT_KEY
    )
    counts = (
        map_batches(sample, list_minimizers, "doc_id bigint, key bigint")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot_keys = counts.where(col("count") >= min(crowd, _SAMPLES_PER_HOT_KEY)).orderBy(
        desc("count"), "key"
    )
    return hot_keys.limit(_MAX_HOT_MINIMIZERS).toArrow()["key"].combine_chunks()


def _shard_pieces(
    candidates: DataFrame, match_bytes: int, hot_keys: pa.Array
) -> DataFrame:
    """Split the candidate spans into pieces and assign each a shard ``key``.

    If an earlier document in the same batch has an identical piece, only the interval is emitted, with a null
    ``piece``. Each batch therefore shuffles just one document's copy of a piece, however frequent the piece is.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids, span_starts, span_bytes = _extract_span_bytes(batch)
        rows, starts, sizes, keys = _split_by_minimizer(span_bytes, match_bytes)
        is_hot = pc.is_in(keys, hot_keys).to_numpy(zero_copy_only=False)
        counts = np.where(is_hot, sizes - match_bytes + 1, 1)
        rows, sizes, keys, is_hot = (
            column.repeat(counts) for column in (rows, sizes, keys, is_hot)
        )
        starts, sizes[is_hot] = concat_ranges(starts, counts), match_bytes
        positions = span_bytes.offsets[rows] + starts
        keys[is_hot] = _hash_windows(
            sliding_uint64(span_bytes.values), positions[is_hot], match_bytes
        )

        starts += span_starts[rows]
        for offset in range(0, len(rows), _PIECES_PER_BATCH):
            chunk = slice(offset, offset + _PIECES_PER_BATCH)
            texts = _gather_binary_slices(
                span_bytes.values, positions[chunk], sizes[chunk]
            )
            yield from _deduplicate_pieces(
                keys[chunk], doc_ids[rows[chunk]], starts[chunk], texts
            )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from split_batch(batch)

    return map_partitions(
        candidates, split_partition, f"key bigint, {_INTERVALS_SCHEMA}, piece binary"
    )


def _deduplicate_pieces(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, texts: pa.Array
) -> Iterator[Columns]:
    piece_ids = factorize(texts)[0]
    stops = starts + pc.binary_length(texts).to_numpy()
    is_first = doc_ids == _min_by_group(piece_ids, doc_ids)[piece_ids]
    yield [
        keys[is_first],
        doc_ids[is_first],
        starts[is_first],
        stops[is_first],
        texts.filter(is_first),
    ]
    doc_ids, starts, stops = _merge_by_document(
        doc_ids[~is_first], starts[~is_first], stops[~is_first]
    )
    yield [
        mix64(doc_ids).view(np.int64),
        doc_ids,
        starts,
        stops,
        pa.nulls(len(doc_ids), pa.binary()),
    ]


def _find_matched_intervals(pieces: DataFrame, match_bytes: int) -> DataFrame:
    """Index each shard in chunks of a few thousand pieces, and return the intervals that occur in an earlier document.

    The rows of each key are sorted by ``doc_id``. If a key spans several chunks, its distinct pieces so far
    are carried over into the next chunk.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = None
        for batch in batches:
            known_matches = batch.filter(batch["piece"].is_null())
            yield [
                known_matches["doc_id"],
                known_matches["start"],
                known_matches["stop"],
            ]
            pending = batch.drop_null()
            while pending.num_rows:
                carryover = pending.slice(0, 0) if carryover is None else carryover
                count = max(_ROWS_PER_INDEX, carryover.num_rows)
                chunk = pa.concat_batches([carryover, pending[:count]])
                pending = pending[count:]
                yield _find_long_matches(chunk, match_bytes)
                last_key_rows = chunk.filter(pc.equal(chunk["key"], chunk["key"][-1]))
                carryover = last_key_rows.take(
                    np.unique(factorize(last_key_rows["piece"])[0], return_index=True)[
                        1
                    ]
                )

    return map_partitions(
        pieces.repartition("key").sortWithinPartitions("key", "doc_id", "start"),
        match_partition,
        _INTERVALS_SCHEMA,
    )


def _find_long_matches(chunk: pa.RecordBatch, match_bytes: int) -> Columns:
    """Return the intervals of the chunk's pieces that also occur in an earlier document's piece with the same key."""
    doc_ids = chunk["doc_id"].to_numpy()
    starts = chunk["start"].to_numpy()
    piece_ids, distinct_pieces = factorize(chunk["piece"])
    # A piece has the same matches in every document after its first, so one representative row covers them all.
    is_duplicate = doc_ids > _min_by_group(piece_ids, doc_ids)[piece_ids]
    group_ids, _ = factorize(2 * piece_ids + is_duplicate)
    representatives = np.unique(group_ids, return_index=True)[1]
    members, split_ids, is_later = _bisect_documents(
        chunk["key"].to_numpy()[representatives], doc_ids[representatives]
    )

    def select_pieces(mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        return (
            RaggedArray.of_bytes(
                distinct_pieces.take(piece_ids[representatives[members[mask]]])
            ),
            split_ids[mask],
        )

    index = RunLengthIndex.build(
        *select_pieces(~is_later & ~is_duplicate[representatives[members]])
    )
    lengths = index.matching_statistics(*select_pieces(is_later))
    positions = np.flatnonzero(lengths.values >= match_bytes)
    pattern_ids = lengths.row_at(positions)
    match_starts = positions - lengths.offsets[pattern_ids]
    group_bits = members[is_later][pattern_ids] << 32
    match_starts, match_stops = merge_intervals(
        group_bits | match_starts, group_bits | match_starts + lengths.values[positions]
    )
    by_group = RaggedArray(
        np.arange(len(match_starts)),
        np.searchsorted(match_starts, np.arange(len(representatives) + 1) << 32),
    )
    matches = by_group.take(group_ids)
    doc_bounds = (
        starts.repeat(matches.lengths) + (bounds[matches.values] & 0xFFFFFFFF)
        for bounds in (match_starts, match_stops)
    )
    return [doc_ids.repeat(matches.lengths), *doc_bounds]


def _bisect_documents(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recursively bisect each key's sorted documents, so that every pair is separated by exactly one split.

    Returns, for each row and each split it belongs to, the row index, the split id and whether it is in the later half.
    """
    doc_ranks = run_starts(keys, doc_ids).cumsum()
    key_starts, counts = runs(keys)
    min_ranks = doc_ranks[key_starts].repeat(counts)
    max_ranks = doc_ranks[key_starts + counts - 1].repeat(counts)
    levels = np.arange(int((max_ranks - min_ranks).max()).bit_length())[:, None]
    midpoints = min_ranks + (((doc_ranks - min_ranks) >> levels | 1) << levels)
    level, rows = np.nonzero(midpoints <= max_ranks)
    return rows, midpoints[level, rows], doc_ranks[rows] >= midpoints[level, rows]


def _merge_into_spans(intervals: DataFrame) -> DataFrame:
    """Merge each document's intervals into sorted, maximal ``spans``. Their count is bounded by the document length."""

    def merge(column: pa.Array) -> Columns:
        packed = RaggedArray.of_lists(column)
        rows, starts, stops = _merge_by_document(
            packed.rows(), packed.values >> 32, packed.values & 0xFFFFFFFF
        )
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(packed) + 1)), spans
            )
        ]

    packed = intervals.select(
        "doc_id",
        (shiftleft(col("start").cast("bigint"), 32) + col("stop")).alias("ends"),
    )
    grouped = (
        packed.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("ends").alias("ends"))
    )
    return replace_columns(grouped, ["ends"], merge, _SPANS_SCHEMA)


def _split_by_minimizer(
    texts: RaggedArray, match_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into pieces, and return each piece's row index, offset within the row, size and minimizer."""
    minimizers = _window_minimizers(texts.values, match_bytes)
    window_stops = np.maximum(texts.offsets[1:] - match_bytes + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(minimizers)] = run_starts(minimizers)
    is_boundary[texts.offsets] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, texts.offsets))
    )
    in_bounds = boundaries[:-1] < window_stops[rows]
    rows, starts, window_counts = (
        rows[in_bounds],
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
    )

    # Periodic text produces long runs of the same minimizer, so split such runs into several pieces.
    piece_counts = -(-window_counts // match_bytes)
    rows, starts, window_counts = (
        column.repeat(piece_counts) for column in (rows, starts, window_counts)
    )
    piece_offsets = concat_ranges(0, piece_counts) * match_bytes
    sizes = np.minimum(window_counts - piece_offsets, match_bytes) + match_bytes - 1
    return rows, starts + piece_offsets - texts.offsets[rows], sizes, minimizers[starts]


def _window_minimizers(data: np.ndarray, match_bytes: int) -> np.ndarray:
    seed_bytes = max(match_bytes // 2 - 1, 1)
    seeds_per_window = match_bytes - seed_bytes + 1
    minimizers = np.empty(max(len(data) - match_bytes + 1, 0), np.int64)
    words = sliding_uint64(data)
    for offset in range(0, len(minimizers), _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, len(minimizers) - offset)
        batch_words = words[offset : offset + count + match_bytes].copy()
        min_hashes = _hash_windows(
            batch_words, slice(count + seeds_per_window - 1), seed_bytes
        )
        covered = 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        minimizers[offset : offset + count] = min_hashes
    return minimizers


def _hash_windows(
    words: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes starting at each of ``positions``."""
    hashes = (words[positions] & LOW_BYTE_MASKS[min(size, 8)]) * ODD_MULTIPLIER
    for offset in range(8, size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[min(offset, size - 8) :][positions]
        hashes *= ODD_MULTIPLIER
    return hashes.view(np.int64)


def _gather_binary_slices(
    data: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Like `gather_slices`, but return a binary column and avoid building a per-byte index array."""
    width = sizes.max(initial=1)
    padded = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        positions
    ]
    return RaggedArray.of_lengths(
        padded[np.arange(width) < sizes[:, None]], sizes
    ).to_binary()


def _extract_span_bytes(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return the document id, start offset and bytes of each span in the batch."""
    texts = RaggedArray.of_bytes(batch["text"])
    rows, starts, stops = _flatten_spans(batch["spans"], texts)
    return (
        batch["doc_id"].to_numpy()[rows],
        starts,
        gather_slices(texts.values, texts.offsets[rows] + starts, stops - starts),
    )


def _flatten_spans(
    spans: pa.Array, texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = spans.value_parent_indices().to_numpy()
    starts, stops = (
        np.minimum(bounds.to_numpy(), texts.lengths[rows])
        for bounds in spans.flatten().flatten()
    )
    return rows, starts, stops


def _merge_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_codes, distinct_ids = factorize(doc_ids)
    starts, stops = merge_intervals(doc_codes << 32 | starts, doc_codes << 32 | stops)
    return (
        distinct_ids.to_numpy()[starts >> 32],
        starts & 0xFFFFFFFF,
        stops & 0xFFFFFFFF,
    )


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values
