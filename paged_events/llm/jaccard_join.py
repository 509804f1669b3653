"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The pigeonhole filter (see `pigeonhole`) prunes candidates in three stages, with no false negatives:

1. Drop documents that share too few segments with others to have a match. This removes most documents while
   shuffling only their segment signatures. The rest are deduplicated by exact text.
2. Add each text to the posting lists of its rarest segments, and assign it to a block of similar texts.
3. In each task, join one block, or two that share a posting list. The task indexes segment subsets and their
   one-deletion neighbourhoods, probes the cheapest and verifies exactly. It returns a spanning forest, never all pairs.

A large cluster of near duplicates is split across many blocks, and the same few pivot documents are replicated to
each. Documents that match the same pivot are known to be connected, so they are not compared again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    mode,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from paged_events.llm.arrays import runs
from paged_events.llm.pigeonhole import (
    SetPartitions,
    JaccardSimilarity,
    cluster_similar_sets,
)
from paged_events.llm.shared_keys import find_shared_entries
from paged_events.llm.tasks import (
    Columns,
    ScratchSpace,
    join_results,
    map_batches,
    map_partitions,
    replace_columns,
)
from paged_events.operators.components import connected_components
from paged_events.operators.keyed import join_summary
from paged_events.session import get_shuffle_partitions

# Fixed overhead added to each text's byte size, which also bounds the number of texts in a block.
_BYTES_PER_TEXT = 512
_GUESTS_OF_EACH_KIND = 12


def similarity_groups(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int = 2 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text that is null, empty or without words has no shingles and never matches. A row with a null ``doc_id`` never
    matches either, and its component is null. Rows with the same ``doc_id`` are treated as duplicates, and each gets
    a result. Other columns are ignored. ``block_bytes`` controls task size and does not affect results. Texts are
    loaded in full regardless of length, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    shingle_counts = replace_columns(
        texts,
        ["text"],
        lambda text: [similarity.hashed_sets(text).lengths],
        "n_shingles bigint",
    )
    return shingle_counts.join(
        find_near_duplicates(texts, similarity, block_bytes), "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int = 2 << 20
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    return join_results(
        docs,
        find_near_duplicates(docs, similarity, block_bytes).select("doc_id"),
        "left_anti",
    )


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of near duplicates, excluding the smallest id in each component."""
    docs = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    with ScratchSpace() as scratch:
        candidates = join_results(
            docs, scratch.table(_find_candidate_ids(docs, similarity)), "left_semi"
        )
        candidates = scratch.table(
            candidates.withColumn("digest", unhex(sha2("text", 256)))
        )
        deduplicated = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("text").alias("text")
        )
        texts = scratch.table(
            deduplicated.withColumn("weight", octet_length("text") + _BYTES_PER_TEXT)
        )
        postings = scratch.table(
            _build_prefix_postings(
                scratch.table(_compute_segment_signatures(texts, similarity))
            )
        )
        blocks = scratch.table(_assign_blocks(postings, texts, block_bytes))

        # Within a block, give each text its own cohort so that all pairs are considered.
        block_members = blocks.select("block", "doc_id").union(
            _select_block_pivots(blocks, postings, texts, block_bytes)
        )
        tiles = block_members.distinct().withColumn("cohort", col("doc_id"))
        intra_block_edges = scratch.table(
            _link_tiles(
                tiles.withColumnRenamed("block", "tile"), texts, similarity, block_bytes
            )
        )
        tiles = _tiles_between(
            postings.join(
                scratch.table(_assign_cohorts(blocks, intra_block_edges)), "doc_id"
            )
        )
        cross_block_edges = _link_tiles(tiles, texts, similarity, block_bytes)

        roots = connected_components(intra_block_edges.union(cross_block_edges))
        components = texts.select("digest", col("doc_id").alias("node")).join(
            roots, "node", "left"
        )
        components = components.select(
            "digest", coalesce("parent", "node").alias("component_id")
        )
        members = (
            candidates.select("doc_id", "digest")
            .join(components, "digest")
            .drop("digest")
        )
        return scratch.result(
            members.where(col("doc_id") != col("component_id")).distinct()
        )


def _find_candidate_ids(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the ids of documents that share at least as many segments with others as a single match requires."""

    def build_entries(batch: pa.RecordBatch) -> Columns:
        partitions = SetPartitions(similarity.hashed_sets(batch["text"]), similarity)
        signatures = partitions.signatures
        partition_idx = partitions.signatures.rows()
        min_shared = (signatures.lengths - partitions.differences).astype(np.int32)
        return [
            signatures.values,
            batch["doc_id"].to_numpy()[partitions.row][partition_idx],
            min_shared[partition_idx],
        ]

    shared_counts = (
        find_shared_entries(docs, build_entries, "needed int")
        .groupBy("doc_id", "needed")
        .count()
    )
    return shared_counts.where(col("count") >= col("needed")).select("doc_id")


def _compute_segment_signatures(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        partitions = SetPartitions(similarity.hashed_sets(batch["text"]), similarity)
        signatures = partitions.signatures.to_lists().view(pa.list_(pa.int64()))
        return [
            batch["doc_id"].take(partitions.row),
            partitions.band,
            partitions.differences,
            signatures,
        ]

    schema = "doc_id bigint, band bigint, differences bigint, signatures array<bigint>"
    return map_batches(texts.select("doc_id", "text"), compute_batch_signatures, schema)


def _build_prefix_postings(segments: DataFrame) -> DataFrame:
    """Build postings for each text's ``differences + 1`` rarest segments, omitting segments that aren't shared.

    All texts use the same segment order, so similar texts share a posting list. A text's ``anchor`` is the most
    frequent ``head`` (smallest ``doc_id``) among its segments' posting lists.
    """
    entries = segments.withColumn("signature", explode("signatures")).drop("signatures")
    signature_stats = entries.groupBy("signature").agg(
        count("*").alias("cost"), F.min("doc_id").alias("head")
    )
    sized_entries = segments.withColumn("segments", size("signatures")).withColumn(
        "signature", explode("signatures")
    )
    shared_entries = join_summary(
        sized_entries.drop("signatures"),
        signature_stats.where(col("cost") > 1),
        ["signature"],
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy("cost", "signature")
    full_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = (
        col("segments") - count("*").over(full_window) + row_number().over(cost_window)
    )
    ranked = shared_entries.withColumns(
        {"rank": rank, "anchor": mode("head", deterministic=True).over(full_window)}
    )
    return ranked.where(col("rank") <= col("differences") + 1).select(
        "doc_id", "signature", "head", "anchor"
    )


def _assign_blocks(
    postings: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Hash-partition each anchor's texts into blocks of about ``block_bytes``."""
    anchors = postings.groupBy("doc_id").agg(F.min("anchor").alias("anchor"))
    weighted_docs = anchors.join(texts.select("doc_id", "weight"), "doc_id")
    block_counts = weighted_docs.groupBy("anchor").agg(
        ceil(F.sum("weight") / block_bytes).alias("parts")
    )
    block_id = xxhash64("anchor", pmod(xxhash64("doc_id"), "parts"))
    return join_summary(weighted_docs, block_counts, ["anchor"]).select(
        "doc_id", "anchor", "parts", block_id.alias("block")
    )


def _select_block_pivots(
    blocks: DataFrame, postings: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Select pivots for each block of a split anchor: the anchor's smallest ids and most frequent posting list heads."""
    split_blocks = blocks.where(col("parts") > 1)
    weights = texts.select("doc_id", "weight")
    head_counts = (
        postings.drop("anchor")
        .join(split_blocks, "doc_id")
        .groupBy("anchor", col("head").alias("doc_id"))
        .count()
    )

    def select_top(candidates: DataFrame, *order_by: Column | str) -> DataFrame:
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy("anchor").orderBy(*order_by))
        )
        top_ranked = ranked.where(col("rank") <= _GUESTS_OF_EACH_KIND).join(
            weights, "doc_id"
        )
        return top_ranked.where(
            (col("rank") - 1) * col("weight") < block_bytes // 4
        ).select("anchor", "doc_id")

    pivots = select_top(split_blocks, "doc_id").union(
        select_top(head_counts, desc("count"), "doc_id")
    )
    return (
        split_blocks.select("anchor", "block")
        .distinct()
        .join(pivots, "anchor")
        .drop("anchor")
    )


def _assign_cohorts(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """Group texts into cohorts that need no further internal comparison: by root if it is a pivot, else by block."""
    roots = edges.groupBy(col("node").alias("doc_id")).agg(
        F.min("parent").alias("root")
    )
    with_roots = blocks.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    pivot_flags = (
        with_roots.where(col("parts") > 1)
        .groupBy("root")
        .agg((F.min("block") < F.max("block")).alias("is_guest"))
    )
    cohort = when(col("is_guest"), xxhash64("root")).otherwise(col("block"))
    return join_summary(with_roots, pivot_flags, ["root"], "left").select(
        "doc_id", cohort.alias("cohort"), xxhash64(cohort, "block").alias("block")
    )


def _tiles_between(postings: DataFrame) -> DataFrame:
    """Assign each text to a tile (block pair) for every block of another cohort that shares a posting list with it."""
    other_postings = postings.select(
        "signature",
        col("cohort").alias("other_cohort"),
        col("block").alias("other_block"),
    )
    # Pair cohorts before blocks to avoid generating pairs among the many blocks of a single cohort.
    cohorts = other_postings.drop("other_block").distinct()
    cohort_pairs = join_summary(postings, cohorts, ["signature"]).where(
        col("cohort") != col("other_cohort")
    )
    block_pairs = join_summary(
        cohort_pairs, other_postings.distinct(), ["signature", "other_cohort"]
    )
    return block_pairs.select(
        _hash_unordered_pair("block", "other_block").alias("tile"), "doc_id", "cohort"
    ).distinct()


def _hash_unordered_pair(left_col: str, right_col: str) -> Column:
    return xxhash64(least(left_col, right_col), greatest(left_col, right_col))


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting all similar texts from different cohorts within each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _rebatch_by_tile(batches, block_bytes // 2):
            doc_ids, first_idx = np.unique(
                chunk["doc_id"].to_numpy(), return_index=True
            )
            shingle_sets = similarity.exact_sets(
                chunk["text"].take(first_idx).combine_chunks()
            )
            parents = doc_ids[
                cluster_similar_sets(
                    shingle_sets, chunk["cohort"].to_numpy()[first_idx], similarity
                )
            ]
            yield [doc_ids[parents != doc_ids], parents[parents != doc_ids]]

    tile_texts = tiles.join(texts.select("doc_id", "weight", "text"), "doc_id")
    # Pin the partition count: near duplicates compress so well that Spark would coalesce the most expensive partitions.
    repartitioned = tile_texts.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return map_partitions(
        repartitioned.sortWithinPartitions("tile", "doc_id"),
        find_edges,
        "node bigint, parent bigint",
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], min_weight: int
) -> Iterator[pa.Table]:
    """Rebatch on tile boundaries, combining small tiles. This may find extra edges, but never false positives."""
    buffer, buffered_weight, last_tile = [], 0, None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        weights = batch["weight"].to_numpy()
        for start, length in zip(*runs(tiles), strict=True):
            if buffer and buffered_weight >= min_weight and tiles[start] != last_tile:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_weight = [], 0
            buffer.append(batch.slice(start, length))
            buffered_weight = buffered_weight + weights[start : start + length].sum()
            last_tile = tiles[start]
    if buffer:
        yield pa.Table.from_batches(buffer)
