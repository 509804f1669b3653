"""Approximate nearest neighbour search by Euclidean distance, using multiprobe LSH (see `multiprobe`).

Vectors are hash-partitioned into shards by id, so dense clusters don't cause skew. Each task builds the hash
tables for one shard and processes one block of queries, merging the candidates from all tables and ranking them
by exact distance. A task emits only its shard's top-k results for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from paged_events.llm.multiprobe import HashFamily, HashTables, distances
from paged_events.llm.tasks import configure_session


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 10,
    recall: float = 0.96,
    sample_rows: int = 8192,
    task_rows: int = 16384,
) -> DataFrame:
    """Return each query's nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (exact distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id, and
    self-matches are excluded. All vectors are indexed, but the hashes are tuned to ``recall`` on at most
    ``sample_rows`` of them; a ``recall`` of 1 uses brute-force search. Each task processes about ``task_rows`` vectors
    and as many queries.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, contains a null or non-finite value,
    or doesn't have the most common dimension. Rows are deduplicated by id. If either input is empty, the result
    is empty.
    """
    configure_session(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors, queries = (df.where(size("embedding") == dim) for df in (vectors, queries))
    family = None
    if num_vectors and recall < 1:
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_rows)
            .withColumn("vec_id", xxhash64("vec_id"))
        )
        family = HashFamily.fit(
            _to_matrix(sample.toArrow(), dim)[1], neighbours, recall
        )

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            *_to_matrix(shard, dim),
            *_to_matrix(block, dim),
            family,
            neighbours,
            key[0].as_py() == 0
        )

    num_shards, num_blocks = (
        max(math.ceil(count / task_rows), 1) for count in (num_vectors, queries.count())
    )
    vector_shards = vectors.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    # Queries and vectors may come from the same DataFrame, and each side of a cogroup needs distinct column references.
    query_blocks = queries.toDF(*queries.columns).select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    cogrouped = vector_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= neighbours
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, neighbours: int = 10
) -> float:
    """Return the recall of ``results`` against brute-force search, or 1 if ``queries`` have no true neighbours."""
    ground_truth = nearest_neighbours(vectors, queries, neighbours, recall=1).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(avg(col("rank").isNotNull().cast("double")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    ).dropna()
    return typed.where(
        forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their vectors."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dim)[first_indices],
    )


def _search_shard(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    family: HashFamily | None,
    neighbours: int,
    full_scan_fallback: bool,
) -> pa.Table:
    """Search one shard. With ``full_scan_fallback``, rank all its vectors when a query has too few candidates."""
    tables = HashTables(vectors, family) if family else None
    all_rows = np.arange(len(ids))
    top_rows = np.full((len(queries), neighbours), -1)
    scores = np.zeros((len(queries), neighbours))
    for i, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        rows = tables.candidates(query) if tables else all_rows
        rows = all_rows if full_scan_fallback and len(rows) <= neighbours else rows
        rows = rows[ids[rows] != query_id]
        row_distances = distances(vectors[rows], query)
        if len(rows) > neighbours:
            in_top_k = (
                row_distances
                <= np.partition(row_distances, neighbours - 1)[neighbours - 1]
            )
            rows = rows[in_top_k]
            row_distances = row_distances[in_top_k]
        order = np.argsort(row_distances, kind="stable")[:neighbours]
        top_rows[i, : len(order)], scores[i, : len(order)] = (
            rows[order],
            row_distances[order],
        )
    is_match = top_rows >= 0
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "vec_id": ids[top_rows[is_match]],
            "score": scores[is_match],
        }
    )
