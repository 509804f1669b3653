import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from paged_events.llm import queries
from paged_events.llm.multiprobe import HashFamily, HashTables
from paged_events.llm.neighbours import measure_recall, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(50, 24))[rng.integers(0, 50, count)] + 0.2 * rng.normal(
        size=(count, 24)
    )


def compute_recall(rows, vectors: dict[int, list[float]]) -> float:
    """Return recall@10, asserting that every score is the exact distance and that ranks are ordered by score."""
    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        distances = {
            other_id: math.dist(vectors[query_id], vectors[other_id])
            for other_id in vectors
            if other_id != query_id
        }
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += [
            row.vec_id in sorted(sorted(distances), key=distances.get)[:10]
            for row in neighbours
        ]
    return np.mean(hits)


def test_probing_starts_at_home_buckets_and_returns_few_candidates():
    vectors = generate_clustered_vectors(5000)
    family = HashFamily.fit(vectors[:2000], 10, 0.95)
    home_keys = family.keys(vectors[0])
    probe_keys = family.probe_keys(vectors[0])
    assert set(probe_keys[: len(home_keys)]) == set(home_keys)
    assert len(home_keys) < len(probe_keys) == len(set(probe_keys))
    assert len(HashTables(vectors, family).candidates(vectors[0])) < len(vectors) / 10


def test_recall_across_many_shards_with_one_third_duplicate_vectors(spark):
    matrix = generate_clustered_vectors(3000)
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, sample_rows=1000, task_rows=20
    )
    recall = compute_recall(neighbours_df.collect(), dict(enumerate(matrix.tolist())))
    assert recall >= 0.9
    assert measure_recall(neighbours_df, vectors_df, queries_df) == pytest.approx(
        recall
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (4, [1e30, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns({"shard": lit("mine"), "score": lit("mine")})
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 1e30),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_query_meets_target_recall_on_sample(spark, sample_folder):
    rows = (
        queries.read_table(spark, sample_folder, "embeddings")
        .select("vec_id", "embedding")
        .dropna()
        .collect()
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_folder).collect(), dict(rows)
        )
        >= 0.9
    )
