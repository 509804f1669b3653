import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paged_events.llm import jaccard_join, queries
from paged_events.llm.jaccard_join import drop_near_duplicates, similarity_groups
from paged_events.llm.pigeonhole import JaccardSimilarity, cluster_similar_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)

STRICT_SIMILARITY = JaccardSimilarity(3, Fraction(9, 10))


def brute_force_clusters(
    texts: dict[int, str], similarity: JaccardSimilarity
) -> list[tuple[int, int, int]]:
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= similarity.threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(texts)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts of varying length by editing earlier ones, so that many pairs lie close to any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, size, 60)
        for size in (1, 4, 9, 13, 20, 29, 43, 64, 93, 140, 400)
    ]
    while len(texts) < count:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        STRICT_SIMILARITY,
        JaccardSimilarity(),
        JaccardSimilarity(1, Fraction(1, 2)),
        JaccardSimilarity(2, Fraction(1)),
    ],
)
@pytest.mark.parametrize("seed", range(3))
def test_single_block_clustering_matches_brute_force(similarity, seed):
    texts = generate_near_duplicates(seed, 300)
    roots = cluster_similar_sets(
        similarity.exact_sets(pa.array(texts)), np.arange(len(texts)), similarity
    )
    assert roots.tolist() == [
        root for _, _, root in brute_force_clusters(dict(enumerate(texts)), similarity)
    ]


@pytest.mark.parametrize("similarity", [STRICT_SIMILARITY, JaccardSimilarity()])
def test_multi_block_clustering_matches_brute_force(spark, as_if_huge, similarity):
    texts = dict(enumerate(generate_near_duplicates(7, 400)))
    clusters_df = similarity_groups(
        make_documents_df(spark, texts.items()), similarity, block_bytes=4000
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, similarity)


def test_large_cluster_with_leading_outlier_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    words = random_words(random.Random(0), 200)
    tile_row_counts = []
    texts = [" ".join(words[:170]), *(f"{' '.join(words)} own{i}" for i in range(3000))]
    original_tiles_between = jaccard_join._tiles_between

    def spy_tiles_between(postings):
        tile_row_counts.append(original_tiles_between(postings).count())
        return original_tiles_between(postings)

    monkeypatch.setattr(jaccard_join, "_tiles_between", spy_tiles_between)
    clusters_df = similarity_groups(
        make_documents_df(spark, enumerate(texts)),
        STRICT_SIMILARITY,
        block_bytes=100_000,
    )
    assert sorted(clusters_df.groupBy("component_id").count().collect()) == [
        (0, 1),
        (1, 3000),
    ]
    assert tile_row_counts[0] < 2 * len(texts)


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    twelve_words = "a b c d e f g h i j k l"
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "Hi There",
                "hi\tthere\n",
                "É",
                "é",
                twelve_words,
                twelve_words[:-2],
            ]
        )
    )
    expected = brute_force_clusters(texts, STRICT_SIMILARITY)
    assert expected[-1] == (29, 9, 28)
    docs_df = make_documents_df(
        spark,
        [*texts.items(), (25, texts[25]), (None, "hi there")],
        "component_id",
        "digest",
        "weight",
    )
    result = similarity_groups(docs_df, STRICT_SIMILARITY).orderBy("doc_id").collect()
    assert result == [(None, 1, None), *sorted([*expected, expected[25]])]


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [(3, "same words"), (1, "Same  words"), (2, None), (None, "same words")],
        "component_id",
    )
    deduplicated = (
        drop_near_duplicates(docs_df, JaccardSimilarity()).orderBy("doc_id").collect()
    )
    assert deduplicated == [
        (None, "same words", "mine"),
        (1, "Same  words", "mine"),
        (2, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        similarity_groups(make_documents_df(spark, []), STRICT_SIMILARITY).collect()
        == []
    )


def test_query_matches_brute_force_on_sample(spark, sample_folder, sample_texts):
    assert sorted(
        queries.near_duplicate_groups(spark, sample_folder).collect()
    ) == brute_force_clusters(sample_texts, STRICT_SIMILARITY)
