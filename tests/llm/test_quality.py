import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from paged_events.llm import quality, queries
from paged_events.llm.rule_ensemble import Condition, RuleEnsemble
from paged_events.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_known_values():
    stats, null_stats = compute_text_statistics(
        pa.array(["Go go go.\nÉ 42 $!\nGo go go.", None])
    ).to_pylist()
    assert null_stats == dict.fromkeys(STATISTICS, 0)
    expected = [
        9,
        28 / 9,
        3,
        14 / 28,
        4 / 14,
        2 / 28,
        1 / 9,
        2 / 9,
        1 / 9,
        6 / 9,
        2 / 9,
        0,
        2 / 3,
    ]
    assert list(stats.values()) == pytest.approx(expected)


def test_rule_ensemble_learns_sparse_conjunction_and_compiles_to_expression(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.03)
    model = RuleEnsemble.fit(
        {name: values[:3000] for name, values in features.items()},
        noisy_labels[:3000].astype(int),
    )
    assert len(model.weights) < 40
    assert {"a", "b"} <= {
        condition.feature
        for condition in max(model.weights, key=lambda rule: abs(model.weights[rule]))
    }

    held_out_df = spark.createDataFrame(pa.table(features).slice(3000))
    scores = np.array(
        held_out_df.select(model.probability(struct("*"))).collect()
    ).ravel()
    assert np.mean((scores >= 0.5) == true_labels[3000:]) > 0.98


def test_scores_and_filters_edge_case_rows(spark):
    model = RuleEnsemble(
        -2.0, {(Condition("words", True, 1.5), Condition("words", False, 1000)): 4.0}
    )
    docs_df = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")],
        "score",
        "words",
    )
    rule_matches = [
        1 < len((row.text or "").encode().split()) <= 1000 for row in docs_df.collect()
    ]
    scores = [row.score for row in quality.score(docs_df, model).collect()]
    assert scores == pytest.approx(
        [0.8808 if is_match else 0.1192 for is_match in rule_matches], abs=1e-4
    )
    expected = [
        row
        for row, is_match in zip(docs_df.collect(), rule_matches, strict=True)
        if is_match
    ]
    assert quality.filter_by_quality(docs_df, model, 0.7).collect() == expected


def test_training_ignores_null_duplicate_and_unmatched_labels(spark):
    rows = [
        (doc_id, "good words." if doc_id % 2 else "$$$ ###") for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    baseline_model = quality.train(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    dirty_labels_df = spark.createDataFrame(
        [*labels, *labels, (None, 1), (3, None), (99, 0)], LABELS_SCHEMA
    )
    assert baseline_model.weights
    assert (
        quality.train(
            make_documents_df(spark, rows + rows, "quality", "statistics"),
            dirty_labels_df,
        )
        == baseline_model
    )


def test_model_trained_without_labels_defaults_to_passing_score(spark):
    model = quality.train(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score(make_documents_df(spark, []), model).collect() == []
    assert quality.score(
        make_documents_df(spark, [(1, None)]), model
    ).first().score == pytest.approx(0.75, abs=0.01)


def test_high_quality_text_is_not_penalized_for_length(
    spark, sample_folder, sample_texts
):
    positive_labels = (
        queries.read_table(spark, sample_folder, "labels")
        .where("quality = 1")
        .collect()
    )
    long_text = "\n".join(sample_texts[row.doc_id] or "" for row in positive_labels)
    assert (
        quality.score(
            make_documents_df(spark, [(1, long_text)]),
            queries.train_quality_model(spark, sample_folder),
        )
        .first()
        .score
        > 0.7
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(
    spark, sample_folder, sample_texts
):
    labels = dict(
        queries.read_table(spark, sample_folder, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    is_correct = [row.predicted == labels[row.doc_id] for row in held_out]
    assert np.mean(is_correct) >= 0.95
