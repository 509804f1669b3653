import json
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from paged_events.models import sizing, throttling, time_to_finish
from paged_events.queries.forecasts import DEFAULT_CUTOFF, recommend_partition_count
from paged_events.schemas import REPORTS, REQUESTS, RUNS
from paged_events.sources.tables import Tables
from tests.helpers import (
    START,
    collect_dicts,
    make_df,
    make_report,
    request,
    make_run,
    run_sql_definition,
    read_table_rows,
    collect_tuples,
)


def collect_features(examples_df, key_col):
    return dict(
        collect_tuples(examples_df.select(key_col, vector_to_array("features")))
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_throttling_model_meets_auc_threshold_on_holdout_requests(
    spark, data_dir, tmp_path, size
):
    history = Tables(spark, data_dir / size)
    backtest = throttling.backtest_throttling(
        history.requests, DEFAULT_CUTOFF, str(tmp_path)
    )
    predictions = collect_tuples(backtest.predictions)
    holdout_requests = [
        row
        for row in read_table_rows(history.folder, REQUESTS)
        if row["sent_at"] >= DEFAULT_CUTOFF
    ]
    assert [row[:2] for row in predictions] == sorted(
        {(row["request_id"], row["http_status"] == 429) for row in holdout_requests}
    )

    negative_scores = sorted(
        score for _, throttled, score in predictions if not throttled
    )
    auc = statistics.fmean(
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score))
        / 2
        / len(negative_scores)
        for _, throttled, score in predictions
        if throttled
    )
    assert auc >= 0.9
    model_card = json.loads(next(tmp_path.glob("*/card.json")).read_text())
    assert model_card["quality"]["area_under_roc"] == pytest.approx(auc)
    assert PipelineModel.load(backtest.model_path).stages[0].numFeatures == len(
        model_card["features"]
    )


def test_throttling_features_do_not_leak_current_simultaneous_or_future_responses(
    spark, any_size
):
    def build_features(status, overrides):
        rows = [
            request(1, 0, 429, retry_after="9"),
            *(
                request(request_id, request_id // 2, status, **overrides)
                for request_id in range(2, 9)
            ),
        ]
        return collect_features(
            throttling.build_throttling_examples(make_df(spark, REQUESTS, rows)),
            "request_id",
        )

    baseline_features = build_features(200, {})
    throttled_features = build_features(
        429, {"rate_remaining": "0", "rate_reset": "30", "latency_ms": 900}
    )
    assert [
        request_id
        for request_id in baseline_features
        if baseline_features[request_id] == throttled_features[request_id]
    ] == [1, 2, 3]


def test_forecasts_outperform_median_baseline_on_holdout_runs(
    spark, data_dir, tmp_path
):
    history = Tables(spark, data_dir / "sf0.1")
    backtest = time_to_finish.backtest_time_to_finish(
        history.reports, history.runs, DEFAULT_CUTOFF, str(tmp_path)
    )
    reports_by_run = defaultdict(list)
    for row in sorted(
        read_table_rows(history.folder, REPORTS),
        key=lambda row: (row["reported_at"], row["report_id"]),
    ):
        reports_by_run[row["run_id"]].append(row)
    train_labels, holdout_labels = {}, {}
    for run in read_table_rows(history.folder, RUNS):
        rows = reports_by_run[run["run_id"]]
        is_completed = set(
            {row["chunk_no"]: row["status"] for row in rows}.values()
        ) == {"completed"}
        for row in rows:
            remaining_seconds = (
                (rows[-1]["reported_at"] - row["reported_at"]).total_seconds()
                if is_completed
                else None
            )
            (train_labels if run["started_at"] < DEFAULT_CUTOFF else holdout_labels)[
                row["report_id"]
            ] = remaining_seconds

    forecasts = collect_tuples(
        backtest.predictions, "report_id", "actual_seconds", "predicted_seconds"
    )
    assert [row[:2] for row in forecasts] == sorted(holdout_labels.items())
    assert all(0 <= predicted < math.inf for *_, predicted in forecasts)

    def mean_log_error(pairs):
        return statistics.fmean(
            abs(math.log1p(actual) - math.log1p(predicted))
            for actual, predicted in pairs
            if actual is not None
        )

    median = statistics.median(
        label for label in train_labels.values() if label is not None
    )
    assert backtest.quality["mean_log_error"] == pytest.approx(
        mean_log_error(row[1:] for row in forecasts)
    )
    assert backtest.quality["mean_log_error"] < 0.9 * mean_log_error(
        (actual, median) for _, actual, _ in forecasts
    )


def test_forecast_features_do_not_leak_future_reports(spark, any_size):
    statuses = ["running"] * 7 + ["completed"] * 2
    reports = [
        make_report(i, i // 2, 10 * i, chunk_no=i % 2, status=status)
        for i, status in enumerate(statuses)
    ]
    runs = make_df(spark, RUNS, [make_run(partition_count=2, target_events=200)])
    full_features, truncated_features = (
        collect_features(
            time_to_finish.build_forecast_examples(make_df(spark, REPORTS, rows), runs),
            "report_id",
        )
        for rows in (reports, reports[:5])
    )
    assert truncated_features == {
        report_id: full_features[report_id] for report_id in range(5)
    }


def test_models_predict_without_training_data(spark, tmp_path):
    throttling_backtest = throttling.backtest_throttling(
        make_df(spark, REQUESTS, [request(1, 5)]), START, str(tmp_path)
    )
    assert collect_tuples(throttling_backtest.predictions) == [(1, False, 0.5)]
    assert throttling_backtest.quality == {"area_under_roc": None}

    reports = make_df(spark, REPORTS, [make_report(1, 5, 10)])
    runs = make_df(spark, RUNS, [make_run()])
    forecast_backtest = time_to_finish.backtest_time_to_finish(
        reports, runs, START, str(tmp_path)
    )
    [(*ids_and_label, predicted)] = collect_tuples(forecast_backtest.predictions)
    assert ids_and_label == [1, 1, None] and 0 <= predicted < math.inf


def test_recommends_more_workers_only_when_runtime_improves(spark):
    volumes = {"small": 20, "large": 3_000_000_000, "large but rationed": 30_000_000}
    runs = [
        make_run(feed_id, feed_id=feed_id, batch_size=10, target_events=volume)
        for feed_id, volume in enumerate(volumes.values())
    ]
    quota = {"rate_limit": "10", "rate_reset": "60"}
    requests = [
        request(
            page_size + feed_id,
            chunk_no / 2,
            feed_id=feed_id,
            chunk_no=chunk_no,
            page_limit=page_size,
            response_bytes=200 * page_size,
        )
        | {"latency_ms": 200 + page_size // 10}
        | (quota if feed_id == 2 else {})
        for feed_id in range(3)
        for chunk_no, page_size in enumerate((10, 1000))
    ]
    history = make_df(spark, REQUESTS, requests), make_df(spark, REPORTS, [])
    recommendations = sizing.recommend_sizes(make_df(spark, RUNS, runs), *history)
    # Workers started 500 ms apart, and a full page takes 700 ms to fetch and 500 ms to write.
    optimal_workers = min(
        range(1, 100_000), key=lambda workers: 500 * workers + 600_000 / workers * 1200
    )
    assert collect_tuples(
        recommendations, "feed_id", "partition_count", "batch_size"
    ) == [(0, 1, 50), (1, optimal_workers, 5000), (2, 1, 5000)]


def test_recommendations_cover_every_feed_and_never_increase_estimated_runtime(
    spark, folder
):
    recommendations = collect_dicts(recommend_partition_count(spark, folder))
    feed_ids = {
        row["feed_id"] for row in run_sql_definition(folder, "valid_ingest_runs")
    }
    assert sorted(row["feed_id"] for row in recommendations) == sorted(feed_ids)
    assert all(
        0 < row["estimated_seconds"] <= row["current_estimated_seconds"]
        for row in recommendations
    )
