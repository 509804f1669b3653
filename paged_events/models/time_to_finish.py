"""Forecast a run's remaining time with a model trained on completed runs."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    every,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
    when,
)

from paged_events.functions.expressions import seconds_between
from paged_events.models.training import (
    Backtest,
    assemble_features,
    fit_model,
    save_model,
)
from paged_events.operators.keyed import join_summary, last_per_key, deduplicate_by_key
from paged_events.operators.ordered import (
    previous_non_null,
    row_no,
    running_sum,
    with_running_aggregates,
)
from paged_events.plans.settings import resolve_settings
from paged_events.schemas import CHUNK_KEY, COMPLETED, REPORT_ORDER, REPORTS
from paged_events.storage.scratch import materialize

# Keeps forecasts finite for out-of-distribution runs; e^20 seconds is about 15 years.
_MAX_LOG_SECONDS = 20.0


def backtest_time_to_finish(
    reports: DataFrame, runs: DataFrame, cutoff: datetime, model_dir: str
) -> Backtest:
    """Train on completed runs started before ``cutoff``, score each report of later runs, and save the model.

    The model is a ridge regression on ``ln(1 + remaining seconds)``. The evaluation metric is the
    mean absolute error on that scale.
    """
    features = _build_features()
    examples = materialize(build_forecast_examples(reports, runs))
    is_train = col("started_at") < lit(cutoff)
    model = fit_model(
        LinearRegression(solver="normal", regParam=0.1),
        examples.where(is_train & isnotnull("label")),
    )
    predictions = forecast(model, examples.where(~is_train))
    mean_log_error = avg(F.abs(log1p("predicted_seconds") - log1p("actual_seconds")))
    metrics = {"mean_log_error": predictions.agg(mean_log_error).first()[0]}
    return Backtest(
        predictions,
        metrics,
        save_model(reports.sparkSession, model, model_dir, features, metrics),
    )


def build_forecast_examples(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each distinct report of a known run, with the run's ``features`` as of that report.

    ``actual_seconds`` is the remaining time and ``label`` is its log1p. Both are null for incomplete runs.
    """
    states = last_per_key(
        reports.select(*CHUNK_KEY, *REPORT_ORDER, "status"), CHUNK_KEY, REPORT_ORDER
    )
    finished_at = when(every(col("status") == COMPLETED), F.max("reported_at"))
    run_summaries = resolve_settings(runs).join(
        states.groupBy("run_id").agg(finished_at.alias("finished_at")), "run_id"
    )
    actual_seconds = seconds_between("reported_at", "finished_at")
    return join_summary(_compute_run_totals(reports), run_summaries, ["run_id"]).select(
        "report_id",
        "run_id",
        "started_at",
        actual_seconds.alias("actual_seconds"),
        log1p(actual_seconds).alias("label"),
        assemble_features(_build_features()).alias("features"),
    )


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict the remaining run time, ``predicted_seconds``, for each report from `build_forecast_examples`."""
    log_seconds = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_SECONDS))
    return model.transform(examples).select(
        "report_id",
        "run_id",
        "actual_seconds",
        expm1(log_seconds).alias("predicted_seconds"),
    )


def _compute_run_totals(reports: DataFrame) -> DataFrame:
    """Compute run totals as of each distinct report by summing the latest state of each chunk."""
    counters = {
        "fetched": col("fetched_count").cast("double"),
        "inserted": col("inserted_count").cast("double"),
        "chunks_seen": lit(1),
        "chunks_done": (col("status") == COMPLETED).cast("int"),
    }
    state = struct(*(value.alias(name) for name, value in counters.items()))
    states = deduplicate_by_key(reports, REPORTS).select(
        *CHUNK_KEY, *REPORT_ORDER, state.alias("state")
    )
    transitions = with_running_aggregates(
        states, CHUNK_KEY, REPORT_ORDER, before=previous_non_null(col("state"))
    )
    current = col("state")
    previous = col("before")
    totals = {
        name: running_sum(current[name] - coalesce(previous[name], lit(0)))
        for name in counters
    }
    return with_running_aggregates(
        transitions, ["run_id"], REPORT_ORDER, report_count=row_no(), **totals
    )


def _build_features() -> dict[str, Column]:
    def safe_log1p(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    elapsed = greatest(seconds_between("started_at", "reported_at"), lit(0.0))
    total_chunks = greatest("partition_count", "chunks_seen")
    chunks_left = total_chunks - col("chunks_done")
    has_target = col("target_events") > 0
    pages_left = when(
        has_target, (col("target_events") - col("inserted")) / col("batch_size")
    )
    seconds_per_report = elapsed / col("report_count")
    in_progress_features = {
        "is_open": lit(1),
        "elapsed": safe_log1p(elapsed),
        "pace": safe_log1p(seconds_per_report),
        "reports": safe_log1p(col("report_count")),
        "reports_per_chunk": safe_log1p(col("report_count") / col("chunks_seen")),
        "chunks": safe_log1p(total_chunks),
        "chunks_left": safe_log1p(chunks_left),
        "chunks_unseen": safe_log1p(total_chunks - col("chunks_seen")),
        "share_left": chunks_left / total_chunks,
        "page_size": safe_log1p(col("batch_size")),
        "fetched": safe_log1p(col("fetched")),
        "has_target": has_target.cast("int"),
        "pages_left": safe_log1p(pages_left),
        "seconds_at_this_pace": safe_log1p(pages_left * seconds_per_report),
    }
    return {
        name: when(chunks_left > 0, value)
        for name, value in in_progress_features.items()
    }
