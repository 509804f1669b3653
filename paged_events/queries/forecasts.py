"""Queries that fit models on historical runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paged_events.models import latency, sizing, throttling, time_to_finish
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder

# Default train/test split: models are trained on data before this timestamp and evaluated on the rest.
DEFAULT_CUTOFF = datetime(2026, 1, 25, tzinfo=UTC)


def fit_latency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each endpoint's fixed latency per request and additional latency per kilobyte."""
    return latency.fit_latency_regressions(Tables(spark, folder).requests)


def predict_throttling(
    spark: SparkSession, folder: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a throttling model, and return the predicted risk for each request at or after the cutoff."""
    requests = Tables(spark, folder).requests
    return throttling.backtest_throttling(
        requests, cutoff, new_scratch_folder(spark, "throttling-model")
    ).predictions


def forecast_time_to_finish(
    spark: SparkSession, folder: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a model of remaining run time, and return its forecasts for the held-out later runs."""
    tables = Tables(spark, folder)
    model_path = new_scratch_folder(spark, "time-to-finish-model")
    return time_to_finish.backtest_time_to_finish(
        tables.reports, tables.runs, cutoff, model_path
    ).predictions


def recommend_partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the worker count and page size that minimize each feed's read time, alongside its current settings."""
    tables = Tables(spark, folder)
    return sizing.recommend_sizes(tables.runs, tables.requests, tables.reports)
