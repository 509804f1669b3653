"""Queries that monitor the progress of runs and workers."""

from pyspark.sql import DataFrame, SparkSession

from paged_events.jobs import exports
from paged_events.reports import logs, progress
from paged_events.schemas import WRITE_TASKS
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder


def progress_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each run's current metrics as one JSON document, and return them."""
    tables = Tables(spark, folder)
    return exports.publish(
        progress.build_run_snapshots(tables.reports, tables.runs),
        new_scratch_folder(spark, "snapshots"),
        "json",
    )


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integer health check metrics for each run."""
    tables = Tables(spark, folder)
    return progress.summarize_health(
        progress.build_run_snapshots(tables.reports, tables.runs)
    )


def write_queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's write backlog, and whether it is large enough to trigger backpressure on its workers."""
    return progress.compute_queue_backlog(Tables(spark, folder).read(WRITE_TASKS))


def progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's totals, throughput and ETA at 15-second intervals while it is reporting."""
    tables = Tables(spark, folder)
    return progress.build_progress_log(tables.reports, tables.runs)


def checkpoint_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run's saved checkpoints into chunk counts by status, totals and progress toward its target."""
    tables = Tables(spark, folder)
    return progress.summarize_checkpoints(tables.checkpoints, tables.runs)


def worker_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's insert rate between consecutive reports, with its moving average."""
    tables = Tables(spark, folder)
    return progress.compute_worker_rates(tables.reports, tables.runs)


def worker_latency_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Return exponential moving averages of each worker's fetch and write latency."""
    return progress.compute_worker_latencies(Tables(spark, folder).reports)


def straggler_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's duration and longest reporting gap, flagging durations over twice the run's median."""
    tables = Tables(spark, folder)
    return progress.detect_stragglers(tables.reports, tables.runs)


def run_history_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each run's state and its start, warning and error counts from the service logs."""
    return logs.summarize_run_logs(Tables(spark, folder).logs)


def redact_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the logs with credential keys removed, and return each line with its redacted keys."""
    return exports.export_redacted_logs(
        Tables(spark, folder).logs, new_scratch_folder(spark, "redacted-logs")
    )
