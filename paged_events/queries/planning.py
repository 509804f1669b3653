"""Queries on run settings, chunk plans and time range coverage."""

from pyspark.sql import DataFrame, SparkSession

from paged_events.plans import balancing, checkpoints, chunks, coverage, settings
from paged_events.schemas import CHUNK_KEY
from paged_events.sources.tables import Tables


def validate_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's settings after applying defaults and limits, with its validation error, if any."""
    return settings.resolve_settings(Tables(spark, folder).runs).select(
        "run_id",
        "run_mode",
        "partition_count",
        "batch_size",
        "min_timestamp_ms",
        "max_timestamp_ms",
        "error",
    )


def plan_time_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Split every valid ingest run into equal-width time chunks, each with its initial cursor."""
    return chunks.plan_chunks(Tables(spark, folder).runs)


def detect_plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each run's saved checkpoints still match its plan, and whether a restart would reset them."""
    tables = Tables(spark, folder)
    return checkpoints.diff_checkpoints_against_plan(tables.checkpoints, tables.runs)


def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unfinished chunk's resume position, fallback cursor and unread time span."""
    points = checkpoints.with_resume_points(Tables(spark, folder).checkpoints)
    return points.select(
        *CHUNK_KEY, "resume_cursor", "resume_ts", "fallback_cursor", "remaining_ms"
    )


def assign_events_to_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stored event to the run and chunk that currently cover its timestamp."""
    tables = Tables(spark, folder)
    assignments = chunks.assign_to_chunks(
        tables.events.select("event_id", "feed_id", "timestamp_ms"), tables.runs
    )
    return assignments.select("event_id", *CHUNK_KEY)


def discover_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's delivered time range and the number of its events outside all run ranges."""
    tables = Tables(spark, folder)
    return coverage.compute_delivered_time_ranges(tables.pages, tables.runs)


def feed_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the time intervals in each feed that no run has read yet."""
    tables = Tables(spark, folder)
    return coverage.find_coverage_gaps(tables.checkpoints, tables.runs)


def balanced_chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan up to eight chunks per feed with equal numbers of stored events."""
    return balancing.plan_equal_count_chunks(Tables(spark, folder).events)


def split_hot_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each feed into eight equal-width chunks, bisecting any that hold more than an eighth of its events."""
    return balancing.bisect_oversized_chunks(Tables(spark, folder).events)


def approx_balanced_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the timestamp boundaries that split the event table into 64 ranges of roughly equal size."""
    return balancing.estimate_range_boundaries(Tables(spark, folder).events)
