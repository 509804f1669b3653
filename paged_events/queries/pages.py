"""Queries that expose each processing step from a landed response to a chunk's checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from paged_events.operators import chunk_state, clipping, pages
from paged_events.schemas import ITEM_KEY, PAGE_KEY
from paged_events.sources.landed_events import read_events
from paged_events.sources.tables import Tables

_EVENT = (*ITEM_KEY, "event_id", "timestamp_ms")


def normalize_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize landed pages of any envelope to a common schema: item count, pagination fields and reported total."""
    parsed_pages = pages.parse_distinct_pages(Tables(spark, folder).pages)
    return parsed_pages.select(
        *PAGE_KEY, "shape", "item_count", "has_more", "next_cursor", "total"
    )


def flatten_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per fetched record, with its position in the page."""
    return pages.extract_records(Tables(spark, folder).pages)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetched record's timestamp in epoch milliseconds, with its original format."""
    return pages.extract_record_timestamps(Tables(spark, folder).pages)


def page_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivered event with its id, timestamp and payload, before clipping and deduplication."""
    return pages.extract_delivered_events(
        Tables(spark, folder).pages, payload=True
    ).drop("fetched_at")


def clip_events_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events within the time range of the chunk they were fetched for."""
    tables = Tables(spark, folder)
    return clipping.clip_to_range(tables.pages, tables.runs).select(*_EVENT)


def clip_events_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events retained if each worker stops at the first event older than its chunk's start."""
    tables = Tables(spark, folder)
    return clipping.clip_until_crossed(tables.pages, tables.runs).select(*_EVENT)


def read_time_range(
    spark: SparkSession,
    folder: str,
    *,
    since: int = 1768176000000,
    until: int = 1768780800000
) -> DataFrame:
    """Read the retained events in a time range (default: the week from 2026-01-12), parsing only overlapping chunks."""
    tables = Tables(spark, folder)
    return read_events(tables.pages, tables.runs, since=since, until=until).select(
        *_EVENT, "payload"
    )


def page_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's fetched, valid and kept record counts, and whether it ends its chunk."""
    tables = Tables(spark, folder)
    return clipping.evaluate_planned_pages(tables.pages, tables.runs).select(
        *PAGE_KEY,
        "fetched",
        "valid",
        "kept",
        "min_ts",
        "crossed",
        "next_cursor",
        "ends_chunk"
    )


def page_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's expected insert count, with its chunk's running totals and last timestamp reached."""
    tables = Tables(spark, folder)
    totals = chunk_state.compute_running_totals(
        tables.pages, tables.runs, tables.events
    )
    return totals.select(
        *PAGE_KEY, "inserted", "fetched_total", "inserted_total", "last_ts"
    )


def chunk_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the checkpoint of every planned chunk from its landed pages."""
    tables = Tables(spark, folder)
    return chunk_state.rebuild_checkpoints(tables.pages, tables.runs, tables.events)


def persisted_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate checkpoints saved only on event writes, and report how far they lag actual progress."""
    tables = Tables(spark, folder)
    return chunk_state.simulate_checkpoints_on_write(
        tables.pages, tables.runs, tables.events
    )
