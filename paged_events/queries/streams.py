"""Queries that replay stored tables through the streaming jobs and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from paged_events.jobs.event_table import read_events_with_new_flag
from paged_events.schemas import (
    CHECKPOINT_STATE,
    CHECKPOINTS,
    CHUNK_KEY,
    EVENTS,
    PAGES,
    REPORTS,
    REQUESTS,
    WRITE_TASKS,
)
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder
from paged_events.storage.store import Store
from paged_events.streaming import ingest, monitors
from paged_events.streaming.files import Replay, backfill


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed pages into the existing event table, and return it with new rows flagged."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "streamed-load"), EVENTS)
    base_commit = store.last_commit()
    backfill(
        partial(ingest.ingest_pages, store, read_runs=lambda: tables.runs),
        Replay(tables, PAGES, "fetched_at"),
    )
    return read_events_with_new_flag(store, base_commit).drop("ingested_at")


def stream_commit_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the write queue into the event and checkpoint tables, and return the checkpoints."""
    tables = Tables(spark, folder)
    store = tables.open_store(
        new_scratch_folder(spark, "streamed-queue"), EVENTS, CHECKPOINTS
    )
    backfill(
        partial(ingest.commit_tasks, store), Replay(tables, WRITE_TASKS, "enqueued_at")
    )
    return store.read(CHECKPOINTS).select(*CHUNK_KEY, *CHECKPOINT_STATE, "task_id")


def stream_dedup_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream by id within a one-hour window, and count how often each id was emitted."""
    store = Store(spark, new_scratch_folder(spark, "recent-repeats"))
    pages = Replay(Tables(spark, folder), PAGES, "fetched_at")
    backfill(partial(ingest.drop_recent_repeats, store), pages)
    return (
        store.read(ingest.PASSED_EVENTS)
        .groupBy("event_id")
        .agg(count("*").alias("emitted"))
    )


def stream_chunk_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track each chunk's progress from the page stream, including whether all its pages have arrived."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_folder(spark, "chunk-progress"))
    pages = Replay(tables, PAGES, "fetched_at")
    backfill(
        partial(monitors.track_chunk_progress, store, read_runs=lambda: tables.runs),
        pages,
    )
    return monitors.current_chunk_progress(store)


def stream_throughput_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Track the exponential moving average of each worker's insert rate from the report stream."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_folder(spark, "worker-rates"))
    reports = Replay(tables, REPORTS, "reported_at")
    backfill(
        partial(monitors.track_worker_rates, store, read_runs=lambda: tables.runs),
        reports,
    )
    return monitors.current_worker_rates(store)


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Track each feed's requests per minute by outcome from the request stream."""
    store = Store(spark, new_scratch_folder(spark, "request-health"))
    backfill(
        partial(monitors.track_request_health, store),
        Replay(Tables(spark, folder), REQUESTS, "sent_at"),
    )
    return store.read(monitors.REQUEST_HEALTH)


def stream_unlanded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the successful requests whose page did not arrive in the page stream in time."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_folder(spark, "unlanded-pages"))
    requests = Replay(tables, REQUESTS, "sent_at")
    pages = Replay(tables, PAGES, "fetched_at")
    backfill(partial(monitors.track_unlanded_pages, store), requests, pages)
    return monitors.get_requests_missing_pages(store)
