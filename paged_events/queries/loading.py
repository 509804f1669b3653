"""Queries that write events or checkpoints. They operate on copies and never modify the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct

from paged_events.functions import replies
from paged_events.jobs import ingest, write_queue
from paged_events.jobs.event_table import read_events_with_new_flag
from paged_events.jobs.live_ingest import ingest_feeds
from paged_events.jobs.runs import start_runs
from paged_events.operators.ordered import row_no, with_running_aggregates
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import (
    CHECKPOINT_STATE,
    CHECKPOINTS,
    CHUNK_KEY,
    EVENTS,
    REPORT_ORDER,
    REPORTS,
    REQUESTS,
    SOURCE_REPLIES,
    WRITE_TASKS,
)
from paged_events.sources.recording import REHEARSAL
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder
from paged_events.storage.store import Commit, Store

_EVENT_COLUMNS = ("event_id", "feed_id", "timestamp_ms", "payload")


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed pages into a new event table with checkpoints, and return that table."""
    tables = Tables(spark, folder)
    store = Store(spark, new_scratch_folder(spark, "first-load"))
    ingest.load_pages(store, tables.pages, tables.runs)
    return store.read(EVENTS).select(*_EVENT_COLUMNS)


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed pages into the existing event table, and return it with new rows flagged."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "incremental-load"), EVENTS)
    base_commit = store.last_commit()
    ingest.load_pages(store, tables.pages, tables.runs)
    return read_events_with_new_flag(store, base_commit).drop("ingested_at")


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the valid ingest runs from their saved checkpoints, and return the updated checkpoints."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "resume"), EVENTS, CHECKPOINTS)
    ingest.resume_runs(store, tables.pages, tables.runs)
    resumed_checkpoints = store.read(CHECKPOINTS).join(
        valid_ingest_runs(tables.runs), "run_id", "left_semi"
    )
    return resumed_checkpoints.select(*CHUNK_KEY, *CHECKPOINT_STATE)


def record_progress_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the runs from their saved checkpoints, and return the resulting progress reports."""
    tables = Tables(spark, folder)
    store = tables.open_store(
        new_scratch_folder(spark, "reported-resume"), EVENTS, CHECKPOINTS
    )
    ingest.resume_runs(store, tables.pages, tables.runs)
    reports = with_running_aggregates(
        store.read(REPORTS),
        CHUNK_KEY,
        REPORT_ORDER,
        rereadable=True,
        report_no=row_no(),
    )
    return reports.select(
        *CHUNK_KEY, "report_no", "fetched_count", "inserted_count", "status"
    )


def ingest_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live ingest against recorded responses, and return the event table with new rows flagged."""
    return read_events_with_new_flag(*_replay_live_ingest(spark, folder)).drop(
        "ingested_at"
    )


def fetch_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live ingest against recorded responses, and return each chunk's final status and request stats."""
    store, _ = _replay_live_ingest(spark, folder)
    request_stats = (
        store.read(REQUESTS)
        .groupBy(*CHUNK_KEY)
        .agg(
            max_by("endpoint", struct("page_seq", "attempt")).alias("endpoint"),
            count("*").alias("requests"),
            count_if(replies.is_success()).alias("pages_landed"),
            count_if(col("http_status") == replies.CURSOR_REJECTED).alias(
                "cursors_refused"
            ),
        )
    )
    return (
        store.read(CHECKPOINTS)
        .select(*CHUNK_KEY, "status", "last_ts")
        .join(request_stats, list(CHUNK_KEY))
    )


def run_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Start every configured run, in ingest or explore mode, and return the outcome of each."""
    tables = Tables(spark, folder)
    output_path = new_scratch_folder(spark, "runs")
    store = tables.open_store(f"{output_path}/store", EVENTS, CHECKPOINTS)
    return start_runs(store, tables.runs, tables.pages, tables.probes, output_path)


def commit_write_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the write queue into the event and checkpoint tables, and return each task's result."""
    tables = Tables(spark, folder)
    store = tables.open_store(
        new_scratch_folder(spark, "write-queue"), EVENTS, CHECKPOINTS
    )
    return write_queue.drain_queue(store, tables.write_tasks)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the queued event rows, and return those that were not already in the event table."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "bulk-load"), EVENTS)
    return write_queue.load_task_rows(store, tables.write_tasks).select(
        *_EVENT_COLUMNS, "task_id"
    )


def reconcile_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Reset and add checkpoints to match the current plans, and return the table with each row's origin."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "reconciled"), CHECKPOINTS)
    checkpoints = ingest.save_reconciled_checkpoints(store, tables.runs)
    return checkpoints.select(
        *CHUNK_KEY, "start_ms", "end_ms", *CHECKPOINT_STATE, "origin"
    )


def apply_checkpoint_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest queued update to each saved checkpoint, and return the checkpoint table."""
    tables = Tables(spark, folder)
    store = tables.open_store(
        new_scratch_folder(spark, "checkpoint-updates"), CHECKPOINTS
    )
    write_queue.update_checkpoints(store, tables.read(WRITE_TASKS))
    return store.read(CHECKPOINTS).drop("updated_at")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page and item that a load would reject to a quarantine table, and return that table."""
    store = Store(spark, new_scratch_folder(spark, "quarantine"))
    ingest.quarantine(store, Tables(spark, folder).pages)
    return store.read(ingest.QUARANTINE)


def _replay_live_ingest(spark: SparkSession, folder: str) -> tuple[Store, Commit]:
    """Run the live ingest against the folder's recorded responses, and return the store and its pre-ingest commit."""
    tables = Tables(spark, folder)
    store = tables.open_store(
        new_scratch_folder(spark, "live-ingest"), EVENTS, CHECKPOINTS
    )
    base_commit = store.last_commit()
    ingest_feeds(store, tables.runs, tables.read(SOURCE_REPLIES), REHEARSAL)
    return store, base_commit
