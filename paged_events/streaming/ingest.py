"""Streaming jobs that ingest events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from paged_events.jobs.ingest import insert_accepted_events
from paged_events.jobs.write_queue import validate_tasks, write_validated_tasks
from paged_events.operators.clipping import evaluate_pages
from paged_events.operators.keyed import first_per_key
from paged_events.operators.page_table import ROW_NO, build_page_rows, with_payloads
from paged_events.operators.pages import explode_events
from paged_events.plans.chunks import with_planned_bounds
from paged_events.schemas import ARRIVAL_ORDER, ITEM_KEY, Table
from paged_events.storage.scratch import scratch_table
from paged_events.storage.store import Store, Transaction, read_folders
from paged_events.streaming.runner import RunsReader, StreamJob

# Each folder in the deduplication state has a commit property with this prefix: the stream time when it was written.
_PASSED_AT_PREFIX = "passed_at:"

PASSED_EVENTS = Table(
    "passed_events",
    ITEM_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_seq": "bigint not null",
        "pos": "int not null",
        "feed_id": "bigint not null",
        "fetched_at": "timestamp not null",
        "event_id": "string not null",
        "timestamp_ms": "bigint not null",
        "payload": "string not null",
    },
)


def ingest_pages(
    store: Store, pages: DataFrame, read_runs: RunsReader, *, every: str | None = None
) -> StreamJob:
    """Insert the accepted events from a stream of pages into the event table, globally deduplicated by id.

    The event table itself is the deduplication state, so duplicates are detected no matter how late or old
    they are. Each commit reports the number of events that its batch inserted.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with scratch_table(build_page_rows(batch_df), store.spark) as page_rows:
            insert_accepted_events(
                transaction,
                evaluate_pages(with_planned_bounds(page_rows, read_runs())),
                page_rows,
            )

    return StreamJob(store, "ingest_pages", pages, write_batch, every=every)


def commit_tasks(
    store: Store, tasks: DataFrame, *, every: str | None = None
) -> StreamJob:
    """Apply a stream of queued writes. A late task inserts its events but never moves a checkpoint backwards."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with scratch_table(batch_df) as validated_tasks:
            write_validated_tasks(transaction, validated_tasks)

    return StreamJob(
        store, "commit_tasks", validate_tasks(tasks), write_batch, every=every
    )


def drop_recent_repeats(
    store: Store,
    pages: DataFrame,
    *,
    memory: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamJob:
    """Append a stream's events to `PASSED_EVENTS`, deduplicated by id within the ``memory`` time window.

    The newest folders of that table are the deduplication state. A folder expires from the state once stream time
    (the maximum ``fetched_at``) has advanced by ``memory``. This bounds the work per batch, but a duplicate may be
    emitted after its id expires. Late pages are never dropped: an id that isn't in the state is always emitted.
    """
    ttl_micros = memory // timedelta(microseconds=1)

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        properties = transaction.commit.properties
        folders = list(transaction.commit.folders_of(PASSED_EVENTS))
        folder_times = {
            key: ts
            for key, ts in properties.items()
            if key.startswith(_PASSED_AT_PREFIX)
        }
        state_folders = [
            folders[int(key.removeprefix(_PASSED_AT_PREFIX))] for key in folder_times
        ]
        recent_events = read_folders(
            store.spark, state_folders, PASSED_EVENTS.ddl
        ).alias("seen")
        gap_micros = F.abs(
            unix_micros("new.fetched_at") - unix_micros("seen.fetched_at")
        )
        is_duplicate = (col("new.event_id") == col("seen.event_id")) & (
            gap_micros < ttl_micros
        )
        with scratch_table(build_page_rows(batch_df), store.spark) as page_rows:
            new_events = (
                explode_events(page_rows, ROW_NO)
                .alias("new")
                .join(recent_events, is_duplicate, "left_anti")
            )
            transaction.append(
                PASSED_EVENTS,
                with_payloads(
                    first_per_key(new_events, ["event_id"], ARRIVAL_ORDER), page_rows
                ),
            )
            stream_time = max(
                [
                    page_rows.agg(F.max(unix_micros("fetched_at"))).first()[0] or 0,
                    *folder_times.values(),
                ]
            )
        properties[f"{_PASSED_AT_PREFIX}{len(folders)}"] = stream_time
        for key in (
            key for key, ts in folder_times.items() if ts + ttl_micros <= stream_time
        ):
            del properties[key]

    return StreamJob(store, "drop_recent_repeats", pages, write_batch, every=every)
