"""Live feed ingestion: fetch all unfinished chunks and write their events incrementally.

Fetching runs in rounds, in which each active chunk paginates up to a time limit and a page limit. Each round
atomically commits its events, checkpoints, progress reports, pages and request log. A checkpoint therefore never
gets ahead of the events, and a lost executor or a killed job repeats at most one round per chunk.
"""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from paged_events.functions.cursors import encode_time_cursor
from paged_events.functions.expressions import coalesce_zero
from paged_events.functions.replies import is_success
from paged_events.jobs.ingest import (
    insert_accepted_events,
    truncate_at_first_terminal_page,
)
from paged_events.jobs.progress_reports import append_reports, build_page_reports
from paged_events.operators.chunk_state import (
    advance_checkpoints,
    summarize_chunks,
    with_inserted_counts,
)
from paged_events.operators.clipping import evaluate_pages
from paged_events.operators.page_table import build_page_rows
from paged_events.plans.checkpoints import reconcile_checkpoints, filter_unfinished
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import (
    CHECKPOINTS,
    CHUNK_KEY,
    COMPLETED,
    FAILED,
    FETCH_POSITIONS,
    PAGES,
    REQUESTS,
    RUNNING,
    UNREADABLE_REPLIES,
)
from paged_events.sources.fetching import FetchPolicy, WorkerState
from paged_events.sources.live_feed import (
    WORKER_STATE_SCHEMA,
    Source,
    StopSignal,
    fetch_wave,
)
from paged_events.storage.scratch import materialize, scratch_table
from paged_events.storage.store import Store, Transaction, read_folders

_log = logging.getLogger(__name__)


def ingest_feeds(
    store: Store,
    runs: DataFrame,
    source: Source,
    policy: FetchPolicy | None = None,
    stop: StopSignal | None = None,
) -> DataFrame:
    """Resume the unfinished chunks of all valid ingest runs from their checkpoints. Return each run's ``status``.

    If a chunk's cursor is rejected, it falls back to a time cursor for the last timestamp reached. A chunk fails on
    exhausted retries, an unreadable page or a cursor cycle. Other chunks are unaffected, and the next call retries
    the failed ones. When ``stop`` is signaled, pages already fetched are still stored.
    """
    policy = policy or FetchPolicy()
    stop = stop or StopSignal(store)
    with store.transaction() as transaction:
        checkpoints = transaction.replace(
            CHECKPOINTS,
            reconcile_checkpoints(transaction.read(CHECKPOINTS), runs).drop("origin"),
        )
    log_offset = len(transaction.commit.folders_of(REQUESTS))
    chunks = materialize(_get_unfinished_chunks(store, runs, checkpoints, policy))
    while (
        next_fetch_ms := chunks.agg(F.min("state.not_before_ms")).first()[0]
    ) is not None:
        if stop.wait(
            0 if isinstance(source, DataFrame) else next_fetch_ms / 1000 - time.time()
        ):
            break
        with store.transaction() as transaction:
            positions = _write_fetch_round(
                transaction,
                chunks,
                fetch_wave(chunks, source, policy, stop),
                log_offset,
            )
        chunks = positions.where(col("status") == RUNNING)

    statuses = materialize(_derive_run_statuses(store.read(CHECKPOINTS), runs))
    if failed_count := statuses.where(col("status") == FAILED).count():
        _log.warning("%d runs have failed chunks", failed_count)
    return statuses


def _get_unfinished_chunks(
    store: Store, runs: DataFrame, checkpoints: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return the unfinished checkpoints, each with an initial worker state and its next page sequence number."""
    settings = valid_ingest_runs(runs).select("run_id", "feed_id", "batch_size")
    next_seqs = (
        store.read(PAGES)
        .groupBy(*CHUNK_KEY)
        .agg((F.max("page_seq") + 1).alias("next_seq"))
    )
    initial_state = WorkerState(
        policy.endpoints[0], coalesce("next_cursor", encode_time_cursor(col("end_ms")))
    )
    state = struct(*map(lit, vars(initial_state).values())).cast(WORKER_STATE_SCHEMA)
    chunks = (
        filter_unfinished(checkpoints)
        .join(settings, "run_id")
        .join(next_seqs, list(CHUNK_KEY), "left")
    )
    return chunks.withColumns({"next_seq": coalesce_zero("next_seq"), "state": state})


def _write_fetch_round(
    transaction: Transaction, chunks: DataFrame, fetched: DataFrame, log_offset: int
) -> DataFrame:
    """Write the results of one fetch round, and return the updated fetch position of each chunk."""
    extra_cols = [
        name
        for name in fetched.columns
        if name not in (*PAGES.key, "feed_id", "fetched_at")
    ]
    with scratch_table(evaluate_pages(build_page_rows(fetched, *extra_cols))) as table:
        transaction.append(
            REQUESTS, table.where(isnull("state")).select(REQUESTS.columns)
        )
        responses = table.where(is_success())
        transaction.append(PAGES, responses.where("readable").select(PAGES.columns))
        transaction.append(
            UNREADABLE_REPLIES, responses.where("not readable").select(PAGES.columns)
        )
        consumed = materialize(
            truncate_at_first_terminal_page(responses.drop("body", "item_texts"))
        )
        pages = materialize(
            with_inserted_counts(
                consumed.where("readable"),
                insert_accepted_events(transaction, consumed, table),
            )
        )

        states = table.where(isnotnull("state")).select(*CHUNK_KEY, "state")
        workers = chunks.drop("state").join(states, list(CHUNK_KEY))
        new_log_folders = transaction.commit.folders_of(REQUESTS)[log_offset:]
        ok_requests = read_folders(
            table.sparkSession, new_log_folders, REQUESTS.ddl
        ).where(is_success())
        advanced = _advance_checkpoints(
            workers, pages, consumed.where("not readable"), ok_requests
        )
        positions = transaction.upsert(FETCH_POSITIONS, advanced)
    transaction.upsert(CHECKPOINTS, positions.select(CHECKPOINTS.columns))
    reports = build_page_reports(pages.withColumnRenamed("latency_ms", "fetch_ms"))
    failed_chunks = positions.where(col("status") == FAILED)
    failure_reports = failed_chunks.withColumns(
        {"page_seq": col("next_seq"), "fetch_ms": lit(None)}
    )
    append_reports(transaction, reports.union(failure_reports.select(reports.columns)))
    return positions


def _advance_checkpoints(
    workers: DataFrame, pages: DataFrame, unreadable: DataFrame, ok_requests: DataFrame
) -> DataFrame:
    """Advance the checkpoints. Workers only see the current round, so cursor cycles across rounds are detected here."""
    page_counts = pages.groupBy(*CHUNK_KEY).count()
    seen_cursors = ok_requests.select(
        *CHUNK_KEY, col("request_cursor").alias("cursor"), lit(True).alias("in_circle")
    )
    has_failed = (
        col("state.failed") | isnotnull("in_circle") | isnotnull("is_unreadable")
    )
    advanced = advance_checkpoints(workers, summarize_chunks(pages))
    return (
        advanced.withColumn("cursor", coalesce("state.cursor", "next_cursor"))
        .join(seen_cursors.distinct(), [*CHUNK_KEY, "cursor"], "left")
        .join(
            unreadable.select(*CHUNK_KEY, lit(True).alias("is_unreadable")),
            list(CHUNK_KEY),
            "left",
        )
        .join(page_counts, list(CHUNK_KEY), "left")
        .withColumns(
            {
                "status": when(col("status") == COMPLETED, COMPLETED)
                .when(has_failed, FAILED)
                .otherwise(RUNNING),
                "next_seq": col("next_seq") + coalesce_zero("count"),
                "state": col("state").withField("cursor", col("cursor")),
                "updated_at": current_timestamp(),
            }
        )
        .select(*workers.columns)
    )


def _derive_run_statuses(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate chunk statuses per run. A run is failed if any chunk has failed and none is still running."""
    status = when(bool_or(col("status") == RUNNING), RUNNING).when(
        bool_or(col("status") == FAILED), FAILED
    )
    run_checkpoints = checkpoints.join(valid_ingest_runs(runs), "run_id", "left_semi")
    return run_checkpoints.groupBy("run_id").agg(
        status.otherwise(COMPLETED).alias("status")
    )
