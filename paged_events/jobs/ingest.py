"""Batch ingestion of landed pages into the event table.

Both full and resumed loads parse each page once, in the task that reads it, and stage the result in a scratch
table. New events and checkpoints are derived from that table and committed atomically.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from paged_events.functions.cursors import encode_time_cursor
from paged_events.jobs.event_table import insert_events
from paged_events.jobs.progress_reports import append_reports, build_page_reports
from paged_events.operators.chunk_state import (
    advance_checkpoints,
    update_checkpoints_after_load,
    summarize_chunks,
    with_inserted_counts,
)
from paged_events.operators.clipping import evaluate_pages, explode_kept_events
from paged_events.operators.keyed import join_summary, deduplicate_by_key
from paged_events.operators.page_table import (
    ROW_NO,
    build_page_rows,
    prune_to_runs,
    prefilter_pages,
    with_payloads,
)
from paged_events.operators.pages import extract_rejects
from paged_events.plans.checkpoints import reconcile_checkpoints, filter_unfinished
from paged_events.plans.chunks import with_planned_bounds
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import (
    ARRIVAL_ORDER,
    CHECKPOINTS,
    CHUNK_KEY,
    FETCH_POSITIONS,
    ITEM_KEY,
    PAGES,
    Table,
)
from paged_events.storage.scratch import materialize, scratch_table
from paged_events.storage.store import Store, Transaction

QUARANTINE = Table(
    "quarantine",
    ITEM_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_seq": "bigint not null",
        "pos": "int not null",
        "reason": "string not null",
        "raw_text": "string",
    },
)


def load_pages(store: Store, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Ingest all pages of the planned chunks, regardless of their checkpoints. Return the inserted events."""
    with store.transaction() as transaction, scratch_table(
        build_page_rows(pages, "request_cursor")
    ) as table:
        evaluated = evaluate_pages(with_planned_bounds(table, runs))
        inserted = insert_accepted_events(transaction, evaluated, table)
        loaded = deduplicate_by_key(with_inserted_counts(evaluated, inserted), PAGES)
        checkpoints = reconcile_checkpoints(transaction.read(CHECKPOINTS), runs).drop(
            "origin"
        )
        transaction.replace(
            CHECKPOINTS, update_checkpoints_after_load(checkpoints, loaded)
        )
        return inserted


def resume_runs(store: Store, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Resume valid ingest runs from their checkpoints, reporting progress per page. Return the inserted events.

    Completed chunks are skipped. The others read from the page at their saved cursor through the next terminal
    page. Pages already processed by a live ingest, possibly under a different plan, are never reprocessed.
    """
    with store.transaction() as transaction, ExitStack() as stack:
        checkpoints = materialize(
            reconcile_checkpoints(transaction.read(CHECKPOINTS), runs).drop("origin")
        )
        chunks = filter_unfinished(checkpoints).join(
            valid_ingest_runs(runs).select("run_id"), "run_id"
        )
        pages = prune_to_runs(pages, filter_unfinished(checkpoints))
        resume_points = materialize(
            _find_resume_pages(_filter_pending_pages(transaction, pages), chunks)
        )
        is_pending = col("page_seq") >= col("first_seq")
        table = stack.enter_context(
            scratch_table(
                build_page_rows(
                    prefilter_pages(pages, resume_points, CHUNK_KEY, is_pending)
                )
            )
        )

        pending = (
            deduplicate_by_key(table.drop("item_texts"), PAGES)
            .join(resume_points, list(CHUNK_KEY))
            .where(is_pending)
        )
        consumed = materialize(
            truncate_at_first_terminal_page(
                _skip_checkpointed_pages(materialize(evaluate_pages(pending)))
            )
        )
        inserted = insert_accepted_events(transaction, consumed, table)
        page_stats = materialize(with_inserted_counts(consumed, inserted))
        transaction.replace(
            CHECKPOINTS, advance_checkpoints(checkpoints, summarize_chunks(page_stats))
        )
        append_reports(
            transaction,
            build_page_reports(page_stats.withColumn("fetch_ms", lit(None))),
        )
        return inserted


def insert_accepted_events(
    transaction: Transaction, pages: DataFrame, table: DataFrame
) -> DataFrame:
    """Insert and return the new events accepted from evaluated ``pages`` of a materialized `build_page_rows` table."""
    return insert_events(
        transaction,
        explode_kept_events(pages, ROW_NO),
        ARRIVAL_ORDER,
        partial(with_payloads, table=table),
    )


def truncate_at_first_terminal_page(evaluated_pages: DataFrame) -> DataFrame:
    """Return each chunk's pages up to and including its first terminal page."""
    terminal_seqs = (
        evaluated_pages.where("ends_chunk")
        .groupBy(*CHUNK_KEY)
        .agg(F.min("page_seq").alias("last_seq"))
    )
    joined = join_summary(evaluated_pages, terminal_seqs, CHUNK_KEY, "left")
    return joined.where(isnull("last_seq") | (col("page_seq") <= col("last_seq"))).drop(
        "last_seq"
    )


def save_reconciled_checkpoints(store: Store, runs: DataFrame) -> DataFrame:
    """Reconcile the stored checkpoints with the run plans, and return them with their ``origin``."""
    with store.transaction() as transaction:
        return transaction.replace(
            CHECKPOINTS, reconcile_checkpoints(transaction.read(CHECKPOINTS), runs)
        )


def reset_checkpoints(store: Store, runs: DataFrame) -> None:
    """Reset the given runs to the start of their current plans. Required after changing a run's time range.

    Stored events are retained, so reprocessing a time range inserts only the missing events.
    """
    with store.transaction() as transaction:
        other_checkpoints = transaction.read(CHECKPOINTS).join(
            runs, "run_id", "left_anti"
        )
        transaction.replace(
            CHECKPOINTS, reconcile_checkpoints(other_checkpoints, runs).drop("origin")
        )


def quarantine(store: Store, pages: DataFrame) -> DataFrame:
    """Quarantine the records a load silently drops, for inspection. Return the newly quarantined records."""
    with store.transaction() as transaction:
        new_rejects = extract_rejects(pages).join(
            transaction.read(QUARANTINE), list(ITEM_KEY), "left_anti"
        )
        return transaction.append(QUARANTINE, new_rejects)


def _filter_pending_pages(transaction: Transaction, pages: DataFrame) -> DataFrame:
    if not transaction.commit.folders_of(FETCH_POSITIONS):
        return pages
    joined = join_summary(pages, transaction.read(FETCH_POSITIONS), CHUNK_KEY, "left")
    return joined.where(isnull("next_seq") | (col("page_seq") >= col("next_seq")))


def _find_resume_pages(pages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each chunk's bounds, counts and ``first_seq``, the first page requested with its saved cursor.

    If none matches, use the page requested with the fallback time cursor, or else the chunk's first page. In the
    last case the saved cursor is returned as ``unanswered``. This doesn't require parsing any pages.
    """

    def first_matching_seq(cursor: Column) -> Column:
        return F.min(when(col("request_cursor") == cursor, col("page_seq")))

    checkpoint_cols = (
        *CHUNK_KEY,
        "start_ms",
        "end_ms",
        "fetched_count",
        "inserted_count",
    )
    fallback = when(isnotnull("next_cursor"), encode_time_cursor(col("last_ts")))
    cursors = chunks.select(*checkpoint_cols, "next_cursor", fallback.alias("fallback"))
    matched_seq = coalesce(
        first_matching_seq(col("next_cursor")), first_matching_seq(col("fallback"))
    )
    is_cursor_pending = col("is_unanswered") & (col("next_cursor") != "")
    return (
        pages.join(cursors, list(CHUNK_KEY))
        .groupBy(*checkpoint_cols, "next_cursor")
        .agg(
            coalesce(matched_seq, F.min("page_seq")).alias("first_seq"),
            matched_seq.isNull().alias("is_unanswered"),
        )
        .select(
            *checkpoint_cols,
            "first_seq",
            when(is_cursor_pending, col("next_cursor")).alias("unanswered")
        )
    )


def _skip_checkpointed_pages(evaluated_pages: DataFrame) -> DataFrame:
    """If the saved cursor's page hasn't landed, skip all pages through the last one that returned that cursor."""
    cursor_pages = evaluated_pages.where(col("next_cursor") == col("unanswered"))
    checkpoint_seqs = cursor_pages.groupBy(*CHUNK_KEY).agg(
        F.max("page_seq").alias("saved_seq")
    )
    joined = join_summary(evaluated_pages, checkpoint_seqs, CHUNK_KEY, "left")
    return joined.where(
        isnull("saved_seq") | (col("page_seq") > col("saved_seq"))
    ).drop("saved_seq")
