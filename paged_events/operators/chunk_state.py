"""Derive chunk checkpoints from fetched pages and the events inserted from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    every,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from paged_events.functions.cursors import encode_time_cursor
from paged_events.functions.expressions import coalesce_zero
from paged_events.operators.clipping import (
    KEPT_EVENT_COLUMNS,
    evaluate_planned_pages,
    explode_kept_events,
)
from paged_events.operators.dedup import find_new_events
from paged_events.operators.ordered import (
    forward_fill,
    running_sum,
    with_running_aggregates,
)
from paged_events.plans.chunks import plan_chunks
from paged_events.schemas import ARRIVAL_ORDER, CHUNK_KEY, COMPLETED, PAGE_KEY, RUNNING
from paged_events.storage.scratch import materialize

# Non-key columns that `summarize_chunks` requires from an evaluated page.
PAGE_STAT_COLUMNS = ("fetched", "kept", "min_ts", "next_cursor", "ends_chunk")


def with_inserted_counts(evaluated: DataFrame, inserted_events: DataFrame) -> DataFrame:
    """Add the per-page count of ``inserted_events`` to the distinct ``evaluated`` pages and drop their item arrays."""
    counts = inserted_events.groupBy(*PAGE_KEY).agg(count("*").alias("inserted"))
    page_stats = evaluated.drop("item_ids", "item_texts", "event_times", "kept_times")
    return page_stats.join(counts, list(PAGE_KEY), "left").withColumn(
        "inserted", coalesce_zero("inserted")
    )


def last_page_value(col_name: str) -> Column:
    """Return an aggregate for the column's value on the page with the highest ``page_seq``, even if null."""
    return max_by(col_name, "page_seq")


def last_page_min_ts() -> Column:
    """Return an aggregate for the earliest timestamp on the last page that has events."""
    return max_by("min_ts", when(isnotnull("min_ts"), col("page_seq")))


def summarize_chunks(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `with_inserted_counts` output into each chunk's page count and resulting state."""
    return pages.groupBy(*CHUNK_KEY).agg(
        count("*").alias("pages"),
        last_page_value("next_cursor").alias("next_cursor"),
        last_page_min_ts().alias("last_ts"),
        F.sum("fetched").alias("fetched_count"),
        F.sum("inserted").alias("inserted_count"),
        when(last_page_value("ends_chunk"), COMPLETED)
        .otherwise(RUNNING)
        .alias("status"),
        *extra_aggs,
    )


def advance_checkpoints(checkpoints: DataFrame, summaries: DataFrame) -> DataFrame:
    """Advance checkpoints using the `summarize_chunks` output for the pages that follow them."""
    new_counts = {
        name: col(name) + col(f"read.{name}")
        for name in ("fetched_count", "inserted_count")
    }
    return _apply_summaries(
        checkpoints, summaries, new_counts | _position_after_reading()
    )


def update_checkpoints_after_load(
    checkpoints: DataFrame, pages: DataFrame
) -> DataFrame:
    """Update checkpoints at any position from the `with_inserted_counts` output for all their landed pages.

    A checkpoint is updated only if its bounds match those used to clip the pages, and its counts never decrease. Its
    position only advances, and only over contiguous readable pages starting at the chunk's upper bound. This ensures
    that no unstored range is skipped and no completed chunk is reopened.
    """
    starts_at_upper_bound = coalesce(
        col("request_cursor") == encode_time_cursor(col("end_ms")), lit(True)
    )
    is_contiguous = (
        (F.min("page_seq") == 0)
        & (F.max("page_seq") == count("*") - 1)
        & every("readable")
    )
    summaries = summarize_chunks(
        pages,
        (is_contiguous & min_by(starts_at_upper_bound, "page_seq")).alias("is_whole"),
        *(first(name).alias(name) for name in ("start_ms", "end_ms")),
    )
    is_caught_up = col("read.fetched_count") >= col("fetched_count")
    can_advance = col("read.is_whole") & is_caught_up & (col("status") != COMPLETED)
    updates = {
        name: when(can_advance, value).otherwise(col(name))
        for name, value in _position_after_reading().items()
    }
    updates["fetched_count"] = greatest("fetched_count", "read.fetched_count")
    updates["inserted_count"] = col("inserted_count") + col("read.inserted_count")
    return _apply_summaries(checkpoints, summaries, updates, "start_ms", "end_ms")


def compute_running_totals(
    pages: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each page's dry-run insert count, with its chunk's running totals and ``last_ts`` as of that page."""
    return with_running_aggregates(
        _dry_run_load(pages, runs, stored),
        CHUNK_KEY,
        ["page_seq"],
        fetched_total=running_sum(col("fetched")),
        inserted_total=running_sum(col("inserted")),
        last_ts=forward_fill(col("min_ts")),
    )


def rebuild_checkpoints(
    pages: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Rebuild the state of every planned chunk from its landed pages."""
    summaries = summarize_chunks(_dry_run_load(pages, runs, stored))
    defaults = {"pages": 0, "fetched_count": 0, "inserted_count": 0, "status": RUNNING}
    return (
        plan_chunks(runs)
        .select(*CHUNK_KEY)
        .join(summaries, list(CHUNK_KEY), "left")
        .fillna(defaults)
    )


def simulate_checkpoints_on_write(
    pages: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Simulate a worker that checkpoints only when writing events, returning its saved state and unsaved counts.

    Such a worker checkpoints before it knows how many rows the write inserted, and never records its completion.
    """
    page_state = struct(
        "page_seq",
        "next_cursor",
        "last_ts",
        "fetched_total",
        "inserted_total",
        "inserted",
    )
    summaries = (
        compute_running_totals(pages, runs, stored)
        .groupBy(*CHUNK_KEY)
        .agg(
            max_by(page_state, when(col("kept") > 0, col("page_seq"))).alias("saved"),
            F.sum("fetched").alias("fetched"),
            F.sum("inserted").alias("inserted"),
        )
    )
    saved_fetched = coalesce("saved.fetched_total", lit(0))
    saved_inserted = coalesce(
        col("saved.inserted_total") - col("saved.inserted"), lit(0)
    )
    return (
        plan_chunks(runs)
        .join(summaries, list(CHUNK_KEY), "left")
        .select(
            *CHUNK_KEY,
            col("saved.page_seq").alias("saved_page_seq"),
            "saved.next_cursor",
            "saved.last_ts",
            saved_fetched.alias("fetched_count"),
            saved_inserted.alias("inserted_count"),
            lit(RUNNING).alias("status"),
            (coalesce_zero("fetched") - saved_fetched).alias("unsaved_fetched"),
            (coalesce_zero("inserted") - saved_inserted).alias("unsaved_inserted"),
        )
    )


def _position_after_reading() -> dict[str, Column]:
    last_ts = coalesce("read.last_ts", "last_ts")
    return {
        "next_cursor": col("read.next_cursor"),
        "last_ts": last_ts,
        "status": col("read.status"),
    }


def _apply_summaries(
    checkpoints: DataFrame,
    summaries: DataFrame,
    updates: dict[str, Column],
    *extra_keys: str,
) -> DataFrame:
    """Update checkpoints matching a summary on the chunk key and ``extra_keys``. ``updates`` access it as ``read``."""
    nested_summaries = summaries.select(
        *CHUNK_KEY, *extra_keys, struct(*summaries.columns).alias("read")
    )
    updates = updates | {"updated_at": current_timestamp()}
    return (
        checkpoints.join(nested_summaries, [*CHUNK_KEY, *extra_keys], "left")
        .withColumns(
            {
                name: when(isnull("read"), col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        .drop("read")
    )


def _dry_run_load(pages: DataFrame, runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute `with_inserted_counts` for a simulated load, without building or shuffling payloads."""
    evaluated = materialize(
        evaluate_planned_pages(pages, runs).select(
            *KEPT_EVENT_COLUMNS, *PAGE_STAT_COLUMNS
        )
    )
    return with_inserted_counts(
        evaluated,
        find_new_events(explode_kept_events(evaluated), stored, ARRIVAL_ORDER),
    )
