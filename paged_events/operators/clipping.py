"""Clip pages to the time bounds of their chunk.

The source is unaware of chunks, so a page can contain events outside the requesting worker's bounds.
Pages arrive newest first, so the first event older than the chunk's start marks the chunk as complete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
)

from paged_events.operators.keyed import join_summary
from paged_events.operators.pages import (
    count_non_null,
    parse_distinct_pages,
    explode_events,
)
from paged_events.plans.chunks import with_planned_bounds
from paged_events.schemas import CHUNK_KEY, PAGE_KEY
from paged_events.storage.scratch import materialize

# Columns that `explode_kept_events` requires from an evaluated page.
KEPT_EVENT_COLUMNS = (*PAGE_KEY, "feed_id", "fetched_at", "item_ids", "kept_times")


def evaluate_pages(parsed: DataFrame) -> DataFrame:
    """Evaluate each parsed page against its ``start_ms`` and ``end_ms``. Requires no shuffle and supports streaming.

    Adds the columns:

    - ``valid`` and ``min_ts``: the count and earliest timestamp of its events, including those outside the chunk
    - ``crossed``: whether any event is older than ``start_ms``
    - ``kept_times`` and ``kept``: the timestamps and count of events before ``end_ms`` that precede the crossing
    - ``ends_chunk``: whether the worker has no more pages to request
    """
    crossing_pos = array_position(
        transform("event_times", lambda ts: ts < col("start_ms")), True
    )
    with_crossing = parsed.withColumn("_first_below", crossing_pos.cast("int"))
    crossed = col("_first_below") > 0
    read_times = F.slice(
        "event_times",
        1,
        when(crossed, col("_first_below") - 1).otherwise(size("event_times")),
    )
    evaluated = with_crossing.select(
        *parsed.columns,
        count_non_null("event_times").alias("valid"),
        array_min("event_times").alias("min_ts"),
        crossed.alias("crossed"),
        transform(read_times, lambda ts: when(ts < col("end_ms"), ts)).alias(
            "kept_times"
        ),
        (crossed | ~col("has_more") | (coalesce("next_cursor", lit("")) == "")).alias(
            "ends_chunk"
        ),
    )
    return evaluated.withColumn("kept", count_non_null("kept_times"))


def evaluate_planned_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the distinct landed pages of planned chunks and evaluate them against the planned bounds."""
    return evaluate_pages(with_planned_bounds(parse_distinct_pages(pages), runs))


def explode_kept_events(evaluated: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode evaluated pages into one row per retained event, without payloads."""
    return explode_events(evaluated, *extra_cols, times="kept_times")


def times_in_range() -> Column:
    """Return a page's ``event_times`` with out-of-bounds timestamps set to null."""
    return transform(
        "event_times",
        lambda ts: when((ts >= col("start_ms")) & (ts < col("end_ms")), ts),
    )


def clip_to_range(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the events within their page's chunk bounds, regardless of arrival order."""
    with_bounds = with_planned_bounds(parse_distinct_pages(pages), runs)
    return explode_events(with_bounds.withColumn("event_times", times_in_range()))


def clip_until_crossed(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the events an uninterrupted reader retains, stopping at the first one older than the chunk's start."""
    evaluated = materialize(
        evaluate_planned_pages(pages, runs).select(*KEPT_EVENT_COLUMNS, "crossed")
    )
    first_crossings = (
        evaluated.where("crossed")
        .groupBy(*CHUNK_KEY)
        .agg(F.min("page_seq").alias("stop_seq"))
    )
    joined = join_summary(evaluated, first_crossings, CHUNK_KEY, "left")
    return explode_kept_events(
        joined.where(isnull("stop_seq") | (col("page_seq") <= col("stop_seq")))
    )
