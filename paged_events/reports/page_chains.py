"""Audits of each chunk's page sequence, used to detect where events may have been lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from paged_events.functions.cursors import encode_time_cursor
from paged_events.functions.expressions import coalesce_zero
from paged_events.operators.chains import walk_chains
from paged_events.operators.chunk_state import last_page_value
from paged_events.operators.clipping import evaluate_planned_pages, times_in_range
from paged_events.operators.keyed import first_per_key
from paged_events.operators.ordered import (
    max_before,
    previous_non_null,
    with_running_aggregates,
)
from paged_events.operators.pages import parse_distinct_pages
from paged_events.schemas import CHUNK_KEY, PAGE_KEY
from paged_events.storage.scratch import materialize


def audit_page_chains(pages: DataFrame) -> DataFrame:
    """Count missing pages, unreadable pages and broken cursor links between consecutive pages per chunk."""
    links = parse_distinct_pages(pages).select(
        *PAGE_KEY, "readable", "request_cursor", "next_cursor"
    )
    with_previous = with_running_aggregates(
        links,
        CHUNK_KEY,
        ["page_seq"],
        before=previous_non_null(struct("page_seq", "readable", "next_cursor")),
    )
    follows_readable = col("before.readable") & (
        col("before.page_seq") + 1 == col("page_seq")
    )
    cursor_matches = (col("request_cursor") == col("before.next_cursor")) & (
        col("request_cursor") != ""
    )
    numbered_page_count = count_if(col("page_seq") >= 0)
    chunk_stats = with_previous.groupBy(*CHUNK_KEY).agg(
        count("*").alias("page_count"),
        greatest(F.max("page_seq") - numbered_page_count + 1, lit(0)).alias(
            "missing_pages"
        ),
        count_if(~col("readable")).alias("unreadable_pages"),
        count_if(follows_readable & ~cursor_matches.eqNullSafe(True)).alias(
            "broken_links"
        ),
        (~last_page_value("readable")).alias("ends_unreadable"),
    )
    return chunk_stats.withColumn(
        "intact", greatest("missing_pages", "unreadable_pages", "broken_links") == 0
    )


def audit_event_order(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Report violations of newest-first order and the resulting data loss for each planned chunk with events.

    ``inversions`` counts timestamp increases. ``edge_ties`` counts equal timestamps across a page
    boundary, where a cursor without an id is ambiguous. ``lost_ids`` counts the in-range ids that a
    reader misses by stopping at the first event older than the chunk's start.
    """
    items = arrays_zip(
        col("item_ids").alias("id"),
        col("event_times").alias("time"),
        times_in_range().alias("in_range"),
        col("kept_times").alias("kept"),
    )
    page_events = evaluate_planned_pages(pages, runs).select(
        *PAGE_KEY,
        "crossed",
        F.filter(items, lambda event: event.time.isNotNull()).alias("events")
    )
    sequenced_pages = with_running_aggregates(
        page_events,
        CHUNK_KEY,
        ["page_seq"],
        before=previous_non_null(try_element_at("events", lit(-1))),
        stopped=max_before(col("crossed")),
    ).where(size("events") > 0)

    first_event = get("events", 0)
    previous_times = array_prepend("events.time", col("before.time"))
    inversions = F.filter(
        zip_with("events.time", previous_times, lambda ts, prev_ts: ts > prev_ts),
        lambda x: x,
    )
    chunk_stats = materialize(
        sequenced_pages.groupBy(*CHUNK_KEY).agg(
            F.sum(size("events")).alias("event_count"),
            F.sum(size(inversions)).alias("inversions"),
            count_if(
                (first_event.time == col("before.time"))
                & (first_event.id != col("before.id"))
            ).alias("edge_ties"),
        )
    )
    out_of_order = sequenced_pages.join(
        chunk_stats.where(col("inversions") > 0), list(CHUNK_KEY), "left_semi"
    )
    return chunk_stats.join(
        _find_lost_ids(out_of_order), list(CHUNK_KEY), "left"
    ).withColumn("lost_ids", coalesce_zero("lost_ids"))


def walk_cursors(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages visited by following cursors from each planned chunk's start token, numbered by ``hop``.

    The last page of each chunk has a ``stop_reason``: ended, no_page or loop.
    """
    cursor_key = [*CHUNK_KEY, "request_cursor"]
    candidates = evaluate_planned_pages(pages, runs).where(
        col("readable") & isnotnull("request_cursor")
    )
    candidates = candidates.select(
        *cursor_key,
        col("page_seq").alias("node"),
        "next_cursor",
        "ends_chunk",
        "end_ms"
    )
    pages_by_cursor = materialize(first_per_key(candidates, cursor_key, ["node"]))
    targets = pages_by_cursor.select(
        *CHUNK_KEY,
        col("request_cursor").alias("next_cursor"),
        col("node").alias("target")
    )
    links = materialize(
        pages_by_cursor.join(targets, [*CHUNK_KEY, "next_cursor"], "left").select(
            *CHUNK_KEY,
            "node",
            when(~col("ends_chunk"), col("target")).alias("next_node"),
            "ends_chunk"
        )
    )
    start_nodes = pages_by_cursor.where(
        col("request_cursor") == encode_time_cursor(col("end_ms"))
    )
    visited = materialize(walk_chains(start_nodes, links, CHUNK_KEY))

    stop_reason = (
        when(col("ends_chunk"), "ended")
        .when(isnull("next_node"), "no_page")
        .otherwise("loop")
    )
    node_key = [*CHUNK_KEY, "node"]
    last_nodes = visited.groupBy(*CHUNK_KEY).agg(max_by("node", "hop").alias("node"))
    stop_nodes = last_nodes.join(links, node_key).select(
        *node_key, stop_reason.alias("stop_reason")
    )
    traversals = visited.join(stop_nodes, node_key, "left")
    return traversals.select(
        *CHUNK_KEY, "hop", col("node").alias("page_seq"), "stop_reason"
    )


def _find_lost_ids(sequenced_pages: DataFrame) -> DataFrame:
    """Count the in-range ids per chunk for which an uninterrupted reader drops every occurrence."""
    is_retained = isnotnull("kept") & ~col("stopped").eqNullSafe(True)
    return (
        sequenced_pages.select(*CHUNK_KEY, "stopped", inline("events"))
        .where(isnotnull("in_range"))
        .groupBy(*CHUNK_KEY, "id")
        .agg(bool_or(is_retained).alias("kept"))
        .groupBy(*CHUNK_KEY)
        .agg(count_if(~col("kept")).alias("lost_ids"))
    )
