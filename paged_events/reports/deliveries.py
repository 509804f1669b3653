"""Reports on the ingest outcomes of delivered events and the causes of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    struct,
    try_subtract,
    when,
)

from paged_events.functions.expressions import coalesce_zero
from paged_events.operators.clipping import (
    KEPT_EVENT_COLUMNS,
    evaluate_pages,
    explode_kept_events,
)
from paged_events.operators.components import connected_components
from paged_events.operators.dedup import find_new_events
from paged_events.operators.keyed import first_per_key, join_summary, deduplicate_by_key
from paged_events.operators.ordered import (
    previous_non_null,
    running_min,
    with_running_aggregates,
)
from paged_events.operators.page_table import ROW_NO, build_page_rows, with_payloads
from paged_events.operators.pages import (
    extract_delivered_events,
    parse_distinct_pages,
    explode_events,
    parse_pages,
)
from paged_events.plans.chunks import with_planned_bounds
from paged_events.schemas import ARRIVAL_ORDER, PAGE_KEY, PAGES
from paged_events.storage.scratch import materialize, materialize_as_table


def get_first_deliveries(pages: DataFrame) -> DataFrame:
    """Return the first delivery of each event id, with its total delivery count in ``copies``."""
    page_table = materialize_as_table(build_page_rows(pages))
    events = explode_events(deduplicate_by_key(page_table, PAGES), ROW_NO)
    first_deliveries = first_per_key(
        events, ["event_id"], ARRIVAL_ORDER, count("*").alias("copies")
    )
    return with_payloads(first_deliveries, page_table, "copies")


def classify_duplicates(pages: DataFrame) -> DataFrame:
    """Count each run's duplicate deliveries by where the previous delivery of the same event occurred."""
    delivery = struct("feed_id", *PAGE_KEY, "timestamp_ms")
    deliveries = with_running_aggregates(
        extract_delivered_events(pages),
        ["event_id"],
        ARRIVAL_ORDER,
        before=previous_non_null(delivery),
    )

    def differs_from_previous(column_name: str) -> Column:
        return col(column_name) != col("before")[column_name]

    cause = (
        when(differs_from_previous("feed_id"), "other_feed")
        .when(differs_from_previous("run_id"), "other_run")
        .when(differs_from_previous("chunk_no"), "other_chunk")
        .when(differs_from_previous("page_seq"), "other_page")
        .otherwise("same_page")
    )
    return (
        deliveries.where(isnotnull("before"))
        .groupBy("run_id", cause.alias("cause"))
        .agg(
            count("*").alias("repeats"),
            count_distinct("event_id").alias("event_count"),
            count_if(differs_from_previous("timestamp_ms")).alias("time_changed"),
        )
    )


def compute_ingest_funnel(
    pages: DataFrame, runs: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Count each run's items by the load stage that drops them; the remainder are counted as ``inserted``."""
    is_planned = isnotnull("start_ms").alias("planned")
    evaluated_pages = materialize(
        _evaluate_all_pages(pages, runs).select(
            *KEPT_EVENT_COLUMNS, "readable", "item_count", "valid", "kept", is_planned
        )
    )
    dropped_count = col("valid") - col("kept")
    pre_dedup_counts = evaluated_pages.groupBy("run_id").agg(
        count("*").alias("page_count"),
        count_if(~col("readable")).alias("unreadable_pages"),
        F.sum("item_count").alias("item_count"),
        F.sum(col("item_count") - col("valid")).alias("rejected"),
        F.sum(when(col("planned"), 0).otherwise(dropped_count)).alias("unplanned"),
        F.sum(when(col("planned"), dropped_count).otherwise(0)).alias("clipped"),
        F.sum("kept").alias("kept"),
    )
    new_deliveries = materialize(
        explode_kept_events(evaluated_pages)
        .select("event_id", *ARRIVAL_ORDER)
        .join(stored_events, "event_id", "left_anti")
    )
    new_counts = new_deliveries.groupBy("run_id").agg(count("*").alias("new"))
    first_deliveries = first_per_key(new_deliveries, ["event_id"], ARRIVAL_ORDER)
    inserted_counts = first_deliveries.groupBy("run_id").agg(
        count("*").alias("inserted")
    )
    return (
        pre_dedup_counts.join(new_counts, "run_id", "left")
        .join(inserted_counts, "run_id", "left")
        .select(
            *pre_dedup_counts.drop("kept").columns,
            (col("kept") - coalesce_zero("new")).alias("already_stored"),
            (coalesce_zero("new") - coalesce_zero("inserted")).alias("duplicates"),
            coalesce_zero("inserted"),
        )
    )


def compute_completeness(
    pages: DataFrame, runs: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Compare each feed's stored and pending event counts with the latest total reported by its source."""
    evaluated_pages = materialize(
        _evaluate_all_pages(pages, runs).select(*KEPT_EVENT_COLUMNS, "total")
    )
    arrival_key = when(isnotnull("total"), struct("fetched_at", *PAGE_KEY))
    reported_totals = evaluated_pages.groupBy("feed_id").agg(
        max_by("total", arrival_key).alias("reported_total")
    )
    pending_events = find_new_events(
        explode_kept_events(evaluated_pages), stored_events, ARRIVAL_ORDER
    )
    received_count = coalesce_zero("stored_count") + coalesce_zero("pending_count")
    return (
        reported_totals.join(
            pending_events.groupBy("feed_id").agg(count("*").alias("pending_count")),
            "feed_id",
            "left",
        )
        .join(
            stored_events.groupBy("feed_id").agg(count("*").alias("stored_count")),
            "feed_id",
            "full",
        )
        .select(
            "feed_id",
            coalesce_zero("stored_count"),
            coalesce_zero("pending_count"),
            "reported_total",
            try_subtract("reported_total", received_count).alias("shortfall"),
        )
    )


def group_overlapping_runs(pages: DataFrame) -> DataFrame:
    """Group runs that share event ids, directly or transitively, into connected components.

    Each run containing an event id is linked to the lowest run id containing it, so an event shared
    by many runs adds one edge per run instead of one per pair.
    """
    event_runs = (
        explode_events(parse_pages(pages)).select("event_id", "run_id").distinct()
    )
    edges = materialize(
        with_running_aggregates(
            event_runs, ["event_id"], ["run_id"], parent=running_min(col("run_id"))
        )
        .groupBy(col("run_id").alias("node"), "parent")
        .agg(count("*").alias("ids"))
    )
    components = connected_components(edges.where(col("parent") < col("node")))
    # Attribute each event id to its lowest run id to avoid double counting.
    id_counts = edges.where(col("parent") == col("node")).select("node", "ids")
    members = materialize(
        pages.select(col("run_id").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .join(id_counts, "node", "left")
        .select(
            col("node").alias("run_id"),
            coalesce("parent", "node").alias("group_id"),
            coalesce_zero("ids"),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_runs"), F.sum("ids").alias("group_events")
    )
    return join_summary(members, group_stats, ["group_id"]).select(
        "run_id", "group_id", "group_runs", "group_events"
    )


def _evaluate_all_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Evaluate all distinct pages. Pages of unplanned chunks have no bounds and retain no events."""
    return evaluate_pages(
        with_planned_bounds(parse_distinct_pages(pages), runs, keep_unplanned=True)
    )
