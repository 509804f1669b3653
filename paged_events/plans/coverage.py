"""Compare the time ranges covered by a feed's runs with the time range of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from paged_events.functions.expressions import MAX_LONG, MIN_LONG, exclusive_end
from paged_events.operators.ordered import max_before, with_running_aggregates
from paged_events.operators.pages import parse_distinct_pages
from paged_events.plans.chunks import get_run_ranges
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import COMPLETED


def compute_delivered_time_ranges(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """For each feed with pages, return its event time range and the number of events outside all run ranges."""
    # explode_outer emits a null timestamp for a page with no events, which keeps its feed in the result.
    events = parse_distinct_pages(pages).select(
        "feed_id",
        explode_outer(array_compact("event_times")).alias("timestamp_ms"),
        lit(True).alias("delivered"),
    )
    run_starts = valid_ingest_runs(runs).select(
        "feed_id",
        col("min_timestamp_ms").alias("timestamp_ms"),
        lit(False).alias("delivered"),
        "max_timestamp_ms",
    )
    timeline = with_running_aggregates(
        events.unionByName(run_starts, allowMissingColumns=True),
        ["feed_id"],
        ["timestamp_ms", "delivered"],
        covered_to=max_before(col("max_timestamp_ms")),
    )
    covered_count = count_if(col("timestamp_ms") <= col("covered_to"))
    return (
        timeline.where("delivered")
        .groupBy("feed_id")
        .agg(
            count("timestamp_ms").alias("event_count"),
            F.min("timestamp_ms").alias("min_ts"),
            F.max("timestamp_ms").alias("max_ts"),
            (count("timestamp_ms") - covered_count).alias("uncovered_count"),
        )
    )


def find_coverage_gaps(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each feed's maximal unread intervals between the earliest and latest times its runs request.

    Chunks are read newest first, so an unfinished chunk only covers timestamps after its ``last_ts``.
    """
    run_ranges = get_run_ranges(runs)
    unfinished_start = when(
        isnotnull("last_ts"), greatest("start_ms", exclusive_end(col("last_ts")))
    )
    covered_start = when(col("status") == COMPLETED, col("start_ms")).otherwise(
        unfinished_start
    )
    covered_ranges = (
        checkpoints.join(run_ranges.select("run_id", "feed_id"), "run_id")
        .select("feed_id", covered_start.alias("start_ms"), "end_ms")
        .where(col("start_ms") < col("end_ms"))
    )
    # Sentinel intervals mark everything outside the requested range as covered, so only gaps inside it remain.
    lower_sentinel = struct(
        lit(MIN_LONG).alias("start_ms"), F.min("start_ms").alias("end_ms")
    )
    upper_sentinel = struct(
        F.max("end_ms").alias("start_ms"), lit(MAX_LONG).alias("end_ms")
    )
    sentinels = run_ranges.groupBy("feed_id").agg(
        array(lower_sentinel, upper_sentinel).alias("sides")
    )
    sentinel_ranges = sentinels.select("feed_id", inline("sides"))

    timeline = with_running_aggregates(
        covered_ranges.unionByName(sentinel_ranges),
        ["feed_id"],
        ["start_ms"],
        gap_start_ms=max_before(col("end_ms")),
    )
    gaps = timeline.select(
        "feed_id", "gap_start_ms", col("start_ms").alias("gap_end_ms")
    )
    return gaps.where(col("gap_start_ms") < col("gap_end_ms"))
