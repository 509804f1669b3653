"""Skew-aware chunk plans that use a feed's event distribution to balance load across workers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from paged_events.functions.expressions import ceil_div, exclusive_end, floor_div
from paged_events.operators.ordered import (
    group_sum,
    running_sum,
    with_running_aggregates,
)
from paged_events.operators.ranges import sum_within_ranges
from paged_events.plans.chunks import chunk_start
from paged_events.plans.settings import DEFAULT_PARTITION_COUNT
from paged_events.storage.scratch import materialize

# Size of the KLL quantile sketch. Keeps the rank error near 0.02% of the row count.
_SKETCH_SIZE = 16_384
_SKETCH_GROUPS = 256


def plan_equal_count_chunks(
    events: DataFrame, chunk_count: int = DEFAULT_PARTITION_COUNT
) -> DataFrame:
    """Split each feed into up to ``chunk_count`` chunks at exact quantiles. Equal timestamps stay in one chunk."""
    timestamp_ranks = _with_rank_spans(_count_events_per_timestamp(events))

    def count_boundaries_below(rank_col: str) -> Column:
        return ceil_div(col(rank_col) * chunk_count, col("total"))

    is_boundary = count_boundaries_below("below") < count_boundaries_below("through")
    # This filter limits each window partition to chunk_count + 1 rows.
    candidates = timestamp_ranks.where(is_boundary | (col("through") == col("total")))
    feed_window = Window.partitionBy("feed_id")
    ordered_window = feed_window.orderBy("timestamp_ms")
    bounds = candidates.withColumn(
        "feed_end_ms", exclusive_end(F.max("timestamp_ms").over(feed_window))
    ).where(is_boundary)
    return bounds.select(
        "feed_id",
        (row_number().over(ordered_window) - 1).alias("chunk_no"),
        col("timestamp_ms").alias("start_ms"),
        coalesce(lead("timestamp_ms").over(ordered_window), "feed_end_ms").alias(
            "end_ms"
        ),
        (coalesce(lead("below").over(ordered_window), "total") - col("below")).alias(
            "event_count"
        ),
    )


def bisect_oversized_chunks(
    events: DataFrame, chunk_count: int = DEFAULT_PARTITION_COUNT
) -> DataFrame:
    """Bisect each feed's equal-width chunks until each is within the target size or has a single timestamp.

    The target size (``share``) is the feed's event count divided by ``chunk_count``, rounded up.
    To avoid one pass per depth, quantile points are spaced at half the target size, so an oversized
    chunk contains two consecutive points. Only the few chunks that do are bisected, all candidates
    are counted in a single pass, and the counts determine which of them are final.
    """
    histogram = materialize(_count_events_per_timestamp(events))
    candidates = _build_candidate_chunks(
        _compute_quantile_points(histogram, chunk_count), chunk_count
    )
    counted = sum_within_ranges(
        candidates, histogram, ["feed_id"], event_count=col("events"), time_count=lit(1)
    )

    def is_oversized(event_count: Column, time_count: Column) -> Column:
        return (event_count > col("share")) & (time_count > 1)

    sibling_window = Window.partitionBy("feed_id", "depth", "parent_start_ms")
    parent_oversized = is_oversized(
        F.sum("event_count").over(sibling_window),
        F.sum("time_count").over(sibling_window),
    )
    return (
        counted.withColumn("reached", (col("depth") == 0) | parent_oversized)
        .where(col("reached") & ~is_oversized(col("event_count"), col("time_count")))
        .select("feed_id", "start_ms", "end_ms", "depth", "event_count")
    )


def estimate_range_boundaries(events: DataFrame, range_count: int = 64) -> DataFrame:
    """Estimate the timestamps that split the table into ``range_count`` equal-count ranges, without sorting."""
    sketches = events.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        kll_sketch_agg_bigint("timestamp_ms", _SKETCH_SIZE).alias("sketch"),
        count("*").alias("event_count"),
    )
    merged = sketches.agg(
        kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        F.sum("event_count").alias("event_count"),
    )
    probabilities = lit(
        [boundary_no / range_count for boundary_no in range(1, range_count)]
    ).cast("array<double>")
    boundaries = when(
        col("event_count") > 0, kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    return merged.select(
        posexplode(boundaries).alias("index", "cut_ms"), "event_count"
    ).select((col("index") + 1).alias("cut_no"), "cut_ms", "event_count")


def _count_events_per_timestamp(events: DataFrame) -> DataFrame:
    return events.groupBy("feed_id", "timestamp_ms").agg(count("*").alias("events"))


def _with_rank_spans(histogram: DataFrame, *, rereadable: bool = False) -> DataFrame:
    """Add each feed's ``total`` event count and its exclusive (``below``) and inclusive (``through``) running counts."""
    ranked = with_running_aggregates(
        histogram,
        ["feed_id"],
        ["timestamp_ms"],
        rereadable=rereadable,
        through=running_sum(col("events")),
        total=group_sum(col("events")),
    )
    return ranked.withColumn("below", col("through") - col("events"))


def _compute_quantile_points(histogram: DataFrame, chunk_count: int) -> DataFrame:
    """Compute each feed's time range, target chunk size (``share``) and at most ``2 * chunk_count`` quantile points."""
    target_size = ceil_div(col("total"), chunk_count)
    spacing = ceil_div(target_size, 2)
    point_count = (
        ceil_div(col("through"), spacing) - ceil_div(col("below"), spacing)
    ).cast("int")
    return (
        _with_rank_spans(histogram, rereadable=True)
        .withColumn("here", point_count)
        .where((col("here") > 0) | (col("through") == col("total")))
        .groupBy("feed_id")
        .agg(
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.max(target_size).alias("share"),
            sort_array(
                flatten(collect_list(array_repeat("timestamp_ms", "here")))
            ).alias("landmarks"),
        )
    )


def _build_candidate_chunks(feeds: DataFrame, chunk_count: int) -> DataFrame:
    """Return the equal-width chunks, plus both halves of every subrange with two consecutive quantile points."""
    plan = (col("first_ms"), col("last_ms"), lit(chunk_count))
    chunk_no = col("chunk_no")
    root = col("root")
    start = chunk_start(*plan, chunk_no)
    end = chunk_start(*plan, chunk_no + 1)
    roots = (
        feeds.withColumn("chunk_no", explode(lit(list(range(chunk_count)))))
        .where(start < end)
        .withColumn("root", _range_struct(start, end, lit(0), start))
        .withColumn(
            "landmarks",
            F.filter(
                "landmarks", lambda timestamp_ms: _range_contains(root, timestamp_ms)
            ),
        )
    )
    next_points = F.slice("landmarks", 2, size("landmarks"))
    paths = zip_with(
        "landmarks", next_points, lambda low, high: _bisection_path(root, low, high)
    )
    return roots.select(
        "feed_id",
        "share",
        inline(array_union(array(root), flatten(array_compact(paths)))),
    )


def _bisection_path(root: Column, low: Column, high: Column) -> Column:
    """Bisect ``root`` while a subrange contains both timestamps, and return all ranges, deepest first."""

    def bisect_once(ranges: Column, _: Column) -> Column:
        enclosing = F.filter(
            F.slice(ranges, 1, 2),
            lambda part: _range_contains(part, low) & _range_contains(part, high),
        )
        return concat(flatten(transform(enclosing, _bisect_range)), ranges)

    max_depth = (
        length(F.bin(floor_div(root.end_ms - root.start_ms, high - low + 1))) + 1
    )
    return aggregate(sequence(lit(1), max_depth), array(root), bisect_once)


def _bisect_range(part: Column) -> Column:
    """Return the two halves of a range, or an empty array if it spans a single millisecond."""
    start = part.start_ms
    end = part.end_ms
    depth = part.depth + 1
    midpoint = start + shiftright(end - start, 1)
    halves = array(
        _range_struct(start, midpoint, depth, start),
        _range_struct(midpoint, end, depth, start),
    )
    return when(midpoint > start, halves).otherwise(array())


def _range_struct(
    start: Column, end: Column, depth: Column, parent_start: Column
) -> Column:
    return struct(
        start.alias("start_ms"),
        end.alias("end_ms"),
        depth.alias("depth"),
        parent_start.alias("parent_start_ms"),
    )


def _range_contains(part: Column, timestamp_ms: Column) -> Column:
    return (part.start_ms <= timestamp_ms) & (timestamp_ms < part.end_ms)
