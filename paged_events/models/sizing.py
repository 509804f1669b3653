"""Recommend the worker count and page size that minimize ingest time for each feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    percentile_approx,
    struct,
    transform,
    try_divide,
    unix_millis,
    when,
)

from paged_events.functions import replies
from paged_events.functions.expressions import let
from paged_events.functions.progress import DEFAULT_TARGET_EVENTS
from paged_events.models.latency import fit_latency_regressions
from paged_events.operators.keyed import join_summary, last_per_key, deduplicate_by_key
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import CHUNK_KEY, REPORTS, REQUESTS

PAGE_SIZES = (10, 50, 100, 500, 1000, 2500, 5000)

# Fallback estimates for feeds with insufficient history.
_DEFAULT_ESTIMATES = {
    "base_ms": 100.0,
    "ms_per_kb": 1.0,
    "kb_per_item": 0.25,
    "write_ms_per_item": 0.1,
    "worker_ms": 100.0,
}


def recommend_sizes(
    runs: DataFrame, requests: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the fastest settings alongside the latest run's settings for each feed with a valid ingest run.

    Volume, item size, write speed, request quota and per-worker startup overhead come from each feed's
    history, and latency comes from its endpoint's regression. Estimated run time is the greater of the
    last worker's startup plus paging time and the time imposed by rate limits. Ties go to the smallest
    settings. ``measured`` is false for feeds with no logged requests.
    """
    settings = valid_ingest_runs(runs)
    latest_runs = last_per_key(settings, ["feed_id"], ["started_at", "run_id"])
    coefficients = fit_latency_regressions(requests).select(
        "endpoint", "base_ms", "ms_per_kb"
    )
    source_stats = join_summary(
        _compute_source_stats(requests), coefficients, ["endpoint"], "left"
    )
    target = when(col("target_events") > 0, col("target_events"))
    feeds = (
        latest_runs.join(source_stats, "feed_id", "left")
        .join(_estimate_worker_overhead(requests), "feed_id", "left")
        .join(_compute_worker_stats(reports, settings), "feed_id", "left")
        .withColumn(
            "expected_events",
            coalesce(greatest("largest_run", target), lit(DEFAULT_TARGET_EVENTS)),
        )
        .fillna(_DEFAULT_ESTIMATES)
    )

    def build_candidate(workers: Column, page_size: Column) -> Column:
        return struct(
            _estimate_run_seconds(workers, page_size).alias("seconds"),
            workers.alias("workers"),
            page_size.alias("page_size"),
        )

    grid = transform(
        lit(list(PAGE_SIZES)),
        lambda size: let(
            _optimal_worker_count(size), lambda n: build_candidate(n, size)
        ),
    )
    with_current = feeds.withColumn(
        "current", build_candidate(col("partition_count"), col("batch_size"))
    )
    return with_current.withColumn("best", least(array_min(grid), "current")).select(
        "feed_id",
        "expected_events",
        col("best.workers").alias("partition_count"),
        col("best.page_size").alias("batch_size"),
        col("best.seconds").alias("estimated_seconds"),
        col("current.workers").alias("current_partition_count"),
        col("current.page_size").alias("current_batch_size"),
        col("current.seconds").alias("current_estimated_seconds"),
        isnotnull("endpoint").alias("measured"),
    )


def _compute_source_stats(requests: DataFrame) -> DataFrame:
    """Compute each feed's most frequent endpoint, item size on a full page, and quota per rate limit window."""
    quota = replies.parse_numeric_header("rate_limit").cast("double")
    ms_until_reset = replies.reset_at_ms() - replies.replied_at_ms()
    return (
        deduplicate_by_key(requests.where(replies.is_success()), REQUESTS)
        .groupBy("feed_id")
        .agg(
            mode("endpoint", deterministic=True).alias("endpoint"),
            percentile_approx(
                try_divide(col("response_bytes") / 1000, "page_limit"), 0.5
            ).alias("kb_per_item"),
            percentile_approx(when(quota >= 1, quota), 0.5).alias("quota"),
            percentile_approx(when(ms_until_reset > 0, ms_until_reset), 0.95).alias(
                "quota_window_ms"
            ),
        )
    )


def _compute_worker_stats(reports: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute each feed's maximum records fetched in a single run and average write time per record."""
    chunks = (
        deduplicate_by_key(reports, REPORTS)
        .groupBy(*CHUNK_KEY)
        .agg(
            F.max("fetched_count").alias("fetched"), F.sum("db_tx_ms").alias("write_ms")
        )
    )
    per_run = chunks.groupBy("run_id").agg(
        F.sum("fetched").alias("fetched"), F.sum("write_ms").alias("write_ms")
    )
    return (
        per_run.where(col("fetched") > 0)
        .join(settings.select("run_id", "feed_id"), "run_id")
        .groupBy("feed_id")
        .agg(
            F.max("fetched").alias("largest_run"),
            (F.sum("write_ms") / F.sum("fetched")).alias("write_ms_per_item"),
        )
    )


def _estimate_worker_overhead(requests: DataFrame) -> DataFrame:
    """Estimate each feed's median startup delay per additional worker from the workers' first request times."""
    starts = requests.groupBy("feed_id", *CHUNK_KEY).agg(
        F.min(unix_millis("sent_at")).alias("start")
    )
    startup_delay = try_divide(F.max("start") - F.min("start"), count("*") - 1)
    run_delays = starts.groupBy("feed_id", "run_id").agg(startup_delay.alias("step"))
    return run_delays.groupBy("feed_id").agg(
        percentile_approx("step", 0.5).alias("worker_ms")
    )


def _optimal_worker_count(page_size: Column) -> Column:
    """Binary search for the largest worker count that still reduces run time, which is convex in worker count."""

    def reduces_run_time(workers: Column) -> Column:
        return (workers == 1) | (
            _estimate_run_seconds(workers, page_size)
            < _estimate_run_seconds(workers - 1, page_size)
        )

    steps = lit([1 << bit for bit in reversed(range(31))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(reduces_run_time(acc + step), acc + step).otherwise(acc),
    )


def _estimate_run_seconds(workers: Column, page_size: Column) -> Column:
    # A worker's last page overshoots its range boundary, which wastes half a page on average.
    pages_per_worker = greatest(
        try_divide(col("expected_events") / page_size, workers) + 0.5, lit(1.0)
    )
    fetch_ms_per_item = greatest(col("ms_per_kb") * col("kb_per_item"), lit(0.0))
    write_ms_per_item = greatest("write_ms_per_item", lit(0.0))
    page_ms = (
        greatest("base_ms", lit(1.0))
        + (fetch_ms_per_item + write_ms_per_item) * page_size
    )
    processing_ms = (workers - 1.0) * col("worker_ms") + pages_per_worker * page_ms
    rate_limited_ms = (pages_per_worker * workers / col("quota") - 1) * col(
        "quota_window_ms"
    ) + page_ms
    return greatest(processing_ms, rate_limited_ms) / 1000
