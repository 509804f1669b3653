"""Data quality checks on the event table: growth, ingestion lag, volume gaps and checkpoint reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    transform,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

from paged_events.functions.expressions import ceil_div, floor_div
from paged_events.functions.timestamps import HOUR_MS, event_day
from paged_events.operators.keyed import join_summary
from paged_events.operators.ordered import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from paged_events.operators.ranges import sum_within_ranges
from paged_events.operators.ranks import nearest_rank_percentile, with_ranks
from paged_events.schemas import CHUNK_KEY

_HOURS_PER_DAY = 24


def count_over_time(events: DataFrame, poll_seconds: int = 5) -> DataFrame:
    """Return the cumulative row count at the end of each polling interval in which rows were added."""
    poll_micros = poll_seconds * 1_000_000
    poll_at = timestamp_micros(
        ceil_div(unix_micros("ingested_at"), poll_micros) * poll_micros
    )
    poll_counts = events.groupBy(poll_at.alias("poll_at")).agg(
        F.count("*").alias("added")
    )
    return with_running_aggregates(
        poll_counts, [], ["poll_at"], total=running_sum(col("added"))
    )


def summarize_by_day(events: DataFrame) -> DataFrame:
    """Return event and feed counts, timestamp range and total payload size per UTC day of event time."""
    return events.groupBy(event_day(col("timestamp_ms")).alias("event_day")).agg(
        F.count("*").alias("event_count"),
        count_distinct("feed_id").alias("feed_count"),
        F.min("timestamp_ms").alias("min_ts"),
        F.max("timestamp_ms").alias("max_ts"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )


def compute_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag between event time and ingestion time per feed.

    Events dated before the epoch or after their ingestion time are counted as implausible and excluded from the lag.
    """
    ingested_ms = unix_millis("ingested_at")
    lag_ms = when(
        col("timestamp_ms").between(0, ingested_ms),
        try_subtract(ingested_ms, "timestamp_ms"),
    )
    return (
        with_ranks(
            events.select("feed_id", lag_ms.alias("lag_ms")), ["feed_id"], "lag_ms"
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("event_count"),
            count_if(isnull("lag_ms")).alias("implausible_count"),
            nearest_rank_percentile("lag_ms", 50).alias("p50_lag_ms"),
            nearest_rank_percentile("lag_ms", 95).alias("p95_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def audit_checkpoint_counts(
    checkpoints: DataFrame, runs: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile each checkpoint's inserted count with the events stored for its feed and time range."""
    ranges = checkpoints.join(runs, "run_id").select(
        *CHUNK_KEY, "feed_id", "start_ms", "end_ms"
    )
    timestamp_counts = events.groupBy("feed_id", "timestamp_ms").count()
    relevant_counts = join_summary(
        timestamp_counts, ranges.select("feed_id").distinct(), ["feed_id"], "left_semi"
    )
    stored_counts = sum_within_ranges(
        ranges, relevant_counts, ["feed_id"], stored_count=col("count")
    )
    difference = col("stored_count") - col("inserted_count")
    verdict = (
        when(difference == 0, "match")
        .when(difference > 0, "surplus")
        .when(difference < 0, "missing")
        .otherwise("unknown_run")
    )
    return checkpoints.join(
        stored_counts.select(*CHUNK_KEY, "stored_count"), list(CHUNK_KEY), "left"
    ).select(
        *CHUNK_KEY,
        "stored_count",
        difference.alias("difference"),
        verdict.alias("verdict"),
    )


def find_volume_gaps(events: DataFrame, min_expected: int = 20) -> DataFrame:
    """Find gaps of consecutive empty hours for which a feed's baseline predicts at least ``min_expected`` events.

    The baseline is the feed's mean event count for each hour of the day, over the days on which it has events.
    """
    hour = col("hour")
    previous_hour = col("before")
    hourly_counts = events.groupBy(
        "feed_id", floor_div(col("timestamp_ms"), HOUR_MS).alias("hour")
    ).count()
    hourly_counts = with_running_aggregates(
        hourly_counts, ["feed_id"], ["hour"], before=previous_non_null(hour)
    )

    is_new_day = ~floor_div(previous_hour, _HOURS_PER_DAY).eqNullSafe(
        floor_div(hour, _HOURS_PER_DAY)
    )
    baselines = (
        hourly_counts.groupBy(
            "feed_id", pmod(hour, _HOURS_PER_DAY).alias("hour_of_day")
        )
        .agg(F.sum("count").alias("events"), count_if(is_new_day).alias("days_opened"))
        .groupBy("feed_id")
        .agg(
            _events_before_each_hour(
                collect_list(struct("hour_of_day", "events"))
            ).alias("before_hour"),
            F.sum("events").alias("per_day"),
            F.sum("days_opened").alias("active_days"),
        )
    )

    def sum_baseline_before(end_hour: Column) -> Column:
        full_days_total = floor_div(end_hour, _HOURS_PER_DAY).cast(
            "decimal(15,0)"
        ) * col("per_day")
        return full_days_total + get(
            "before_hour", pmod(end_hour, _HOURS_PER_DAY).cast("int")
        )

    gaps = join_summary(
        hourly_counts.where(hour - previous_hour > 1), baselines, ["feed_id"]
    ).withColumn(
        "over_all_days",
        sum_baseline_before(hour) - sum_baseline_before(previous_hour + 1),
    )
    return gaps.where(col("over_all_days") >= min_expected * col("active_days")).select(
        "feed_id",
        ((previous_hour + 1) * HOUR_MS).alias("start_ms"),
        (hour * HOUR_MS).alias("end_ms"),
        (col("over_all_days").cast("double") / col("active_days")).alias(
            "expected_events"
        ),
    )


def _events_before_each_hour(hourly_counts: Column) -> Column:
    """Return the exclusive prefix sum for each hour of the day, given at most 24 hour-of-day counts."""

    def sum_before(hour_of_day: Column) -> Column:
        earlier_counts = F.filter(
            hourly_counts, lambda entry: entry.hour_of_day < hour_of_day
        )
        return aggregate(
            earlier_counts.events, lit(0).cast("bigint"), lambda acc, count: acc + count
        )

    return transform(sequence(lit(0), lit(_HOURS_PER_DAY - 1)), sum_before)
