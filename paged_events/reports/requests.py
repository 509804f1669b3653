"""Request log reports on retries, rejected cursors, rate limits and latency."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    nullif,
    percentile_approx,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from paged_events.functions import replies
from paged_events.functions.cursors import TOKEN_ID, with_cursor_fields
from paged_events.functions.expressions import ceil_div, floor_div
from paged_events.operators.chains import walk_chains
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.operators.ordered import (
    forward_fill,
    previous_non_null,
    with_running_aggregates,
)
from paged_events.operators.ranges import join_as_of
from paged_events.schemas import CHUNK_KEY, PAGE_KEY, REQUEST_ORDER, REQUESTS
from paged_events.sources import rate_limit
from paged_events.storage.scratch import materialize

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

cloudpickle.register_pickle_by_value(rate_limit)


def decode_request_cursors(requests: DataFrame) -> DataFrame:
    """Decode each request cursor's position and expiry, and flag whether it had expired or is a token."""
    decoded = with_cursor_fields(requests, "request_cursor").select(
        "request_id",
        "cursor_ts",
        "expires_ms",
        (col("expires_ms") < ceil_div(unix_micros("sent_at"), 1000)).alias("expired"),
        col("cursor_id").eqNullSafe(TOKEN_ID).alias("is_token"),
    )
    return deduplicate_by_key(decoded, REQUESTS)


def compute_rate_limit_waits(requests: DataFrame) -> DataFrame:
    """Return the quota reset time and required waits from each request's response headers."""
    waits = requests.select(
        "request_id",
        replies.reset_at_ms().alias("reset_at_ms"),
        replies.quota_wait_ms().alias("wait_ms"),
        replies.retry_after_ms().alias("retry_after_ms"),
    )
    return deduplicate_by_key(waits, REQUESTS)


def summarize_retries(
    requests: DataFrame, max_attempts: int = replies.MAX_ATTEMPTS
) -> DataFrame:
    """Return attempt counts by failure type, time spent retrying and final outcome for each requested page."""
    outcome = (
        when(replies.is_success(), "ok")
        .when(~replies.is_retryable(), "refused")
        .when(col("attempt") >= max_attempts, "exhausted")
        .otherwise("pending")
    )
    sent_micros = unix_micros("sent_at")
    return (
        deduplicate_by_key(requests, REQUESTS)
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(replies.is_throttled()).alias("throttled"),
            count_if(col("http_status") >= replies.MIN_SERVER_ERROR).alias(
                "server_errors"
            ),
            count_if(col("http_status") == replies.NO_RESPONSE).alias("no_reply"),
            (F.min("endpoint") != F.max("endpoint")).alias("switched_endpoint"),
            floor_div(F.max(sent_micros) - F.min(sent_micros), 1000).alias("retry_ms"),
            max_by(outcome, struct(*REQUEST_ORDER)).alias("outcome"),
        )
    )


def audit_backoff(requests: DataFrame) -> DataFrame:
    """Compare each retry's wait with its exponential backoff and the wait required by the failed response's headers.

    The verdict is ``ignored_headers``, ``skipped_backoff`` or ``patient`` (compliant), whichever applies first.
    """
    exponent = least(greatest("attempt", lit(1)) - 1, lit(30))
    retry_info = struct(
        replies.is_retryable().alias("retryable"),
        replies.replied_at_ms().alias("replied_at_ms"),
        least(
            replies.INITIAL_BACKOFF_MS * F.pow(lit(2), exponent),
            lit(replies.MAX_BACKOFF_MS),
        ).alias("backoff"),
        greatest(replies.quota_wait_ms(), replies.retry_after_ms()).alias("demanded"),
    )
    attempts = deduplicate_by_key(
        requests.select(*PAGE_KEY, *REQUEST_ORDER, retry_info.alias("reply")), REQUESTS
    )
    with_previous = with_running_aggregates(
        attempts, PAGE_KEY, REQUEST_ORDER, before=previous_non_null(col("reply"))
    )
    previous = col("before")
    waited_ms = unix_millis("sent_at") - previous.replied_at_ms
    verdict = when(waited_ms < nullif(previous.demanded, lit(0)), "ignored_headers")
    return with_previous.where(previous.retryable).select(
        "request_id",
        "run_id",
        waited_ms.alias("waited_ms"),
        previous.backoff.cast("bigint").alias("backoff_ms"),
        previous.demanded.alias("demanded_ms"),
        verdict.when(waited_ms < previous.backoff, "skipped_backoff")
        .otherwise("patient")
        .alias("verdict"),
    )


def endpoint_fallbacks(requests: DataFrame) -> DataFrame:
    """For runs with auth errors or fallback requests, report when each began and the page latency per endpoint."""
    is_auth_error = col("http_status").isin(*replies.AUTH_ERROR_STATUSES)
    is_fallback = col("endpoint") == replies.FALLBACK_ENDPOINT
    is_main_page = replies.is_success() & ~is_fallback
    is_fallback_page = replies.is_success() & is_fallback
    return (
        deduplicate_by_key(requests, REQUESTS)
        .groupBy("run_id")
        .agg(
            count_if(is_auth_error).alias("denials"),
            F.min(when(is_auth_error, col("sent_at"))).alias("first_denied_at"),
            F.min(when(is_fallback, col("sent_at"))).alias("fell_back_at"),
            count_if(is_main_page).alias("main_pages"),
            count_if(is_fallback_page).alias("fallback_pages"),
            avg(when(is_main_page, col("latency_ms"))).alias("main_latency_ms"),
            avg(when(is_fallback_page, col("latency_ms"))).alias("fallback_latency_ms"),
        )
        .where((col("denials") > 0) | isnotnull("fell_back_at"))
    )


def classify_cursor_recoveries(requests: DataFrame) -> DataFrame:
    """Compare each rejected cursor with its chunk's next successful request: same position, reread or skipped."""
    is_rejected = col("http_status") == replies.CURSOR_REJECTED
    relevant_requests = requests.where(is_rejected | replies.is_success())
    deduplicated = deduplicate_by_key(
        relevant_requests.select(
            *CHUNK_KEY, *REQUEST_ORDER, "http_status", "request_cursor"
        ),
        REQUESTS,
    )
    successful_request = when(
        replies.is_success(), struct("request_id", "request_cursor")
    )
    with_recovery = with_running_aggregates(
        deduplicated,
        CHUNK_KEY,
        REQUEST_ORDER,
        descending=True,
        recovery=previous_non_null(successful_request),
    )
    rejections = with_cursor_fields(
        with_recovery.where(is_rejected), "request_cursor"
    ).withColumnRenamed("cursor_ts", "refused_ts")

    rejected_ts = col("refused_ts")
    resumed_ts = col("cursor_ts")
    verdict = (
        when(isnull("recovery"), "not_recovered")
        .when(resumed_ts == rejected_ts, "same")
        .when(resumed_ts > rejected_ts, "reread")
        .when(resumed_ts < rejected_ts, "skipped")
        .otherwise("unknown")
    )
    return with_cursor_fields(rejections, "recovery.request_cursor").select(
        "request_id",
        col("recovery.request_id").alias("recovery_id"),
        rejected_ts,
        resumed_ts.alias("resumed_ts"),
        verdict.alias("verdict"),
    )


def compute_shared_rate_limit(requests: DataFrame) -> DataFrame:
    """Compute each run's shared rate limit state after every response: quota, adaptive delay and required wait.

    Successful responses set ``remaining`` and ``reset_at_ms``. A rate limit *hit*, the first throttled response
    of a burst, increases ``delay_ms``, and the first success after a hit decreases it.
    """

    def when_success(value):
        return when(replies.is_success(), value)

    responses = requests.select(
        "request_id",
        "run_id",
        "http_status",
        replies.replied_at_ms().alias("node"),
        when_success(
            replies.parse_numeric_header("rate_remaining").cast("double")
        ).alias("told_remaining"),
        when_success(replies.reset_at_ms()).alias("told_reset"),
    )
    responses = materialize(deduplicate_by_key(responses, REQUESTS))
    order_by = ["node", "request_id"]
    throttled = responses.where(replies.is_throttled())
    burst_starts = throttled.join(
        _find_burst_starts(throttled, replies.BURST_MS), ["run_id", "node"]
    )
    hits = burst_starts.groupBy("run_id", "node").agg(
        F.min("request_id").alias("request_id"), lit(True).alias("is_hit")
    )
    is_hit = coalesce("is_hit", when_success(lit(False)))
    flagged = responses.join(
        hits.select("request_id", "is_hit"), "request_id", "left"
    ).withColumn("is_hit", is_hit)
    flagged = materialize(
        with_running_aggregates(
            flagged, ["run_id"], order_by, follows_hit=previous_non_null(col("is_hit"))
        )
    )
    delay_changes = flagged.where(
        col("is_hit") | (replies.is_success() & col("follows_hit"))
    )
    states = with_running_aggregates(
        flagged.join(_compute_adaptive_delays(delay_changes), "request_id", "left"),
        ["run_id"],
        order_by,
        remaining=forward_fill(col("told_remaining")),
        reset_at_ms=forward_fill(col("told_reset")),
        delay_ms=forward_fill(col("new_delay_ms")),
    ).fillna({"delay_ms": 0.0})
    until_reset_ms = col("reset_at_ms") - col("node")
    quota_wait = when(
        (col("remaining") <= 1) & (until_reset_ms > 0),
        until_reset_ms + replies.RESET_MARGIN_MS,
    )
    wait_ms = coalesce(quota_wait.cast("double"), "delay_ms").alias("wait_ms")
    return states.select(
        "request_id", "run_id", "remaining", "reset_at_ms", "delay_ms", wait_ms
    )


def throttle_bursts(requests: DataFrame, burst_ms: int = replies.BURST_MS) -> DataFrame:
    """Group each run's throttled requests into bursts that last ``burst_ms`` from their first request."""
    throttled = (
        requests.where(replies.is_throttled())
        .select("request_id", *CHUNK_KEY, "sent_at")
        .distinct()
    )
    throttled = materialize(throttled.withColumn("node", unix_micros("sent_at")))
    burst_starts = _find_burst_starts(throttled, burst_ms * 1000)
    return (
        join_as_of(throttled, burst_starts, ["run_id"], "node")
        .groupBy("run_id", (col("hop") + 1).alias("burst_no"))
        .agg(
            F.min("sent_at").alias("opened_at"),
            F.max("sent_at").alias("last_at"),
            count("*").alias("request_count"),
            count_distinct("chunk_no").alias("chunk_count"),
        )
    )


def estimate_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate the median and tail latency of successful requests per feed and endpoint."""
    timed_requests = deduplicate_by_key(
        requests.where(replies.is_success() & isnotnull("latency_ms")), REQUESTS
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return timed_requests.groupBy("feed_id", "endpoint").agg(
        count("*").alias("request_count"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _find_burst_starts(df: DataFrame, duration: int) -> DataFrame:
    """Return each run's timestamps (``node``) that start a burst of the given ``duration``, numbered by ``hop``.

    A session window won't work here because each burst's start depends on the previous burst's start.
    Instead, each timestamp is linked to the first timestamp at least ``duration`` later. Following
    these links from the run's earliest timestamp yields the burst starts.
    """
    timestamps = materialize(df.select("run_id", "node").distinct())
    links = materialize(
        join_as_of(
            timestamps.withColumn("at", col("node") + duration),
            timestamps.select(
                "run_id", col("node").alias("at"), col("node").alias("next_node")
            ),
            ["run_id"],
            "at",
            forward=True,
        )
    )
    return walk_chains(
        links.groupBy("run_id").agg(F.min("node").alias("node")), links, ["run_id"]
    )


def _compute_adaptive_delays(delay_changes: DataFrame) -> DataFrame:
    """Compute the adaptive delay after each rate limit hit or recovery.

    Each delay depends on the previous one, so a run's changes are processed sequentially in one task.
    The input is small: at most two changes per burst interval, regardless of request volume.
    """

    def accumulate_delays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_run, delay_ms = None, 0.0
        for batch in batches:
            delays = []
            for run_id, is_hit in zip(
                batch["run_id"].to_pylist(), batch["is_hit"].to_pylist(), strict=True
            ):
                update_delay = (
                    rate_limit.delay_after_hit
                    if is_hit
                    else rate_limit.delay_after_recovery
                )
                current_run, delay_ms = run_id, update_delay(
                    delay_ms if run_id == current_run else 0.0
                )
                delays.append(delay_ms)
            yield pa.record_batch(
                {
                    "request_id": batch["request_id"],
                    "new_delay_ms": pa.array(delays, pa.float64()),
                }
            )

    sorted_changes = delay_changes.repartition("run_id").sortWithinPartitions(
        "run_id", "node", "request_id"
    )
    return sorted_changes.select("run_id", "request_id", "is_hit").mapInArrow(
        accumulate_delays, "request_id bigint, new_delay_ms double"
    )
