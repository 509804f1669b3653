"""Queries on the source request log."""

from pyspark.sql import DataFrame, SparkSession

from paged_events.reports import requests
from paged_events.schemas import REQUESTS
from paged_events.sources.tables import Tables


def decode_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the feed position and expiry from each request's cursor, returning null for malformed cursors."""
    return requests.decode_request_cursors(
        Tables(spark, folder).read_for_parsing(REQUESTS)
    )


def request_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the attempts for each requested page: counts by cause, time taken and final outcome."""
    return requests.summarize_retries(Tables(spark, folder).requests)


def retry_backoff_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each retry waited as long as the backoff policy and response headers required."""
    return requests.audit_backoff(Tables(spark, folder).requests)


def endpoint_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that were denied access or used the fallback endpoint, with the change in page latency."""
    return requests.endpoint_fallbacks(Tables(spark, folder).requests)


def cursor_recovery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the recovery from each rejected cursor: resumed at the same position, reread events or skipped them."""
    return requests.classify_cursor_recoveries(Tables(spark, folder).requests)


def rate_limit_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the reset time and required wait times from each response's rate-limit headers."""
    return requests.compute_rate_limit_waits(Tables(spark, folder).requests)


def shared_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's shared rate-limit state after every response: quota, reset time, adaptive delay and wait."""
    return requests.compute_shared_rate_limit(Tables(spark, folder).requests)


def throttle_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group each run's throttled requests into two-second bursts, each counting as one rate-limit hit."""
    return requests.throttle_bursts(Tables(spark, folder).requests)


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail latency of successful requests per feed and endpoint."""
    return requests.estimate_latency_percentiles(Tables(spark, folder).requests)
