"""Interpret the status codes and raw rate-limit headers of logged HTTP responses.

These expressions reference the request log's columns by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    unix_millis,
    when,
)

from paged_events.functions.timestamps import rfc_date_ms

# Status codes with special handling. 0 means the request received no response.
NO_RESPONSE = 0
CURSOR_REJECTED = 400
AUTH_ERROR_STATUSES = (401, 403)
THROTTLED = 429
MIN_SERVER_ERROR = 500

# Workers start on the main endpoint and switch to the fallback when access is denied.
MAIN_ENDPOINT = "feed"
FALLBACK_ENDPOINT = "events"

# Client retry policy: attempts per page, exponential backoff bounds, request timeout, and
# the safety margin added when waiting for a quota reset.
MAX_ATTEMPTS = 8
INITIAL_BACKOFF_MS = 250
MAX_BACKOFF_MS = 15_000
REQUEST_TIMEOUT_MS = 45_000
RESET_MARGIN_MS = 100

# Throttled responses within this interval of the first count as a single rate-limit hit.
BURST_MS = 2000

# Adaptive delay before each request: its value after the first rate-limit hit, the multiplier for each
# subsequent hit, the maximum, and the threshold below which the delay is disabled.
INITIAL_DELAY_MS = 1000.0
DELAY_MULTIPLIER = 1.3
MAX_DELAY_MS = 8000.0
MIN_DELAY_MS = 100.0

# A reset header above this value is a timestamp in epoch seconds; otherwise it is a delay in seconds.
RESET_EPOCH_THRESHOLD = 1_000_000_000

_HEADER_NUMBER = r"^-?[0-9]{1,12}(?:\.[0-9]{1,3})?\z"
_HTTP_DATE = r"^[A-Za-z]{3}, [0-9]{2} .* GMT\z"


def is_success(status_col: str = "http_status") -> Column:
    return col(status_col).between(200, 299)


def is_throttled() -> Column:
    return col("http_status") == THROTTLED


def is_retryable() -> Column:
    return col("http_status").isin(NO_RESPONSE, THROTTLED) | (
        col("http_status") >= MIN_SERVER_ERROR
    )


def parse_numeric_header(header_col: str) -> Column:
    """Return the header's exact value if it is a plain decimal number, otherwise null."""
    return when(
        col(header_col).rlike(_HEADER_NUMBER), col(header_col).try_cast("decimal(15,3)")
    )


def replied_at_ms() -> Column:
    return unix_millis("sent_at") + coalesce("latency_ms", lit(0))


def reset_at_ms() -> Column:
    """Return the time at which the source resets the quota, in epoch milliseconds."""
    seconds = parse_numeric_header("rate_reset")
    base_ms = when(seconds > RESET_EPOCH_THRESHOLD, 0).otherwise(replied_at_ms())
    return base_ms + (seconds * 1000).cast("bigint")


def quota_wait_ms() -> Column:
    """Return how long to wait for the quota to reset if at most one request remains, otherwise 0."""
    until_reset_ms = reset_at_ms() - replied_at_ms()
    is_exhausted = (parse_numeric_header("rate_remaining") <= 1) & (until_reset_ms > 0)
    return when(is_exhausted, until_reset_ms + RESET_MARGIN_MS).otherwise(0)


def retry_after_ms() -> Column:
    """Parse Retry-After (seconds or an HTTP date) as a delay in milliseconds, or null if invalid or not positive."""
    header = col("retry_after")
    wait_ms = when(
        header.rlike(_HTTP_DATE), rfc_date_ms(header) - replied_at_ms()
    ).otherwise((parse_numeric_header("retry_after") * 1000).cast("bigint"))
    return nullif(greatest(wait_ms, lit(0)), lit(0))
