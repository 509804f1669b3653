from collections import defaultdict

from paged_events.functions import replies
from paged_events.reports.requests import compute_shared_rate_limit
from paged_events.schemas import REQUESTS
from paged_events.sources.tables import Tables
from tests.helpers import START, make_df, request, collect_tuples


def test_shared_rate_limit_boundary_cases(spark):
    reset_ms = int(START.timestamp() * 1000) + 1500
    requests = [
        request(1, 0, rate_remaining="1", rate_reset="1.5"),
        request(2, 1.5, 429, rate_remaining="50"),
        request(3, 3.499, 429, chunk_no=1),
        request(4, 3, 429, latency_ms=500),
        request(5, 4, 503),
        request(6, 5, rate_remaining="n/a"),
        request(7, 6, rate_remaining="7"),
        request(8, 6, 429, run_id=2),
    ]
    assert collect_tuples(
        compute_shared_rate_limit(make_df(spark, REQUESTS, requests * 2))
    ) == [
        (1, 1, 1, reset_ms, 0, 1600),
        (2, 1, 1, reset_ms, 1000, 1000),
        (3, 1, 1, reset_ms, 1000, 1000),
        (4, 1, 1, reset_ms, 1300, 1300),
        (5, 1, 1, reset_ms, 1300, 1300),
        (6, 1, 1, reset_ms, 650, 650),
        (7, 1, 7, reset_ms, 650, 650),
        (8, 2, None, None, 1000, 1000),
    ]


def test_shared_rate_limit_matches_sequential_reference(spark, folder):
    requests = Tables(spark, folder).requests
    columns = (
        replies.replied_at_ms(),
        "request_id",
        "run_id",
        "http_status",
        replies.parse_numeric_header("rate_remaining"),
    )
    states = defaultdict(lambda: (None, None, 0, None, False))
    expected = []
    for now, request_id, run_id, status, *headers in collect_tuples(
        requests.select(*columns, replies.reset_at_ms()).distinct()
    ):
        remaining, reset_at, delay, throttled_at, recovering = states[run_id]
        if 200 <= status <= 299:
            remaining = remaining if headers[0] is None else float(headers[0])
            reset_at = reset_at if headers[1] is None else headers[1]
            delay = (delay / 2 if delay >= 200 else 0) if recovering else delay
            recovering = False
        elif status == 429 and (throttled_at is None or now - throttled_at >= 2000):
            delay = min(delay * 1.3, 8000) or 1000
            throttled_at = now
            recovering = True
        states[run_id] = remaining, reset_at, delay, throttled_at, recovering
        quota_exhausted = (
            remaining is not None and remaining <= 1 and (reset_at or 0) > now
        )
        expected.append(
            (
                request_id,
                run_id,
                remaining,
                reset_at,
                delay,
                reset_at - now + 100 if quota_exhausted else delay,
            )
        )
    assert collect_tuples(compute_shared_rate_limit(requests)) == sorted(expected)
