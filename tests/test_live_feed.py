"""Tests for live feed ingestion. The sources and API key are fake; no network requests are made."""

import base64
import gzip
import http.client
import json
import math
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from paged_events.jobs.ingest import resume_runs
from paged_events.jobs.live_ingest import ingest_feeds
from paged_events.schemas import CHECKPOINTS, EVENTS, PAGES, REPORTS, REQUESTS, RUNS
from paged_events.sources.fetching import ChunkReader, FetchPolicy, PageRequest, Reply
from paged_events.sources.http_getter import HttpGetter
from paged_events.sources.live_feed import StopSignal
from paged_events.sources.rate_limit import RateLimit
from paged_events.sources.recording import VirtualClock
from tests.helpers import (
    T0,
    checkpoint,
    cursor,
    make_df,
    make_page,
    make_run,
    collect_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAST_RETRY_POLICY = FetchPolicy(max_attempts=3, first_backoff_ms=1, pages_per_wave=3)
CHUNK = checkpoint(
    feed_id=7,
    batch_size=10,
    last_ts=None,
    next_seq=4,
    state={"endpoint": "feed", "cursor": "first"},
)
LAST_PAGE = Reply(200, make_page(0, {"a": 1})["body"])


class FakeFeedSource:
    """An unbounded feed with an event every 50 ms. ``faults`` maps feed IDs to simulated failure modes."""

    def __init__(self, faults):
        self._faults = faults

    def __call__(self, request):
        fault = self._faults.get(request.feed_id)
        position = json.loads(base64.urlsafe_b64decode(request.cursor + "=="))
        reached_fault_threshold = position["ts"] <= T0 + 600
        if position["exp"] == 0 or fault == "refuses all":
            return Reply(400)
        if fault == "denies" and request.endpoint == "feed":
            return Reply(403)
        if reached_fault_threshold and fault in ("goes down", "sends html"):
            return Reply(503) if fault == "goes down" else Reply(200, "<html>")

        latest_ms = (position["ts"] - 1) // 50 * 50
        timestamps = range(latest_ms, 0, -50)[: request.limit]
        items = [
            {"id": f"{request.feed_id}:{ms - T0}", "timestamp": ms} for ms in timestamps
        ]
        next_position = {
            "ts": items[-1]["timestamp"],
            "exp": 0 if reached_fault_threshold and fault == "expires" else 1,
        }
        next_cursor = base64.urlsafe_b64encode(
            json.dumps(next_position).encode()
        ).decode()
        if fault == "is stuck":
            next_cursor = request.cursor
        return Reply(
            200,
            json.dumps(
                {
                    "data": {
                        "data": items,
                        "pagination": {"hasMore": True, "nextCursor": next_cursor},
                    }
                }
            ),
        )


class RateLimitedSource(FakeFeedSource):
    """A feed that allows 10 requests per 500 ms window and returns HTTP 429 for the rest."""

    def __init__(self):
        super().__init__({})
        self._reset_at, self._requests = 0.0, []

    def __call__(self, request):
        if time.time() >= self._reset_at:
            self._reset_at, self._requests = time.time() + 0.5, []
        self._requests.append(request)
        remaining = 10 - len(self._requests)
        time.sleep(0.01)
        headers = {
            "X-RateLimit-Remaining": str(remaining),
            "X-RateLimit-Reset": str(self._reset_at),
        }
        return (
            Reply(429)
            if remaining < 0
            else Reply(200, super().__call__(request).body, headers)
        )


@pytest.fixture
def read_chunk():
    """Provide a function that reads `CHUNK` from stubbed responses and returns the logged attempts and the seconds between them."""

    def read(*responses):
        pending = list(responses)
        clock = VirtualClock()
        request_times = []

        def getter(_):
            request_times.append(clock.now_ms() / 1000)
            if isinstance(response := pending.pop(0), Exception):
                raise response
            return response

        *attempts, _ = ChunkReader(
            CHUNK,
            getter,
            FetchPolicy(wave_ms=math.inf),
            RateLimit(),
            clock,
            lambda: False,
        )
        return attempts, [
            later - earlier
            for earlier, later in zip(request_times, request_times[1:], strict=False)
        ]

    return read


def test_retries_with_exponential_backoff_until_max_attempts(read_chunk):
    attempts, delays = read_chunk(TimeoutError(), Reply(429), *[Reply(503)] * 20)
    assert [
        (row["page_seq"], row["attempt"], row["http_status"]) for row in attempts
    ] == [
        (4, attempt, status)
        for attempt, status in enumerate([0, 429, *[503] * 6], start=1)
    ]
    # After the 429 response, the run's 1 s adaptive delay exceeds the 0.5 s backoff.
    min_delays = [0.25, 1, 1, 2, 4, 8, 15]
    assert all(
        min_delay <= delay <= 1.3 * min_delay + 0.05
        for min_delay, delay in zip(min_delays, delays, strict=True)
    )
    assert delays[-1] == pytest.approx(15, abs=0.05)


@pytest.mark.parametrize(
    ("headers", "seconds"),
    [
        ({"Retry-After": "5"}, 5),
        ({"Retry-After": "soon"}, 1),
        ({"Retry-After": "-3"}, 1),
        ({"X-RateLimit-Remaining": "1", "X-RateLimit-Reset": "30"}, 30.1),
        ({"X-RateLimit-Remaining": "2", "X-RateLimit-Reset": "30"}, 1),
    ],
)
def test_retry_delay_respects_rate_limit_headers(read_chunk, headers, seconds):
    _, delays = read_chunk(Reply(429, headers=headers), LAST_PAGE)
    assert delays[0] == pytest.approx(seconds, abs=0.08)


def test_rate_limit_headers_accept_absolute_timestamps(read_chunk):
    retry_at = datetime.now(UTC) + timedelta(seconds=60)
    http_date_response = Reply(
        429, headers={"retry-after": format_datetime(retry_at, usegmt=True)}
    )
    epoch_response = Reply(
        429,
        headers={
            "x-ratelimit-remaining": "0",
            "x-ratelimit-reset": str(retry_at.timestamp()),
        },
    )
    assert [
        read_chunk(response, LAST_PAGE)[1][0]
        for response in (http_date_response, epoch_response)
    ] == pytest.approx([60, 60], abs=5)


def test_worker_fails_fast_on_excessive_delay_or_non_retryable_status(read_chunk):
    for response in (Reply(429, headers={"Retry-After": "999999"}), Reply(404)):
        attempts, delays = read_chunk(response, LAST_PAGE)
        assert (len(attempts), sum(delays)) == (1, 0)


def test_ingests_exactly_the_events_in_range(spark, store):
    runs = [
        make_run(1, feed_id=1, partition_count=3),
        *(make_run(run_id, feed_id=run_id) for run_id in (2, 3, 4, 5)),
    ]
    runs = make_df(spark, RUNS, [run | {"batch_size": 4} for run in runs])
    expired_checkpoint = checkpoint(
        run_id=4, next_cursor=cursor(T0, exp=0), last_ts=T0 + 200
    )
    saved_checkpoints = [expired_checkpoint, checkpoint(run_id=5, status="completed")]
    with store.transaction() as transaction:
        transaction.append(CHECKPOINTS, make_df(spark, CHECKPOINTS, saved_checkpoints))

    statuses = ingest_feeds(
        store, runs, FakeFeedSource({2: "denies", 3: "expires"}), FAST_RETRY_POLICY
    )
    assert collect_tuples(statuses) == [
        (run_id, "completed") for run_id in (1, 2, 3, 4, 5)
    ]
    assert set(
        collect_tuples(
            store.read(REQUESTS).where("http_status = 200"), "run_id", "endpoint"
        )
    ) == {(run_id, "events" if run_id == 2 else "feed") for run_id in (1, 2, 3, 4)}
    expected = [
        (f"{feed_id}:{ms}",)
        for feed_id in (1, 2, 3, 4)
        for ms in range(0, 201 if feed_id == 4 else 1000, 50)
    ]
    assert collect_tuples(store.read(EVENTS), "event_id") == sorted(expected)


def test_failed_chunks_are_isolated_and_resume_on_next_ingest(spark, store):
    faults = {1: "goes down", 2: "sends html", 3: "is stuck", 4: "refuses all"}
    runs = make_df(
        spark,
        RUNS,
        [
            make_run(feed_id, feed_id=feed_id, batch_size=8)
            for feed_id in (1, 2, 3, 4, 5)
        ],
    )
    expected = [*((run_id, "failed") for run_id in faults), (5, "completed")]
    assert (
        collect_tuples(
            ingest_feeds(store, runs, FakeFeedSource(faults), FAST_RETRY_POLICY)
        )
        == expected
    )
    assert (
        collect_tuples(
            store.read(REPORTS).where("status <> 'running'"), "run_id", "status"
        )
        == expected
    )

    assert (
        collect_tuples(
            ingest_feeds(store, runs, FakeFeedSource({}), FAST_RETRY_POLICY), "status"
        )
        == [("completed",)] * 5
    )
    assert collect_tuples(store.read(PAGES).where("run_id = 1"), "page_seq") == [
        (0,),
        (1,),
        (2,),
    ]
    assert store.read(REQUESTS).where("run_id = 5").count() == 3
    assert collect_tuples(store.read(EVENTS).groupBy("feed_id").count()) == [
        (feed_id, 20) for feed_id in (1, 2, 3, 4, 5)
    ]


def test_pages_from_previous_plan_do_not_complete_replanned_chunks(spark, store):
    def serve_first_chunk_only(request):
        return FakeFeedSource({})(request) if request.since == T0 else Reply(404)

    ingest_feeds(
        store,
        make_df(spark, RUNS, [make_run(partition_count=2, batch_size=30)]),
        serve_first_chunk_only,
    )
    replanned_runs = make_df(spark, RUNS, [make_run(partition_count=1, batch_size=30)])
    resume_runs(store, store.read(PAGES), replanned_runs)
    assert (
        store.read(EVENTS).count(),
        collect_tuples(store.read(CHECKPOINTS), "status"),
    ) == (10, [("running",)])
    ingest_feeds(store, replanned_runs, FakeFeedSource({}))
    assert (
        store.read(EVENTS).count(),
        collect_tuples(store.read(CHECKPOINTS), "status"),
    ) == (20, [("completed",)])


def test_opaque_cursors_and_deeply_nested_item_are_handled_in_one_fetch_round(
    spark, store
):
    def getter(request):
        page_index = int(request.cursor) if request.cursor.isdigit() else 0
        body = make_page(
            0, {str(page_index): 960 - 20 * page_index}, str(page_index + 1)
        )["body"]
        return Reply(
            200,
            (
                body.replace("[", f"[{'[' * 11_000}{']' * 11_000},")
                if page_index == 3
                else body
            ),
        )

    assert collect_tuples(
        ingest_feeds(store, make_df(spark, RUNS, [make_run()]), getter)
    ) == [(1, "completed")]
    assert (
        store.read(PAGES).count(),
        store.read(EVENTS).count(),
        store.last_commit().number,
    ) == (50, 49, 2)


def test_cursor_cycle_spanning_fetch_rounds_fails_run(spark, store):
    def getter(request):
        return Reply(
            200,
            make_page(0, {"a": 5}, {"x": "y", "y": "z"}.get(request.cursor, "x"))[
                "body"
            ],
        )

    statuses = ingest_feeds(
        store, make_df(spark, RUNS, [make_run()]), getter, FetchPolicy(pages_per_wave=2)
    )
    assert collect_tuples(statuses) == [(1, "failed")]


def test_concurrent_chunks_stay_within_shared_rate_limit(spark, store):
    ingest_feeds(
        store,
        make_df(spark, RUNS, [make_run(partition_count=8, batch_size=1)]),
        RateLimitedSource(),
    )
    assert collect_tuples(store.read(REQUESTS).groupBy("http_status").count()) == [
        (200, 28)
    ]


def test_delay_beyond_fetch_round_does_not_block_other_runs_and_excessive_delay_fails(
    spark, store
):
    def getter(request):
        response = FakeFeedSource({})(request)
        retry_after = {2: "1.5", 3: "999999"}.get(request.feed_id, "0")
        return Reply(
            200,
            response.body,
            {"Retry-After": retry_after} if ':950"' in response.body else {},
        )

    runs = make_df(
        spark,
        RUNS,
        [make_run(run_id, feed_id=run_id, batch_size=15) for run_id in (1, 2, 3)],
    )
    statuses = ingest_feeds(store, runs, getter, FetchPolicy(wave_ms=1000))
    assert collect_tuples(statuses) == [
        (1, "completed"),
        (2, "completed"),
        (3, "failed"),
    ]
    assert [commit.counts.get("events_added") for commit in store.history()] == [
        None,
        20 + 15 + 15,
        5,
    ]


def test_rate_limit_splits_run_quota_across_worker_groups():
    rate_limit, sent_count = RateLimit(teams=4), 0
    while not rate_limit.reserve(0):
        sent_count += 1
        rate_limit.release(
            0,
            {
                "http_status": 200,
                "rate_remaining": "99",
                "rate_reset": "60",
                "retry_after": None,
            },
        )
    assert (sent_count, rate_limit.reserve(0)) == (25, 60_100)


def test_stop_signal_preserves_fetched_pages_and_restart_resumes_from_checkpoint(
    spark, store, tmp_path
):
    runs = make_df(spark, RUNS, [make_run(batch_size=5)])
    stop_signal = StopSignal(store)
    halfway_marker = tmp_path / "halfway"

    def throttle_halfway(request):
        response = FakeFeedSource({})(request)
        if '"7:500"' not in response.body:
            return response
        halfway_marker.touch()
        return Reply(
            200,
            response.body,
            {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "50"},
        )

    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            ingest_feeds, store, runs, throttle_halfway, stop=stop_signal
        )
        while not halfway_marker.exists() and not ingest_future.done():
            time.sleep(0.05)
        stop_signal.set()
    assert (collect_tuples(ingest_future.result()), store.read(EVENTS).count()) == (
        [(1, "running")],
        10,
    )
    ingest_feeds(store, runs, FakeFeedSource({}))
    assert collect_tuples(
        store.read(CHECKPOINTS), "fetched_count", "inserted_count", "status"
    ) == [(25, 20, "completed")]


def test_http_getter_reuses_connection_and_decompresses_responses(monkeypatch):
    calls = []

    class FakeConnection:
        def __init__(self, host, timeout):
            calls.append(host)

        def request(self, method, target, headers):
            calls.append((method, target, headers["X-API-Key"]))
            if "broken" in target:
                raise http.client.BadStatusLine("")

        def getresponse(self):
            headers = {"Content-Encoding": "gzip", "Retry-After": "2"}
            return SimpleNamespace(
                status=429,
                read=lambda: gzip.compress("é".encode()),
                getheader=headers.get,
                getheaders=headers.items,
            )

        def close(self):
            calls.append("closed")

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setenv("FEED_KEY", "made-up")
    getter = HttpGetter(
        {"feed": "https://feeds.example/{feed_id}/events?v=2"},
        "FEED_KEY",
        send_range=True,
    )
    response = getter(PageRequest(7, "feed", "a+b", 10, 1, 2))
    with pytest.raises(OSError):
        getter(PageRequest(8, "feed", "broken", 10, 1, 2))

    assert (response.status, response.body, response.headers["Retry-After"]) == (
        429,
        "é",
        "2",
    )
    assert calls == [
        "feeds.example",
        ("GET", "/7/events?v=2&limit=10&cursor=a%2Bb&since=1&until=2", "made-up"),
        ("GET", "/8/events?v=2&limit=10&cursor=broken&since=1&until=2", "made-up"),
        "closed",
    ]
