"""Page fetching within a task: cursor pagination, retries and rate limiting.

This code runs on executors. It inspects a response only to determine the next request. Spark decides what to
store, and whether a chunk is complete, after the page has landed.
"""

import base64
import json
import random
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice

from paged_events.functions.cursors import CURSOR_VERSION, TOKEN_EXPIRES_MS, TOKEN_ID
from paged_events.functions.exact_json import is_json
from paged_events.functions.page_contents import Page, parse_page
from paged_events.functions.replies import (
    CURSOR_REJECTED,
    AUTH_ERROR_STATUSES,
    FALLBACK_ENDPOINT,
    INITIAL_BACKOFF_MS,
    MIN_SERVER_ERROR,
    MAIN_ENDPOINT,
    MAX_ATTEMPTS,
    MAX_BACKOFF_MS,
    NO_RESPONSE,
    THROTTLED,
)
from paged_events.sources.rate_limit import RateLimit

# Maps request log columns to the response headers whose raw values they store.
LOGGED_HEADERS = {
    "rate_limit": "x-ratelimit-limit",
    "rate_remaining": "x-ratelimit-remaining",
    "rate_reset": "x-ratelimit-reset",
    "retry_after": "retry-after",
}

# How often a waiting worker polls the stop signal.
_STOP_POLL_MS = 500


@dataclass(frozen=True)
class PageRequest:
    """A request for ``limit`` events from ``cursor``. A source may ignore the chunk's ``since`` and ``until``."""

    feed_id: int
    endpoint: str
    cursor: str
    limit: int
    since: int
    until: int


@dataclass(frozen=True)
class Reply:
    status: int
    body: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)


PageGetter = Callable[[PageRequest], Reply]
"""Sends one request and raises `OSError` if there is no response. Must be picklable and thread-safe."""


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, backoff and concurrency settings for fetch workers."""

    endpoints: tuple[str, ...] = (MAIN_ENDPOINT, FALLBACK_ENDPOINT)
    """Endpoints in failover order. After an auth error, a worker retries once before failing over to the next."""
    max_attempts: int = MAX_ATTEMPTS
    first_backoff_ms: float = INITIAL_BACKOFF_MS
    max_backoff_ms: float = MAX_BACKOFF_MS
    longest_wait_ms: float = 900_000
    """A worker fails if it is required to wait longer than this."""
    recovery_overlap_ms: int = 1
    """After a rejected cursor, resume this far above the last timestamp read, as more events may share it."""
    pages_per_wave: int = 200
    """Caps how many of a chunk's pages can be pending a write, or need refetching after a failure."""
    wave_ms: float = 60_000
    """Time limit per wave. A worker returns its pages once this elapses, or as soon as a wait would exceed it."""
    workers_per_task: int = 16


class Clock:
    """The wall clock that workers use to read the time and sleep."""

    def now_ms(self) -> float:
        return 1000 * time.time()

    def pause(self, max_wait_ms: float) -> None:
        time.sleep(min(max_wait_ms, _STOP_POLL_MS) / 1000)


@dataclass
class WorkerState:
    """Worker state carried between waves, in addition to the checkpoint."""

    endpoint: str
    cursor: str | None
    attempts: int = 0
    """Number of requests sent for the current page."""
    failures: int = 0
    """Number of consecutive failed attempts that count toward `FetchPolicy.max_attempts`."""
    was_denied: bool = False
    was_refused: bool = False
    failed: bool = False
    not_before_ms: float = 0.0
    delay_ms: float = 0.0


class ChunkReader:
    """Fetches the next pages of one chunk, given its fetch position row."""

    def __init__(
        self,
        chunk: Mapping,
        getter: PageGetter,
        policy: FetchPolicy,
        limit: RateLimit,
        clock: Clock,
        should_stop: Callable[[], bool],
    ):
        self._chunk = chunk
        self._getter = getter
        self._policy = policy
        self._limit = limit
        self._clock = clock
        self._should_stop = should_stop
        self._state = WorkerState(**chunk["state"])
        self._last_ts = chunk["last_ts"]
        self._answered: set[str] = set()

    def __iter__(self) -> Iterator[dict]:
        """Yield a request log row per attempt, with ``body`` on success, then a final row with the ``state``."""
        state = self._state
        deadline_ms = self._clock.now_ms() + self._policy.wave_ms
        while self._has_work() and self._wait_for_turn(deadline_ms):
            log_row, page = self._send()
            yield self._chunk | log_row | {"state": None}
            if page:
                self._follow(page)
            else:
                self._handle_failure(log_row["http_status"])
            state.not_before_ms = max(
                state.not_before_ms, self._clock.now_ms() + self._limit.delay_ms
            )
        state.not_before_ms, state.delay_ms = (
            max(state.not_before_ms, self._limit.open_at_ms()),
            self._limit.delay_ms,
        )
        state.failed |= (
            state.not_before_ms - self._clock.now_ms() > self._policy.longest_wait_ms
        )
        yield self._chunk | {"state": vars(state)}

    def _has_work(self) -> bool:
        below_page_limit = len(self._answered) < self._policy.pages_per_wave
        return (
            below_page_limit
            and not self._state.failed
            and self._state.cursor is not None
        )

    def _wait_for_turn(self, deadline_ms: float) -> bool:
        while not self._should_stop():
            now_ms = self._clock.now_ms()
            if self._answered and now_ms > deadline_ms:
                return False
            wait_ms = max(self._state.not_before_ms - now_ms, 0) or self._limit.reserve(
                now_ms
            )
            if not wait_ms:
                return True
            if wait_ms > self._policy.longest_wait_ms or now_ms + wait_ms > deadline_ms:
                return False
            self._clock.pause(wait_ms)
        return False

    def _send(self) -> tuple[dict, Page | None]:
        chunk, state = self._chunk, self._state
        bounds = chunk["start_ms"], chunk["end_ms"]
        request = PageRequest(
            chunk["feed_id"], state.endpoint, state.cursor, chunk["batch_size"], *bounds
        )
        response, sent_at = Reply(NO_RESPONSE), datetime.now(UTC)
        try:
            response = self._getter(request)
        except OSError:
            pass
        finally:
            fetched_at = datetime.now(UTC)
            headers = {name.lower(): value for name, value in response.headers.items()}
            rate_headers = {
                column: headers.get(name) for column, name in LOGGED_HEADERS.items()
            }
            self._limit.release(
                self._clock.now_ms(), rate_headers | {"http_status": response.status}
            )
        status, page = _parse_reply(response, headers.get("content-type") or "")
        state.attempts += 1
        return (
            rate_headers
            | {
                "page_seq": chunk["next_seq"] + len(self._answered),
                "attempt": state.attempts,
                "sent_at": sent_at,
                "fetched_at": fetched_at,
                "endpoint": request.endpoint,
                "page_limit": request.limit,
                "request_cursor": request.cursor,
                "http_status": status,
                "latency_ms": int((fetched_at - sent_at).total_seconds() * 1000),
                "response_bytes": (
                    None if response.body is None else len(response.body.encode())
                ),
                "body": response.body if 200 <= status <= 299 else None,
            },
            page,
        )

    def _follow(self, page: Page) -> None:
        state, oldest = self._state, page.oldest_time()
        self._answered.add(state.cursor)
        self._last_ts = self._last_ts if oldest is None else oldest
        state.attempts, state.failures, state.was_denied, state.was_refused = (
            0,
            0,
            False,
            False,
        )
        self._turn_to(
            None
            if oldest is not None and oldest < self._chunk["start_ms"]
            else page.next_cursor or None
        )

    def _handle_failure(self, status: int) -> None:
        state, policy = self._state, self._policy
        state.failures += 1
        if (
            status in (NO_RESPONSE, THROTTLED) or status >= MIN_SERVER_ERROR
        ) and state.failures < policy.max_attempts:
            # Exponential backoff, with jitter so that workers don't all retry at once.
            backoff_ms = (
                policy.first_backoff_ms
                * 2 ** (state.failures - 1)
                * random.uniform(1, 1.3)
            )
            state.not_before_ms = self._clock.now_ms() + min(
                backoff_ms, policy.max_backoff_ms
            )
            return
        state.failures = 0
        if state.was_denied and not 200 <= status <= 299:
            state.endpoint, state.was_denied = (
                policy.endpoints[policy.endpoints.index(state.endpoint) + 1],
                False,
            )
        elif status in AUTH_ERROR_STATUSES and state.endpoint != policy.endpoints[-1]:
            state.was_denied = True
        elif (
            status == CURSOR_REJECTED
            and self._last_ts is not None
            and not state.was_refused
        ):
            state.was_refused = True
            self._turn_to(
                _encode_time_token(self._last_ts + policy.recovery_overlap_ms)
            )
        else:
            state.failed = True

    def _turn_to(self, cursor: str | None) -> None:
        self._state.cursor, self._state.failed = cursor, cursor in self._answered


def read_concurrently(
    readers: Iterable[ChunkReader], max_workers: int
) -> Iterator[dict]:
    """Yield rows from all readers, running up to ``max_workers`` at a time. Each prefetches at most one row."""
    pending, running = map(iter, readers), {}
    with ThreadPoolExecutor(max_workers) as pool:
        while True:
            for reader in islice(pending, max_workers - len(running)):
                running[pool.submit(next, reader, None)] = reader
            if not running:
                return
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                reader = running.pop(future)
                if row := future.result():
                    running[pool.submit(next, reader, None)] = reader
                    yield row


def _parse_reply(response: Reply, content_type: str) -> tuple[int, Page | None]:
    """Return the status and parsed page. Invalid JSON with a JSON content type counts as truncated (`NO_RESPONSE`)."""
    if not 200 <= response.status <= 299:
        return response.status, None
    try:
        return response.status, parse_page(response.body)
    except ValueError:
        return (
            NO_RESPONSE
            if "application/json" in content_type and not is_json(response.body)
            else response.status
        ), None


def _encode_time_token(timestamp_ms: int) -> str:
    fields = {
        "id": TOKEN_ID,
        "ts": timestamp_ms,
        "v": CURSOR_VERSION,
        "exp": TOKEN_EXPIRES_MS,
    }
    return (
        base64.urlsafe_b64encode(json.dumps(fields, separators=(",", ":")).encode())
        .decode()
        .rstrip("=")
    )
