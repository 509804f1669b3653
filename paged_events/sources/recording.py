"""Replay recorded responses to dry-run an ingestion without calling its source. Runs on executors."""

import math
import threading
from collections import Counter
from collections.abc import Iterable, Mapping

from paged_events.functions.replies import REQUEST_TIMEOUT_MS
from paged_events.sources.fetching import (
    LOGGED_HEADERS,
    Clock,
    FetchPolicy,
    PageGetter,
    PageRequest,
    Reply,
)

_NOT_FOUND = 404

REHEARSAL = FetchPolicy(
    longest_wait_ms=math.inf, wave_ms=math.inf, recovery_overlap_ms=0
)
"""Replay policy: waits are simulated, and a recording only has the recovery token for the exact last timestamp."""


class VirtualClock(Clock):
    """A clock that advances instantly instead of sleeping."""

    def __init__(self):
        self._skipped_ms = 0.0
        self._lock = threading.Lock()

    def now_ms(self) -> float:
        return super().now_ms() + self._skipped_ms

    def pause(self, max_wait_ms: float) -> None:
        with self._lock:
            self._skipped_ms += max_wait_ms


class Recording:
    """Recorded responses for one run, keyed by endpoint, cursor and attempt number."""

    def __init__(self, responses: Iterable[Mapping]):
        self._replies = {
            (row["endpoint"], row["request_cursor"], row["attempt"]): row
            for row in responses
        }

    def new_getter(self) -> PageGetter:
        """Create a page getter for one chunk, with its own attempt counter."""
        attempts = Counter()

        def get(request: PageRequest) -> Reply:
            attempts[request.endpoint, request.cursor] += 1
            row = self._replies.get(
                (
                    request.endpoint,
                    request.cursor,
                    attempts[request.endpoint, request.cursor],
                )
            )
            if row is None:
                return Reply(_NOT_FOUND)
            if (row["latency_ms"] or 0) > REQUEST_TIMEOUT_MS:
                raise TimeoutError
            headers = {name: row[column] for column, name in LOGGED_HEADERS.items()}
            return Reply(
                row["http_status"],
                row["body"],
                headers | {"content-type": row["content_type"]},
            )

        return get
