"""A rate limiter shared by a run's workers within one task. This code runs on executors."""

import math
import threading
from collections.abc import Mapping
from email.utils import parsedate_to_datetime

from paged_events.functions.replies import (
    BURST_MS,
    DELAY_MULTIPLIER,
    RESET_EPOCH_THRESHOLD,
    INITIAL_DELAY_MS,
    MIN_DELAY_MS,
    MAX_DELAY_MS,
    RESET_MARGIN_MS,
    THROTTLED,
)


def delay_after_hit(delay_ms: float) -> float:
    return (
        min(delay_ms * DELAY_MULTIPLIER, MAX_DELAY_MS) if delay_ms else INITIAL_DELAY_MS
    )


def delay_after_recovery(delay_ms: float) -> float:
    return delay_ms / 2 if delay_ms / 2 >= MIN_DELAY_MS else 0.0


class RateLimit:
    """Reserves quota before each request is sent, based on the source's rate limit headers.

    If a run's workers span several ``teams``, each request is weighted by the team count, so every team stays
    within its share. Until the first response in a quota window arrives, only one request is in flight at a time.
    """

    def __init__(self, teams: int = 1, delay_ms: float = 0.0):
        self.delay_ms = delay_ms
        """Delay before each request. Increases on throttling, to handle sources without rate limit headers."""
        self._teams = teams
        self._changed = threading.Condition()
        self._in_flight = 0
        self._heard_back = self._recovering = False
        self._remaining = math.inf
        self._reset_at_ms = math.inf
        self._closed_until_ms = self._last_hit_ms = -math.inf

    def reserve(self, now_ms: float) -> float:
        """Reserve quota for one request and return 0, or return the milliseconds to wait before trying again."""
        with self._changed:
            if now_ms >= self._reset_at_ms + RESET_MARGIN_MS:
                self._remaining, self._reset_at_ms, self._heard_back = (
                    math.inf,
                    math.inf,
                    False,
                )
            self._changed.wait_for(lambda: self._heard_back or not self._in_flight)
            wait_ms = self.open_at_ms() - now_ms
            if wait_ms > 0:
                return wait_ms
            self._in_flight += 1
            self._remaining -= self._teams
            return 0

    def open_at_ms(self) -> float:
        """Return the earliest time at which the next request may be sent."""
        quota_exhausted = (
            self._remaining <= self._teams and self._reset_at_ms < math.inf
        )
        return max(
            self._closed_until_ms,
            self._reset_at_ms + RESET_MARGIN_MS if quota_exhausted else 0,
        )

    def release(self, now_ms: float, response: Mapping) -> None:
        """Complete a reserved request and update the limiter from its response, keyed by request log column."""
        with self._changed:
            self._in_flight -= 1
            self._heard_back = True
            if 200 <= response["http_status"] <= 299:
                self._note_quota(now_ms, response)
                if self._recovering:
                    self.delay_ms, self._recovering = (
                        delay_after_recovery(self.delay_ms),
                        False,
                    )
            elif response["http_status"] == THROTTLED:
                self._note_quota(now_ms, response)
                if now_ms - self._last_hit_ms >= BURST_MS:
                    self.delay_ms, self._last_hit_ms, self._recovering = (
                        delay_after_hit(self.delay_ms),
                        now_ms,
                        True,
                    )
            self._closed_until_ms = max(
                self._closed_until_ms,
                _parse_retry_at_ms(response["retry_after"], now_ms),
            )
            self._changed.notify_all()

    def _note_quota(self, now_ms: float, response: Mapping) -> None:
        remaining = _parse_number(response["rate_remaining"])
        reset = _parse_number(response["rate_reset"])
        if remaining is not None:
            self._remaining = min(self._remaining, remaining)
        if reset is not None:
            self._reset_at_ms = 1000 * reset + (
                0 if reset > RESET_EPOCH_THRESHOLD else now_ms
            )


def _parse_retry_at_ms(header: str | None, now_ms: float) -> float:
    if (seconds := _parse_number(header)) is not None:
        return now_ms + 1000 * seconds
    try:
        return 1000 * parsedate_to_datetime(header).timestamp()
    except (ValueError, TypeError):
        return 0


def _parse_number(header: str | None) -> float | None:
    try:
        return value if abs(value := float(header)) < 1e12 else None
    except (ValueError, TypeError):
        return None
