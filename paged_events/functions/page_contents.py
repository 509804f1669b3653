"""Parse a single page in Python, following the same rules as `paged_events.operators.pages`.

Used by workers to determine the next request, and as a fallback for values that Spark's parser can't represent.
"""

import math
import re
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from typing import NamedTuple

from paged_events.functions.exact_json import Number, dump, parse, string
from paged_events.functions.timestamps import ISO_DATE, RFC_DATE, EPOCH_MS_THRESHOLD

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Page(NamedTuple):
    items: list
    next_cursor: str | None
    """None unless the page's ``hasMore`` flag is truthy."""

    def oldest_time(self) -> int | None:
        timestamps = (
            epoch_ms(item.get("timestamp")) for item in self.items if _item_id(item)
        )
        return min(
            (timestamp for timestamp in timestamps if timestamp is not None),
            default=None,
        )


def parse_page(body: str | None) -> Page:
    """Parse a response body. Raise ValueError unless it is a page in a known envelope format."""
    root = _as_object(parse(body or ""))
    is_nested = isinstance(_as_object(root.get("data")).get("data"), list)
    envelope = root["data"] if is_nested else root
    if not isinstance(envelope.get("data"), list):
        raise ValueError("unknown envelope")
    pagination = _as_object(envelope.get("pagination"), {} if is_nested else root)
    raw_has_more = pagination.get("hasMore")
    has_more = (
        float(raw_has_more) != 0
        if type(raw_has_more) is Number
        else raw_has_more not in (None, False, "")
    )
    return Page(
        envelope["data"], string(pagination.get("nextCursor")) if has_more else None
    )


def item_ids(body: str) -> list[str | None]:
    return [_item_id(item) for item in parse_page(body).items]


def item_texts(body: str) -> list[str]:
    return [dump(item) for item in parse_page(body).items]


def epoch_ms(value) -> int | None:
    """Convert a parsed JSON timestamp to epoch milliseconds, or return None if it is invalid."""
    if not isinstance(value, str):
        return None
    try:
        if type(value) is Number or re.fullmatch("[0-9]+", value):
            floored = math.floor(float(value))
            timestamp_ms = (
                int(floored * 1000.0) if floored < EPOCH_MS_THRESHOLD else floored
            )
            return timestamp_ms if -(2**63) <= timestamp_ms < 2**63 else None
        if re.fullmatch(ISO_DATE, value):
            dt = datetime.fromisoformat(
                value if len(value) > len("2026-01") else f"{value}-01"
            )
        elif re.fullmatch(RFC_DATE, value):
            dt = parsedate_to_datetime(value).replace(year=int(value.split()[-3]))
        else:
            return None
        return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(
            milliseconds=1
        )
    except (ValueError, OverflowError):
        return None


def _item_id(item) -> str | None:
    return string(_as_object(item).get("id"))


def _as_object(value, default: dict | None = None) -> dict:
    return value if isinstance(value, dict) else default or {}
