"""Small synthetic tables that cover the edge cases their schemas allow.

The data is skewed: one feed, one run, one chunk and one event id are hot keys. Timestamps tie and
fall on boundaries, cursors are cyclic or malformed, rows are duplicated, and JSON is deliberately corrupted.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime
from pathlib import Path

from paged_events import schemas
from tests.helpers import (
    T0,
    at,
    checkpoint,
    cursor,
    make_event,
    make_report,
    request,
    make_run,
    make_task,
    write_table,
)

HOT_FEED, HOT_RUN, UNKNOWN_RUN = 1, 100, 999
LATER_SECONDS = 6 * 86_400

EDGE_CASE_IDS = [
    "a",
    "A",
    " a",
    "a ",
    " ",
    "é",
    "é",
    "Ｅ",
    "\U0001f9ed",
    "10",
    "9",
    'q"\\',
    "x" * 300,
]
BAD_TIMESTAMPS = [
    None,
    True,
    "",
    "soon",
    "12:30",
    "2026-02-30",
    " 1768176000",
    1e30,
    "9" * 25,
    [T0],
    {"s": 1},
    -5,
    0,
]
BAD_ITEMS = [
    None,
    5,
    "gone",
    [],
    {},
    {"id": 7, "timestamp": T0},
    {"id": "", "timestamp": T0},
    {"ID": "x"},
    {"id": "x"},
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    '{"data":[{"id":"x"',
    '{"data":[]} extra',
    "null",
    "[]",
    "42",
    '{"data":{"data":{}}}',
]
BAD_CURSORS = [
    None,
    "",
    "page:2",
    "abcde",
    "_w",
    cursor("soon"),
    cursor(1e30),
    cursor(T0)[:30],
    cursor(T0 + 0.5, 5),
]
EDGE_CASE_PAYLOADS = [
    "",
    "404 not found",
    '{"id":',
    "null",
    "[1,[2,{}],null]",
    '"text"',
    "{}",
    '{"a/b":{"~":[{"*":1.5e3},"x: \\"1\\""],"":null},"k9":-1}',
    '{"twice": {"gone": 1}, "twice" : [true]}',
]
HEADER_VALUES = [
    None,
    "0",
    "1",
    "1.001",
    "-3",
    "2.5",
    "59",
    "1768867260",
    "1000000000",
    " 5",
    "5, 6",
    "n/a",
    "1e3",
    "5\n",
]
LOG_LINES = [
    None,
    "",
    "plain text",
    '{"level":30,"msg":"run sta',
    '{"level":50,"msg":"run failed"} and more',
    '[{"token":"made-up"}]',
    '{"level":"50","msg":"run started"}',
    '{"level":30,"level":49.5,"msg":"stop requested"}',
    '{"level":true,"msg":"run complete","Token":"made-up"}',
    '{"level":60,"msg":"run failed","apiKey":null,"req":{"token":"made-up"},"list":[{"token":"made-up"}]}',
    '{"level":40,"token":{"apiKey":"made-up"},"é":{"authorization":"made-up","deep":{"token":"made-up"},"n":1.50}}',
    '{"a":{"token":"made-up"},"a":{"b":null},"big":12345678901234567890123,"TARGET_API_KEY":"made-up"}',
]


def write(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    chunks = _generate_chunks(runs)
    pages = [
        row
        for chunk in chunks
        if rng.random() < 0.8 or _is_hot_chunk(chunk)
        for row in _generate_pages(rng, chunk)
    ]
    tables = [
        (schemas.RUNS, runs),
        (schemas.PAGES, _with_duplicates(rng, pages)),
        (schemas.EVENTS, _generate_events(rng)),
        (schemas.CHECKPOINTS, _generate_checkpoints(rng, chunks, pages)),
        (schemas.WRITE_TASKS, _with_duplicates(rng, _generate_tasks(rng, chunks))),
        (schemas.REPORTS, _with_duplicates(rng, _generate_reports(rng, chunks))),
        (schemas.REQUESTS, _with_duplicates(rng, _requests(rng, pages))),
        (schemas.LOGS, _with_duplicates(rng, _generate_logs(rng, runs))),
        (schemas.PROBES, _generate_probes(rng, runs)),
    ]
    for table, rows in tables:
        write_table(folder, table, rng.sample(rows, len(rows)))


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20


def _is_hot_chunk(chunk):
    return (chunk["run_id"], chunk["chunk_no"]) == (HOT_RUN, 0)


def _key(row):
    return {"run_id": row["run_id"], "chunk_no": row["chunk_no"]}


def _generate_event_id(rng):
    return rng.choices(
        ["hot", rng.choice(EDGE_CASE_IDS), f"e{rng.randrange(1500)}"], [25, 3, 72]
    )[0]


def _generate_runs(rng):
    runs = [
        make_run(
            HOT_RUN,
            feed_id=HOT_FEED,
            partition_count=12,
            batch_size=7,
            max_timestamp_ms=T0 + 96_000,
        ),
        make_run(1, run_mode="explore"),
        make_run(2, run_mode="Ingest"),
        make_run(3, run_mode="explore", max_timestamp_ms=T0),
        make_run(
            4,
            feed_id=HOT_FEED,
            partition_count=7,
            max_timestamp_ms=T0 + 3,
            started_at=at(9 * 86_400),
            batch_size=7,
        ),
        make_run(
            5,
            feed_id=2,
            partition_count=None,
            min_timestamp_ms=None,
            max_timestamp_ms=None,
            started_at=at(-1),
        ),
    ]
    for run_id in range(10, 34):
        min_ms = T0 + rng.randrange(-20, 100) * 1000
        runs.append(
            make_run(
                run_id,
                feed_id=rng.choice([HOT_FEED, HOT_FEED, 2, 3, 4]),
                run_mode=rng.choice([None, "", "ingest"]),
                partition_count=rng.choice([-2, 0, 1, 2, 3]),
                batch_size=rng.choice([None, 0, 3, 20, 9000]),
                min_timestamp_ms=min_ms,
                max_timestamp_ms=min_ms + rng.choice([999, 1000, 5000, 17_000, 60_001]),
                target_events=rng.choice([None, 0, -5, 40, 1000]),
                auto_submit=rng.choice([None, False, True, True]),
                started_at=at(rng.choice([0, 0, 7.000001, LATER_SECONDS])),
            )
        )
    return runs


def _generate_chunks(runs):
    """Return each run's original chunks, plus chunks of an unknown run and one extra chunk of the hot run."""
    chunks = []
    for run in [*runs, make_run(UNKNOWN_RUN, feed_id=5, partition_count=2)]:
        count = max(1, 8 if run["partition_count"] is None else run["partition_count"])
        min_ms, max_ms = (
            run["min_timestamp_ms"] or 1766700000000,
            run["max_timestamp_ms"] or 1769900000000,
        )
        bounds = [int(min_ms + (max_ms - min_ms) / count * i) for i in range(count)] + [
            max_ms + 1
        ]
        chunks += [
            run | {"chunk_no": i, "start_ms": bounds[i], "end_ms": bounds[i + 1]}
            for i in range(count)
        ]
    return [*chunks, chunks[0] | {"chunk_no": 12}]


def _generate_timestamp(rng, ms):
    utc_time = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
    local_time = utc_time.astimezone(timezone(timedelta(minutes=-210)))
    variants = [
        ms,
        ms,
        ms + 0.75,
        str(ms),
        ms // 1000,
        local_time.isoformat(),
        format_datetime(local_time),
    ]
    return rng.choice(BAD_TIMESTAMPS) if rng.random() < 0.04 else rng.choice(variants)


def _generate_body(rng, items, next_cursor):
    pagination = {
        "hasMore": rng.choices(
            [True, rng.choice([False, None, 0, "", "false", 1, [], {}])], [30, 1]
        )[0]
    }
    pagination["nextCursor"] = next_cursor
    meta = rng.choice([None, {"total": rng.choice([500, 7.0, 7.5, "8", None, 2**63])}])
    envelopes = [
        {"data": items, **pagination, "meta": meta, "pagination": [], "total": 3},
        {"data": items, "pagination": pagination, "meta": meta, "hasMore": False},
        {
            "data": {"data": items, "pagination": pagination, "meta": meta},
            "Ｅ": 1,
            "\U0001f9ed": 2,
        },
    ]
    text = json.dumps(rng.choice(envelopes), ensure_ascii=rng.random() < 0.5)
    return (
        '{"data":[1],' + text[1:].replace('{"id"', '{"id":0,"id"')
        if rng.random() < 0.1
        else text
    )


def _generate_pages(rng, chunk):
    is_hot, ms = _is_hot_chunk(chunk), chunk["end_ms"]
    page_count = 70 if is_hot else rng.randrange(1, 5)
    stride = (chunk["end_ms"] - chunk["start_ms"]) // (
        page_count * (5 if is_hot else 3)
    ) + 1
    request_cursors = [cursor(ms)]
    for page_seq in range(page_count):
        items = []
        for _ in range(rng.randrange(9)):
            ms -= rng.choices([0, stride, 2 * stride, -3 * stride], [5, 10, 5, 1])[0]
            # Runs with odd ids share events only with their neighbours, which links them in long chains.
            event_id = (
                f"link{chunk['run_id'] + rng.choice([-1, 1])}"
                if chunk["run_id"] % 2
                else _generate_event_id(rng)
            )
            timestamp = ms if is_hot and page_seq < 40 else _generate_timestamp(rng, ms)
            item = {
                "id": event_id,
                "timestamp": timestamp,
                "n": rng.choice([100, 100.0, "100", 1e22, 10**22, None]),
            }
            items.append(rng.choice(BAD_ITEMS) if rng.random() < 0.08 else item)
        next_cursor = cursor(ms, f"e{page_seq}")
        if is_hot and page_seq < 40:
            body = json.dumps(
                {"data": items, "hasMore": True, "nextCursor": next_cursor}
            )
        else:
            next_cursor = rng.choices(
                [next_cursor, rng.choice(request_cursors), rng.choice([None, "", 5])],
                [20, 3, 1],
            )[0]
            body = (
                rng.choice(BAD_BODIES)
                if rng.random() < 0.08
                else _generate_body(rng, items, next_cursor)
            )
        if is_hot and page_seq < 40 or rng.random() < 0.93:
            fetched_at = chunk["started_at"] + timedelta(
                seconds=page_seq + rng.choice([0, 0, -5, 3599, 7300])
            )
            keys = {**_key(chunk), "page_seq": page_seq, "feed_id": chunk["feed_id"]}
            yield {
                **keys,
                "fetched_at": fetched_at,
                "request_cursor": request_cursors[-1],
                "body": body,
            }
        request_cursors.append(next_cursor if isinstance(next_cursor, str) else None)


def _generate_events(rng):
    events = [make_event("alone", feed_id=6)]
    for event_id in [*EDGE_CASE_IDS, "link12", *(f"e{i}" for i in range(0, 1500, 2))]:
        feed_id = rng.choice([HOT_FEED, HOT_FEED, HOT_FEED, 2, 3, 8])
        offsets = [
            2,
            rng.randrange(5),
            rng.randrange(-20, 120) * 1000,
            rng.randrange(30) ** 3 * 90_000,
        ]
        row = make_event(
            event_id,
            rng.choice(offsets),
            feed_id=feed_id,
            ingested_at=at(rng.randrange(80) * 2.5),
        )
        if rng.random() < 0.1:
            row |= {
                "payload": rng.choice(EDGE_CASE_PAYLOADS),
                "ingested_at": at(rng.choice([-9e5, 5.000001, 4.9996])),
            }
        if feed_id == 8 and rng.random() < 0.05:
            row["timestamp_ms"] = rng.choice([-5000, 0, 1769362048506000])
        events.append(row)
    return events


def _generate_checkpoints(rng, chunks, pages):
    rows = []
    for chunk in chunks[:-1]:
        if chunk["run_id"] % 5 == 1 or (
            chunk["run_id"] != HOT_RUN and rng.random() < 0.1
        ):
            continue
        request_cursors = [
            row["request_cursor"] for row in pages if _key(row) == _key(chunk)
        ] or [None]
        cursors = [
            rng.choice(request_cursors),
            rng.choice(BAD_CURSORS),
            cursor(T0 + 2, f"e{rng.randrange(750) * 2}"),
        ]
        rows.append(
            checkpoint(
                run_id=chunk["run_id"],
                chunk_no=chunk["chunk_no"] + (20 if chunk["run_id"] == 13 else 0),
                start_ms=chunk["start_ms"] + rng.choice([0, 0, 0, 0, -700, 90_000]),
                end_ms=chunk["end_ms"],
                next_cursor=rng.choice(cursors),
                last_ts=rng.choice(
                    [
                        None,
                        chunk["end_ms"],
                        chunk["start_ms"] - 1,
                        chunk["start_ms"] + 400,
                    ]
                ),
                fetched_count=rng.randrange(50),
                inserted_count=rng.randrange(4),
                status=(
                    "running"
                    if _is_hot_chunk(chunk)
                    else rng.choice(["running", "completed", "failed", "Completed"])
                ),
            )
        )
    return rows


def _generate_tasks(rng, chunks):
    bad_rows = [
        None,
        {"event_id": "bad"},
        {"event_id": "bad", "timestamp_ms": 1, "payload": '{"a":1},'},
    ]
    tasks = []
    for task_id in range(90):
        chunk = rng.choice([chunks[0], rng.choice(chunks), rng.choice(chunks)])
        event_ids = [_generate_event_id(rng) for _ in range(rng.randrange(6))]
        row = make_task(task_id, event_ids, **_key(chunk), feed_id=chunk["feed_id"])
        row |= {
            "enqueued_at": at(rng.randrange(100)),
            "next_cursor": rng.choice([None, "next"]),
            "last_ts": task_id,
        }
        if rng.random() < 0.2:
            row["event_rows"].insert(0, rng.choice(bad_rows))
        tasks.append(row)
    return tasks


def _generate_reports(rng, chunks):
    report_ids = iter(rng.sample(range(10_000), 10_000))
    rows = []
    for chunk in (chunk for chunk in chunks if chunk["run_id"] % 7 != 3):
        reported_at = chunk["started_at"] + timedelta(seconds=rng.choice([-2, 0, 0]))
        inserted = 0
        count = 150 if _is_hot_chunk(chunk) else rng.randrange(1, 7)
        for remaining in reversed(range(count)):
            reported_at += timedelta(
                seconds=rng.choices([0, 0.0004, 1, 7.5, 15, 2400], [4, 2, 8, 8, 8, 1])[
                    0
                ]
            )
            inserted = max(
                0, inserted + rng.choices([0, 5, 17, -40], [3, 10, 10, 1])[0]
            )
            status = (
                "running"
                if remaining
                else rng.choices(["completed", "running", "failed"], [9, 1, 1])[0]
            )
            timings = {
                name: rng.choice([None, rng.randrange(500)])
                for name in ("fetch_ms", "db_tx_ms")
            }
            row = make_report(
                next(report_ids), 0, inserted, **_key(chunk), **timings, status=status
            )
            rows.append(row | {"reported_at": reported_at})
    return rows


def _requests(rng, pages):
    request_ids = iter(rng.sample(range(10_000), 10_000))
    rows = []
    for page in pages:
        for _ in range(rng.randrange(1, 5)):
            sent_at = page["fetched_at"] - timedelta(
                seconds=rng.choice([0, -0.000001, 0.5, 1.9999, 45, 45.000001])
            )
            expiry = int(sent_at.timestamp() * 1000) + rng.choice([-1, 0, 1])
            cursors = [
                page["request_cursor"],
                rng.choice(BAD_CURSORS),
                cursor(rng.randrange(3), "ÿ>?", expiry),
            ]
            rows.append(
                request(
                    next(request_ids),
                    0,
                    rng.choices(
                        [200, 204, 429, 400, 503, 0, 403, 302], [8, 1, 8, 2, 1, 1, 1, 1]
                    )[0],
                    run_id=page["run_id"] + (5000 if rng.random() < 0.02 else 0),
                    chunk_no=page["chunk_no"],
                    page_seq=page["page_seq"],
                    feed_id=page["feed_id"],
                    attempt=rng.choice([1, 2, 7, 8]),
                    sent_at=sent_at,
                    endpoint=rng.choice(["feed", "feed", "events", "Feed"]),
                    request_cursor=rng.choice(cursors),
                    latency_ms=rng.choice([None, 80, rng.randrange(900)]),
                    response_bytes=rng.choice([None, rng.randrange(90_000)]),
                    **{
                        name: rng.choice(HEADER_VALUES)
                        for name in ("rate_limit", "rate_remaining", "rate_reset")
                    },
                    retry_after=rng.choice(
                        [
                            *HEADER_VALUES,
                            format_datetime(at(30), usegmt=True),
                            "Tue, 20 Jan 2026",
                        ]
                    ),
                )
            )
    return [
        *rows,
        request(
            next(request_ids), 0, endpoint="once", latency_ms=9, response_bytes=100
        ),
    ]


def _generate_logs(rng, runs):
    return [
        {
            "log_id": log_id,
            "run_id": rng.choice([HOT_RUN, rng.choice(runs)["run_id"]]),
            "log_line": line,
        }
        for log_id, line in enumerate(rng.sample(LOG_LINES * 10, len(LOG_LINES) * 10))
    ]


def _generate_probes(rng, runs):
    bodies = [*BAD_BODIES, *EDGE_CASE_PAYLOADS, "true", '{"b":1," a":2,"b":3}']
    content_types = [
        "application/json",
        "application/json; charset=utf-8",
        "Application/JSON",
        "text/csv",
        None,
    ]
    return [
        {
            "probe_id": probe_id,
            "run_id": rng.choice([1, 3, rng.choice(runs)["run_id"]]),
            "probed_at": at(probe_id),
            "endpoint": "GET /events",
            "http_status": rng.choice([200, 200, 200, 299, 300, 404, 0]),
            "content_type": content_types[probe_id // len(bodies)],
            "body": bodies[probe_id % len(bodies)],
        }
        for probe_id in range(len(bodies) * len(content_types))
    ]
