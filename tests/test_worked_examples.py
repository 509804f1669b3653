"""Boundary-case tests for queries, using small inputs and hand-computed expected results.

All log lines and malformed values are synthetic.
"""

import json

import pytest

from paged_events import schemas
from paged_events.plans.chunks import plan_chunks
from paged_events.queries import catalog
from tests.helpers import (
    START,
    T0,
    at,
    checkpoint,
    cursor,
    make_event,
    make_df,
    make_page,
    make_report,
    request,
    make_run,
    make_task,
    collect_tuples,
    write_table,
)

HOUR_MS = 3_600_000
START_MS = int(START.timestamp() * 1000)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the input tables, runs the named query and collects its rows.

    Tables are passed by their lowercase names in `schemas`. The defaults are one run and no events.
    """

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        for table, rows in ({"runs": [make_run()], "events": []} | tables).items():
            write_table(tmp_path, getattr(schemas, table.upper()), rows)
        return collect_tuples(catalog()[query_name](spark, str(tmp_path)))

    return run_query


def test_poll_includes_rows_ingested_exactly_at_poll_time(result):
    events = [
        make_event(str(seconds), ingested_at=at(seconds))
        for seconds in (0.000001, 5, 5.000001, 20)
    ]
    assert result("stored_count_monitor", events=events) == [
        (at(5), 2, 2),
        (at(10), 1, 3),
        (at(20), 1, 4),
    ]


def test_lag_percentiles_are_never_interpolated(result):
    events = [
        make_event(str(lag), timestamp_ms=START_MS - lag) for lag in range(-1, 20)
    ]
    events.append(make_event("before the epoch", feed_id=8, timestamp_ms=-1))
    assert result("ingestion_lag", events=events) == [
        (7, 21, 1, 9, 18, 19),
        (8, 1, 1, None, None, None),
    ]


def test_checkpoint_count_includes_start_and_excludes_end(result):
    events = [
        make_event(event_id, offset)
        for event_id, offset in {"a": -1, "b": 0, "c": 0, "d": 999, "e": 1000}.items()
    ]
    checkpoints = [
        checkpoint(chunk_no=count, inserted_count=count) for count in (2, 3, 4)
    ] + [checkpoint(run_id=2)]
    assert result(
        "reconcile_checkpoint_counts",
        events=[*events, make_event("f", feed_id=8)],
        checkpoints=checkpoints,
    ) == [
        (1, 2, 3, 1, "surplus"),
        (1, 3, 3, 0, "match"),
        (1, 4, 3, -1, "missing"),
        (2, 0, None, None, "unknown_run"),
    ]


def test_volume_gap_with_exactly_twenty_expected_events_is_reported(result):
    hours = [hour for hour in range(48) if hour not in (1, 25)]
    events = [
        make_event(f"{peak_count}/{i}", hour * HOUR_MS, feed_id=peak_count)
        for peak_count in (39, 40)
        for i, hour in enumerate(hours + [1] * peak_count)
    ]
    assert result("detect_volume_holes", events=events) == [
        (40, T0 + 25 * HOUR_MS, T0 + 26 * HOUR_MS, 20)
    ]


def test_broken_link_requires_parseable_previous_page(result):
    pages = [
        make_page(0, {}, "one"),
        make_page(1, {}, "", request_cursor="one"),
        make_page(2, {}, body=None, request_cursor=""),
        make_page(3, {}, request_cursor="any"),
        make_page(6, {}, body="{}"),
        make_page(0, {}, chunk_no=1),
    ]
    expected = [(1, 0, 5, 2, 2, 1, True, False), (1, 1, 1, 0, 0, 0, False, True)]
    assert result("page_chain_audit", pages=pages * 2) == expected


def test_order_audit_counts_page_boundary_tie_and_event_after_lower_bound_crossing(
    result,
):
    pages = [
        make_page(0, {"a": 9, "b": 5}, "on"),
        make_page(1, {"c": 5, "below": -1, "lost": 0, "a": 0}),
    ]
    assert result("feed_order_audit", pages=pages) == [(1, 0, 6, 1, 1, 1)]


def test_cursor_chain_follows_cursors_not_page_numbers(result):
    pages = [
        make_page(5, {}, "x", request_cursor=cursor(T0 + 1000)),
        make_page(0, {}, body="<html>", request_cursor="x"),
        make_page(1, {}, "x", request_cursor="x"),
        make_page(2, {}, request_cursor="x"),
    ]
    assert result("follow_cursor_chain", pages=pages) == [
        (1, 0, 0, 5, None),
        (1, 0, 1, 1, "loop"),
    ]


def test_classifies_log_levels_at_severity_boundaries(result):
    entries = [
        (39.9, "run started"),
        (40, "run started"),
        (49.9, "stop requested"),
        (50, "Run complete"),
        ("60", "x"),
    ]
    lines = [
        *(json.dumps({"level": level, "msg": message}) for level, message in entries),
        "[]",
        None,
    ]
    logs = [(i, 1, line) for i, line in enumerate(lines)]
    assert result("run_history_from_logs", logs=logs) == [(1, 7, 2, 2, 1, 2, "stopped")]


def test_response_shape_ignores_key_order(result):
    bodies = ['{"data":[1,2],"Z":0}', '{"Z":1, "data":[3], "Z":2}', "[]", ""]
    assert result(
        "response_shapes",
        pages=[make_page(i, {}, body=body, feed_id=i) for i, body in enumerate(bodies)],
    ) == [
        ("flat", "Z, data", 2, 2, 3, at(0), at(1)),
        ("unknown", "", 1, 1, 0, at(2), at(2)),
        ("unparseable", "", 1, 1, 0, at(3), at(3)),
    ]


def test_valid_json_is_required_only_for_json_content_type(result):
    responses = [
        (299, "application/json; v=2", '{"b":1," a":2,"b":3}'),
        (200, "application/json", "{"),
        (200, "Application/JSON", "{"),
        (300, "application/json", "null"),
    ]
    assert result(
        "explore_responses",
        probes=[(i, 1, START, "e", *response) for i, response in enumerate(responses)],
    ) == [
        (0, 1, "e", 299, "ok", "object", "b,  a"),
        (1, 1, "e", 0, "error", None, None),
        (2, 1, "e", 200, "ok", "text", None),
        (3, 1, "e", 300, "error", None, None),
    ]


def test_run_time_range_includes_both_bounds(result):
    pages = [
        make_page(0, {"a": 1000, "b": 999, "c": 0, "d": -1}),
        make_page(1, {}, feed_id=8),
    ]
    assert result("discover_time_range", pages=pages) == [
        (7, 4, T0 - 1, T0 + 1000, 2),
        (8, 0, None, None, 0),
    ]


def test_coverage_gap_includes_last_timestamp_of_incomplete_chunk(result):
    checkpoints = [
        checkpoint(end_ms=T0 + 100, status="completed"),
        checkpoint(chunk_no=1, start_ms=T0 + 500, last_ts=T0 + 700),
    ]
    assert result("feed_coverage_gaps", checkpoints=checkpoints) == [
        (7, T0 + 100, T0 + 701)
    ]


def test_cursor_is_not_expired_at_exact_expiry_time(result):
    cursors = [
        cursor(5.9, "e", START_MS),
        cursor(5, exp=START_MS - 1),
        cursor("5", exp=None),
        "abcde",
    ]
    requests = [
        request(i, 0, request_cursor=encoded_cursor)
        for i, encoded_cursor in enumerate(cursors)
    ]
    assert result("decode_cursors", requests=requests) == [
        (0, 5, START_MS, False, False),
        (1, 5, START_MS - 1, True, True),
        (2, None, None, None, True),
        (3, None, None, None, False),
    ]


def test_page_retries_are_exhausted_on_eighth_attempt(result):
    requests = [
        request(1, 0, 429),
        request(2, 0.0019, 500, attempt=7, endpoint="events"),
        request(3, 0, 0, page_seq=1, attempt=8),
        request(4, 0, 499, page_seq=2),
    ]
    assert result("request_retry_outcomes", requests=requests) == [
        (1, 0, 0, 2, 1, 1, 0, True, 1, "pending"),
        (1, 0, 1, 1, 0, 0, 1, False, 0, "exhausted"),
        (1, 0, 2, 1, 0, 0, 0, False, 0, "refused"),
    ]


def test_rejected_cursors_match_the_same_recovery_request(result):
    attempts = [(400, 4), (400, 5), (400, 6), (400, "soon"), (200, 5), (400, 1)]
    requests = [
        request(i, 0, status, request_cursor=cursor(cursor_ts))
        for i, (status, cursor_ts) in enumerate(attempts)
    ]
    assert result("cursor_recovery_audit", requests=requests) == [
        (0, 4, 4, 5, "reread"),
        (1, 4, 5, 5, "same"),
        (2, 4, 6, 5, "skipped"),
        (3, 4, None, 5, "unknown"),
        (5, None, 1, None, "not_recovered"),
    ]


def test_request_exactly_two_seconds_after_burst_start_begins_new_burst(result):
    requests = [
        request(i, seconds, 429, chunk_no=i % 2)
        for i, seconds in enumerate([0, 1, 1.999999, 2])
    ]
    expected = [(1, 1, at(0), at(1.999999), 3, 2), (1, 2, at(2), at(2), 1, 1)]
    assert result("throttle_bursts", requests=requests) == expected


def test_retry_after_exact_backoff_delay_is_compliant(result):
    requests = [
        request(1, 0, 503),
        request(2, 0.25, 503, attempt=2),
        request(3, 0.749, 429, attempt=3, retry_after="2"),
        request(4, 2.748, attempt=4),
    ]
    assert [
        (row[0], *row[2:4], row[5])
        for row in result("retry_backoff_audit", requests=requests)
    ] == [
        (2, 250, 250, "patient"),
        (3, 499, 500, "skipped_backoff"),
        (4, 1999, 1000, "ignored_headers"),
    ]


def test_only_runs_that_were_denied_or_fell_back_are_listed(result):
    requests = [
        request(1, 0, latency_ms=10),
        request(2, 1, 403, latency_ms=99),
        request(3, 2, endpoint="events", latency_ms=30),
        request(4, 0, 404, run_id=2),
    ]
    assert result("endpoint_fallbacks", requests=requests) == [
        (1, 1, at(1), at(2), 1, 1, 10, 30)
    ]


def test_keyset_pagination_resumes_within_tied_timestamps(result):
    events = [
        *(make_event(event_id, 5) for event_id in "abcd"),
        make_event("on the end", 1000),
    ]
    checkpoints = [checkpoint(next_cursor=cursor(T0 + 5, "c")), checkpoint(chunk_no=1)]
    assert result(
        "keyset_pages",
        runs=[make_run(batch_size=2)],
        events=events,
        checkpoints=checkpoints,
    ) == [
        (1, 0, 0, "b", T0 + 5, False),
        (1, 0, 1, "a", T0 + 5, False),
        (1, 1, 0, "d", T0 + 5, True),
        (1, 1, 1, "c", T0 + 5, True),
    ]


def test_persisted_checkpoint_excludes_current_page_inserts_and_empty_pages(result):
    pages = [
        make_page(0, {"a": 9}, "one"),
        make_page(1, {"b": 8, "c": 7}, "two"),
        make_page(2, {"below": -1}),
    ]
    assert result("persisted_checkpoints", pages=pages) == [
        (1, 0, 1, "two", T0 + 7, 3, 1, "running", 1, 2)
    ]


def test_run_health_rounds_half_up(result):
    assert result("run_health", reports=[make_report(1, 14.5, 30)]) == [
        (1, 15, 30, 2, 1)
    ]


def test_backpressure_starts_at_one_hundred_pending_writes(result):
    tasks = [make_task(i, ["a"], run_id=1 + i // 100) for i in range(199)]
    expected = [(1, 100, 100, 1, at(0), True), (2, 99, 99, 1, at(100), False)]
    assert result("write_queue_backlog", write_tasks=tasks) == expected


def test_chunks_are_numbered_without_gaps_across_blocks(spark):
    chunks_df = plan_chunks(
        make_df(spark, schemas.RUNS, [make_run(partition_count=131_073)])
    )
    counts = chunks_df.selectExpr(
        "count(*)", "count(DISTINCT chunk_no)", "max(chunk_no)"
    ).first()
    assert counts == (131_073, 131_073, 131_072)
