"""Tests for reading, parsing and clipping pages. The malformed response bodies are synthetic."""

import gzip
import json

from paged_events.operators import clipping, pages
from paged_events.schemas import PAGES, RUNS
from paged_events.sources.landed_events import read_events
from paged_events.sources.page_files import read_page_files
from tests.helpers import T0, make_df, make_page, make_run, collect_tuples

ENVELOPE_CASES = {
    '{"data":[1],"hasMore":true,"nextCursor":"abc","total":9}': (
        "flat",
        1,
        True,
        "abc",
        None,
    ),
    '{"data":[],"hasMore":"false","nextCursor":"","meta":{"total":5.0}}': (
        "flat",
        0,
        True,
        "",
        5,
    ),
    '{"data":[],"hasMore":0,"nextCursor":7,"pagination":[],"meta":{"total":"5"}}': (
        "flat",
        0,
        False,
        None,
        None,
    ),
    '{"data":[],"hasMore":"0","meta":{"total":5.5}}': ("flat", 0, True, None, None),
    '{"data":[],"hasMore":[]}': ("flat", 0, True, None, None),
    '{"data":[],"hasMore":""}': ("flat", 0, False, None, None),
    '{"data":[1],"pagination":{"hasMore":true,"nextCursor":"x"},"meta":{"total":50}}': (
        "paginated",
        1,
        True,
        "x",
        50,
    ),
    '{"data":[],"pagination":{},"hasMore":true,"nextCursor":"root"}': (
        "paginated",
        0,
        False,
        None,
        None,
    ),
    '{"data":{"data":[1,null],"pagination":{"hasMore":1},"meta":{"total":3000}}}': (
        "nested",
        2,
        True,
        None,
        3000,
    ),
    '{"data":[1,2,3],"data":{"data":[]},"meta":{"total":1}}': (
        "nested",
        0,
        False,
        None,
        None,
    ),
    '{"data":{"data":{}},"hasMore":true}': ("unknown", 0, False, None, None),
    **dict.fromkeys(["null", "[]", '{"Data":[]}'], ("unknown", 0, False, None, None)),
    **dict.fromkeys(
        [None, "", "<html>", '{"data":[', '{"data":[]} x'],
        ("unparseable", 0, False, None, None),
    ),
}


def make_pages_df(spark, bodies):
    return make_df(
        spark,
        PAGES,
        [make_page(page_seq, {}, body=body) for page_seq, body in enumerate(bodies)],
    )


def test_parse_pages_normalizes_all_envelopes_to_common_schema(spark):
    parsed_df = pages.parse_pages(make_pages_df(spark, ENVELOPE_CASES))
    actual = collect_tuples(
        parsed_df, "body", "shape", "item_count", "has_more", "next_cursor", "total"
    )
    assert {body: tuple(fields) for body, *fields in actual} == ENVELOPE_CASES


def test_items_are_split_into_events_and_rejects(spark):
    valid_item = {
        "id": " ",
        "timestamp": "2026-01-10T00:00:00.000Z",
        "data": {"tags": ["é", None]},
    }
    items = [
        None,
        "gone",
        {"id": 7, "timestamp": 1},
        {"id": ""},
        {"id": "a", "timestamp": 1e30},
        {"id": "b"},
        valid_item,
    ]
    pages_df = make_pages_df(
        spark, [json.dumps({"data": items}), "<html>", "42", '{"data":[]}']
    )

    [(pos, event_id, timestamp_ms, payload)] = collect_tuples(
        pages.extract_delivered_events(pages_df, payload=True),
        "pos",
        "event_id",
        "timestamp_ms",
        "payload",
    )
    assert (pos, event_id, timestamp_ms, json.loads(payload)) == (
        6,
        " ",
        1768003200000,
        valid_item,
    )
    assert collect_tuples(pages.extract_records(pages_df), "pos", "raw_id") == [
        (3, ""),
        (4, "a"),
        (5, "b"),
        (6, " "),
    ]
    assert collect_tuples(
        pages.extract_rejects(pages_df), "page_seq", "pos", "reason"
    ) == [
        (0, 0, "not_object"),
        (0, 1, "not_object"),
        (0, 2, "id_not_string"),
        (0, 3, "empty_id"),
        (0, 4, "timestamp_out_of_range"),
        (0, 5, "invalid_timestamp"),
        (1, -1, "unparseable_page"),
        (2, -1, "unknown_shape"),
    ]


def test_clipping_strategies_differ_only_after_lower_bound_is_crossed(spark):
    first_page = make_page(
        0,
        {"at end": 1000, "last ms": 999, "at start": 0, "below": -1, "same page": 5},
        "next",
    )
    pages_df = make_df(spark, PAGES, [first_page, make_page(1, {"later page": 3})])
    runs_df = make_df(spark, RUNS, [make_run()])

    def collect_event_ids(events_df):
        return {event_id for (event_id,) in collect_tuples(events_df, "event_id")}

    assert collect_event_ids(clipping.clip_until_crossed(pages_df, runs_df)) == {
        "last ms",
        "at start",
    }
    assert collect_event_ids(read_events(pages_df, runs_df)) == {
        "last ms",
        "at start",
        "later page",
    }
    assert collect_event_ids(clipping.clip_to_range(pages_df, runs_df)) == {
        "last ms",
        "at start",
        "later page",
        "same page",
    }


def test_adjacent_ranges_cover_all_events_without_overlap(spark):
    pages_df = make_df(
        spark,
        PAGES,
        [
            make_page(0, {"a": 498, "b": 300, "c": 299}),
            make_page(0, {"d": 700, "e": 499}, chunk_no=1),
        ],
    )
    runs_df = make_df(spark, RUNS, [make_run(partition_count=2)])
    assert collect_tuples(
        read_events(pages_df, runs_df, until=T0 + 300), "event_id"
    ) == [("c",)]
    assert collect_tuples(
        read_events(pages_df, runs_df, since=T0 + 300, until=T0 + 499), "event_id"
    ) == [("a",), ("b",)]
    assert collect_tuples(
        read_events(pages_df, runs_df, since=T0 + 499), "event_id"
    ) == [("d",), ("e",)]


def test_reads_plain_and_gzipped_page_files_and_skips_partial_files(spark, tmp_path):
    chunk_dir = tmp_path / "feed_id=7" / "run_id=1" / "chunk_no=3"
    chunk_dir.mkdir(parents=True)
    body = json.dumps(
        {"data": [{"id": "é", "timestamp": T0}]}, indent=2, ensure_ascii=False
    )
    (chunk_dir / "0.json").write_text(body, encoding="utf-8")
    (chunk_dir / "41.json.gz").write_bytes(gzip.compress(body.encode()))
    (chunk_dir / "42.json.part").write_text("{")
    assert collect_tuples(
        read_page_files(spark, str(tmp_path)),
        "feed_id",
        "run_id",
        "chunk_no",
        "page_seq",
        "body",
    ) == [
        (7, 1, 3, 0, body),
        (7, 1, 3, 41, body),
    ]
