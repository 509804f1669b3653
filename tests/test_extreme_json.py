"""Tests for valid JSON that Spark's parser rejects or alters. All values, including credentials, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.functions import exact_json
from paged_events.jobs import ingest, write_queue
from paged_events.operators.pages import (
    extract_delivered_events,
    parse_pages,
    extract_rejects,
)
from paged_events.operators.paging import build_page_documents
from paged_events.operators.redaction import redact
from paged_events.reports import payloads, responses
from paged_events.schemas import (
    CHECKPOINTS,
    EVENTS,
    LOGS,
    PAGES,
    PROBES,
    RUNS,
    WRITE_TASKS,
)
from tests.helpers import (
    START,
    T0,
    make_event,
    make_df,
    make_page,
    make_run,
    make_task,
    collect_tuples,
)

FORTY_DIGITS = "1234567890" * 4
REJECTED_JSON = {
    "deep": "[" * 1000 + "]" * 1000,
    "deeper": '{"a":[' * 10_000 + "1" + "]}" * 10_000,
    "long number": "9" * 1001,
    "long key": f'{{"{"k" * 50_001}":1}}',
    "long string": f'"{"s" * 20_000_001}"',
}
LOSSY_JSON = {
    "beyond a double": "1e400",
    "below a double": "-1e-400",
    "beyond a decimal": FORTY_DIGITS,
    "exponent": "9007199254740993e0",
    "cut emoji": r'"cut \ud83d"',
    "second half": r'"\\ud83d\ude00"',
}
EXTREME_JSON = REJECTED_JSON | LOSSY_JSON


def make_item_json(event_id: str, value: str = "0") -> str:
    return f'{{"id":"{event_id}","timestamp":{T0},"value":{value}}}'


def make_page_from_items(page_seq: int, *items: str) -> dict:
    return make_page(
        page_seq,
        {},
        body=f'{{"data":[{",".join(items)}],"hasMore":true,"nextCursor":"on"}}',
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"[]{},: ", '"a"', '"a":', "1", "null", "-", "[]"]), max_size=9
    ).map("".join)
)
def test_nesting_depth_does_not_affect_validity_or_parsed_value(text):
    shallow, deep = (f'{"[" * depth}{text}{"]" * depth}' for depth in (10, 10_500))
    try:
        expected = json.dumps(json.loads(shallow), separators=(",", ":"))
    except ValueError:
        assert not exact_json.is_json(deep)
    else:
        assert exact_json.dump(exact_json.parse(deep))[10_490:-10_490] == expected


def test_load_preserves_payloads_and_does_not_complete_chunk_early(spark, store):
    pages = [
        make_page_from_items(
            i, make_item_json(f"beside {name}"), make_item_json(name, value)
        )
        for i, (name, value) in enumerate(EXTREME_JSON.items())
    ]
    ingest.resume_runs(
        store, make_df(spark, PAGES, pages), make_df(spark, RUNS, [make_run()])
    )
    stored_payloads = dict(collect_tuples(store.read(EVENTS), "event_id", "payload"))
    assert [
        name
        for name, value in EXTREME_JSON.items()
        if stored_payloads.pop(name) != make_item_json(name, value)
    ] == []
    assert stored_payloads == {
        f"beside {name}": make_item_json(f"beside {name}") for name in EXTREME_JSON
    }
    assert collect_tuples(store.read(CHECKPOINTS), "fetched_count", "status") == [
        (2 * len(EXTREME_JSON), "running")
    ]


def test_typical_pages_skip_python_fallback_parser(spark):
    page = make_page_from_items(
        0,
        make_item_json(
            "3e4-1e9",
            r'["\ud83d\ude00 é",-1.25,1.7680E+9,-25e-7,0e0,12345678901234567890]',
        ),
    )
    assert collect_tuples(
        parse_pages(make_df(spark, PAGES, [page])), "read_exactly", "fetched"
    ) == [(False, 1)]


def test_ids_with_unpaired_surrogates_are_quarantined_without_collisions(spark):
    pages_df = make_df(
        spark,
        PAGES,
        [
            make_page_from_items(
                0,
                make_item_json(r"k\ud800"),
                make_item_json(r"k\ud801"),
                make_item_json("k?"),
                "1e400",
                '"text"',
            )
        ],
    )
    assert collect_tuples(extract_delivered_events(pages_df), "pos", "event_id") == [
        (2, "k?")
    ]
    assert collect_tuples(extract_rejects(pages_df), "pos", "reason", "raw_text") == [
        (0, "id_not_string", make_item_json(r"k\ud800")),
        (1, "id_not_string", make_item_json(r"k\ud801")),
        (3, "not_object", "1e400"),
        (4, "not_object", '"text"'),
    ]


def test_queued_payloads_fail_only_on_invalid_json(spark, store):
    raw_payloads = [*REJECTED_JSON.values(), REJECTED_JSON["deeper"][:-1]]
    rows = [
        {"event_id": str(i), "timestamp_ms": T0, "payload": payload}
        for i, payload in enumerate(raw_payloads)
    ]
    tasks_df = make_df(
        spark,
        WRITE_TASKS,
        [make_task(i, event_rows=[row]) for i, row in enumerate(rows)],
    )
    assert collect_tuples(write_queue.load_task_rows(store, tasks_df), "event_id") == [
        (str(i),) for i in range(5)
    ]
    assert collect_tuples(
        write_queue.drain_queue(store, tasks_df).where("not committed"), "task_id"
    ) == [(5,)]


def test_probe_with_extreme_json_body_is_reported_ok(spark):
    base_probe = {
        "run_id": 1,
        "probed_at": START,
        "endpoint": "e",
        "http_status": 200,
        "content_type": "application/json",
    }
    probes = [
        base_probe | {"probe_id": i, "body": f'{{"z":{value},"a":1}}'}
        for i, value in enumerate(REJECTED_JSON.values())
    ]
    report_df = responses.summarize_probes(make_df(spark, PROBES, probes))
    assert (
        collect_tuples(report_df, "status", "outcome", "body_kind", "top_keys")
        == [(200, "ok", "object", "z, a")] * 5
    )


def test_deeply_nested_payload_is_republished_as_object(spark):
    nested_payload = make_item_json("a", REJECTED_JSON["deep"])
    documents_df = build_page_documents(
        make_df(spark, EVENTS, [make_event("a", payload=nested_payload)]),
        make_df(spark, RUNS, []),
    )
    assert collect_tuples(documents_df, "body") == [
        (f'{{"data":[{nested_payload}],"hasMore":false,"nextCursor":null}}',)
    ]


def test_redaction_preserves_non_credential_values(spark):
    log_rows = [
        (i, 1, f'{{"a":{{"token":1,"v":{value}}},"apiKey":"x"}}')
        for i, value in enumerate(EXTREME_JSON.values())
    ]
    actual = collect_tuples(
        redact(make_df(spark, LOGS, log_rows)), "log_id", "removed", "redacted_line"
    )
    expected = [
        (i, ["a.token", "apiKey"], f'{{"a":{{"v":{value}}}}}')
        for i, value in enumerate(EXTREME_JSON.values())
    ]
    assert [
        actual_row[0]
        for actual_row, expected_row in zip(actual, expected, strict=True)
        if actual_row != expected_row
    ] == []


def test_payload_conflicts_compare_numbers_by_exact_value(spark):
    pairs = {
        "last digit": (FORTY_DIGITS, FORTY_DIGITS[:-1] + "1"),
        "huge": ("1e400", "2e400"),
        "respelled": ("1e400", "10.0E+399"),
        "small": ("1500", "1.5e3"),
        "deep": (REJECTED_JSON["deep"], REJECTED_JSON["deep"].replace("[]", "[ ]")),
    }
    pages_df = make_df(
        spark,
        PAGES,
        [
            make_page_from_items(i, make_item_json(name, page_value))
            for i, (name, (page_value, _)) in enumerate(pairs.items())
        ],
    )
    stored_df = make_df(
        spark,
        EVENTS,
        [
            make_event(name, payload=make_item_json(name, stored_value))
            for name, (_, stored_value) in pairs.items()
        ],
    )
    assert collect_tuples(payloads.find_payload_conflicts(pages_df, stored_df)) == [
        (name, 2, True, ["value"]) for name in ("huge", "last digit")
    ]


@pytest.mark.parametrize("depth", [11, 12, 13, 11_000])
def test_schema_profile_has_no_depth_limit(spark, depth):
    profile_df = payloads.profile_schema(
        make_df(
            spark, EVENTS, [make_event("a", payload="[" * depth + "1" + "]" * depth)]
        )
    )
    path_lengths_df = profile_df.selectExpr("json_type", "length(path) AS chars")
    summary_df = path_lengths_df.groupBy("json_type").agg(
        {"chars": "max", "*": "count"}
    )
    expected = [("array", depth, 2 * depth - 1), ("number", 1, 2 * depth + 1)]
    assert collect_tuples(summary_df, "json_type", "count(1)", "max(chars)") == expected
