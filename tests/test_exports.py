import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql.functions import col, lit

from paged_events.jobs import exports
from paged_events.operators.pages import extract_delivered_events
from paged_events.operators.paging import build_page_documents
from paged_events.operators.redaction import CREDENTIAL_KEYS, redact
from paged_events.queries.events import repaginate_events
from paged_events.queries.progress import redact_logs
from paged_events.reports.progress import build_run_snapshots
from paged_events.schemas import EVENTS, LOGS, REPORTS, RUNS
from paged_events.storage.editions import current_version_path
from tests.awkward_tables import EDGE_CASE_IDS
from tests.helpers import (
    START,
    decode_cursor_fields,
    collect_dicts,
    make_event,
    make_df,
    json_value,
    make_report,
    make_run,
    run_sql_definition,
    read_table_rows,
    collect_tuples,
)


def read_published_lines(spark, output_dir):
    files = sorted(Path(current_version_path(spark, str(output_dir))).glob("part-*"))
    return b"".join(path.read_bytes() for path in files).decode().split("\n")[:-1]


def test_export_ids_sorts_across_files_and_replaces_previous_export(spark, tmp_path):
    for ids in (["old"], [*EDGE_CASE_IDS, *(f"e{i}" for i in range(500))]):
        events_df = make_df(spark, EVENTS, [make_event(event_id) for event_id in ids])
        assert exports.export_ids(events_df, str(tmp_path)) == len(ids)
        assert read_published_lines(spark, tmp_path) == sorted(ids, key=str.encode)


def test_each_snapshot_is_one_json_document(spark, tmp_path):
    reports_df = make_df(
        spark,
        REPORTS,
        [make_report(1, 15, 150), make_report(2, 30, 450), make_report(3, 45, 450)],
    )
    exports.publish(
        build_run_snapshots(
            reports_df, make_df(spark, RUNS, [make_run(target_events=930), make_run(2)])
        ),
        str(tmp_path),
        "json",
    )
    active_run, idle_run = sorted(
        map(json.loads, read_published_lines(spark, tmp_path)),
        key=lambda document: document["run_id"],
    )
    assert (
        abs(active_run["throughput_eps"] - 9.6) < 1e-9
        and abs(active_run["eta_seconds"] - 50) < 1e-9
    )
    assert active_run["workers"] == [
        {
            "chunk_no": 0,
            "fetched_count": 450,
            "inserted_count": 450,
            "status": "running",
        }
    ]
    assert (
        idle_run["throughput_eps"],
        idle_run["eta_seconds"],
        idle_run["workers"],
    ) == (0, None, [])


def test_repaginate_events_matches_python_reference(spark, folder):
    runs = sorted(
        run_sql_definition(folder, "valid_ingest_runs"),
        key=lambda row: (row["started_at"], row["run_id"]),
    )
    page_sizes = {row["feed_id"]: row["batch_size"] for row in runs}
    events_by_feed = defaultdict(list)
    for row in sorted(
        read_table_rows(folder, EVENTS),
        key=lambda row: (row["timestamp_ms"], row["event_id"]),
        reverse=True,
    ):
        events_by_feed[row["feed_id"]].append(row)

    actual_pages = iter(
        sorted(
            collect_dicts(repaginate_events(spark, folder)),
            key=lambda row: (row["feed_id"], row["page_seq"]),
        )
    )
    for feed_id, rows in sorted(events_by_feed.items()):
        page_size = page_sizes.get(feed_id, 5000)
        for page_seq, start in enumerate(range(0, len(rows), page_size)):
            page_rows, has_more = rows[
                start : start + page_size
            ], start + page_size < len(rows)
            *summary, next_cursor, body = next(actual_pages).values()
            assert summary == [
                feed_id,
                page_seq,
                len(page_rows),
                page_rows[0]["event_id"],
                page_rows[-1]["event_id"],
                has_more,
            ]
            position = next_cursor and [
                decode_cursor_fields(next_cursor)[key] for key in ("ts", "id")
            ]
            assert position == (
                [page_rows[-1]["timestamp_ms"], page_rows[-1]["event_id"]]
                if has_more
                else None
            )
            payloads = [row["payload"] for row in page_rows]
            items_json = ",".join(
                json.dumps(payload) if json_value(payload)[0] == "text" else payload
                for payload in payloads
            )
            pagination_json = json.dumps(
                {"hasMore": has_more, "nextCursor": next_cursor}
            )
            assert json_value(body) == json_value(
                f'{{"data": [{items_json}], {pagination_json[1:]}'
            )
    assert next(actual_pages, None) is None


def test_published_pages_can_be_reingested(spark):
    events_df = make_df(
        spark,
        EVENTS,
        [make_event(event_id, i // 4) for i, event_id in enumerate(EDGE_CASE_IDS)],
    )
    documents_df = build_page_documents(
        events_df, make_df(spark, RUNS, [make_run(batch_size=3)])
    ).select("feed_id", "page_seq", "body")
    raw_pages_df = documents_df.withColumns(
        {"run_id": lit(1), "chunk_no": lit(0), "fetched_at": lit(START)}
    )
    assert collect_tuples(
        extract_delivered_events(raw_pages_df), "event_id", "timestamp_ms"
    ) == collect_tuples(events_df, "event_id", "timestamp_ms")


def test_redact_logs_matches_python_reference(spark, folder):
    expected = {}
    for row in read_table_rows(folder, LOGS):
        expected[row["log_id"]] = (False, None, [])
        if json_value(row["log_line"])[0] == "object":
            line, removed = json.loads(row["log_line"]), []
            children = [
                (f"{key}.", child)
                for key, child in line.items()
                if key not in CREDENTIAL_KEYS
            ]
            for prefix, fields in [("", line), *children]:
                for key in CREDENTIAL_KEYS:
                    if isinstance(fields, dict) and key in fields:
                        del fields[key]
                        removed.append(prefix + key)
            expected[row["log_id"]] = (True, line, sorted(removed))
    actual = collect_tuples(redact_logs(spark, folder))
    assert len(actual) == len(expected)
    assert {
        log_id: (ok, line and json.loads(line), removed)
        for log_id, ok, line, removed in actual
    } == expected


def test_exports_only_redacted_lines_and_redaction_is_idempotent(spark, tmp_path):
    # These credentials are dummy test values.
    lines = [
        '{"msg":"hi","apiKey":"made-up","req":{"token":"made-up"}}',
        '{"apiKey":"made-up","cut',
    ]
    logs_df = make_df(
        spark, LOGS, [(log_id, 1, line) for log_id, line in enumerate(lines)]
    )
    redacted_df = exports.export_redacted_logs(logs_df, str(tmp_path))
    assert [json.loads(line) for line in read_published_lines(spark, tmp_path)] == [
        {"msg": "hi", "req": {}}
    ]
    assert collect_tuples(
        redact(redacted_df.select(col("redacted_line").alias("log_line"))), "removed"
    ) == [([],), ([],)]
