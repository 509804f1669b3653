"""Ingestion tests that replay recorded responses. The responses are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, max_by

from paged_events.functions.page_contents import parse_page
from paged_events.jobs.event_table import read_events_with_new_flag
from paged_events.jobs.live_ingest import ingest_feeds
from paged_events.operators.pages import parse_pages
from paged_events.schemas import (
    CHECKPOINTS,
    CHUNK_KEY,
    EVENTS,
    REPORTS,
    RUNS,
    SOURCE_REPLIES,
)
from paged_events.sources.recording import REHEARSAL
from paged_events.sources.tables import Tables
from tests.helpers import (
    T0,
    cursor,
    collect_dicts,
    make_df,
    make_page,
    make_run,
    collect_tuples,
)

INITIAL_CURSOR = cursor(T0 + 1000)


def make_response(
    status=200,
    attempt=1,
    asked=INITIAL_CURSOR,
    endpoint="feed",
    event=None,
    then=None,
    **overrides,
) -> dict:
    body = make_page(0, {event: 500} if event else {}, then)["body"]
    key = {"endpoint": endpoint, "request_cursor": asked, "attempt": attempt}
    return {
        **key,
        "http_status": status,
        "content_type": "application/json",
        "body": body,
        **overrides,
    }


def test_error_scenarios_end_with_expected_run_status(spark, store):
    cursor_recovery = [
        make_response(event="e", then="old"),
        make_response(400, asked="old"),
        make_response(asked=cursor(T0 + 500), event="f"),
    ]
    scenarios = [
        ("completed", [make_response(latency_ms=45_000, event="a")]),
        (
            "completed",
            [
                make_response(latency_ms=45_001),
                make_response(attempt=2, body='{"da'),
                make_response(attempt=3, event="b"),
            ],
        ),
        (
            "completed",
            [
                make_response(403),
                make_response(attempt=2, event="c"),
                make_response(endpoint="events", event="not needed"),
            ],
        ),
        (
            "completed",
            [
                make_response(401),
                make_response(400, 2),
                make_response(endpoint="events", event="d"),
            ],
        ),
        ("completed", cursor_recovery),
        (
            "failed",
            [
                make_response(event="g", then="old"),
                make_response(400, asked="old"),
                make_response(400, asked=cursor(T0 + 500)),
            ],
        ),
        (
            "failed",
            [
                make_response(400),
                make_response(attempt=2, event="nothing to recover from"),
            ],
        ),
        (
            "failed",
            [
                *(
                    make_response(429, attempt, retry_after="999999")
                    for attempt in range(1, 9)
                ),
                make_response(attempt=9, event="too late"),
            ],
        ),
        (
            "failed",
            [
                make_response(event="h", then=INITIAL_CURSOR),
                make_response(attempt=2, event="in a circle"),
            ],
        ),
        ("failed", [make_response(body="<html>", content_type="text/html")]),
        ("failed", []),
    ]
    responses = [
        row | {"run_id": run_id}
        for run_id, (_, run_responses) in enumerate(scenarios)
        for row in run_responses
    ]
    runs = make_df(spark, RUNS, [make_run(run_id) for run_id in range(len(scenarios))])
    statuses = ingest_feeds(
        store, runs, make_df(spark, SOURCE_REPLIES, responses * 2), REHEARSAL
    )
    assert collect_tuples(statuses) == [
        (run_id, status) for run_id, (status, _) in enumerate(scenarios)
    ]
    assert collect_tuples(store.read(EVENTS), "event_id") == [
        (event_id,) for event_id in "abcdefgh"
    ]


def test_sample_ingest_writes_consistent_events_checkpoints_and_reports(
    spark, sample_folder, tmp_path
):
    tables = Tables(spark, sample_folder)
    store = tables.open_store(str(tmp_path), EVENTS, CHECKPOINTS)
    initial_commit = store.last_commit()
    ingest_feeds(store, tables.runs, tables.read(SOURCE_REPLIES), REHEARSAL)

    reconciled = spark.read.parquet(*list(store.history())[1].folders_of(CHECKPOINTS))
    count_before, count_after = (
        df.agg(F.sum("inserted_count")).first()[0]
        for df in (reconciled, store.read(CHECKPOINTS))
    )
    events = read_events_with_new_flag(store, initial_commit)
    assert 0 < events.where("is_new").count() == count_after - count_before
    assert events.count() == events.select("event_id").distinct().count()
    state_columns = ("fetched_count", "inserted_count", "status")
    latest_reports = (
        store.read(REPORTS)
        .groupBy(*CHUNK_KEY)
        .agg(*(max_by(name, "report_id").alias(name) for name in state_columns))
    )
    assert set(collect_tuples(latest_reports)) <= set(
        collect_tuples(store.read(CHECKPOINTS), *CHUNK_KEY, *state_columns)
    )


def test_worker_page_parser_matches_spark_parser(spark, folder):
    parsed = parse_pages(Tables(spark, folder).pages).withColumn(
        "oldest", array_min("event_times")
    )
    for row in collect_dicts(
        parsed.select("body", "readable", "has_more", "next_cursor", "oldest")
    ):
        try:
            page = parse_page(row["body"])
        except ValueError:
            assert not row["readable"]
        else:
            assert row["readable"]
            assert page.oldest_time() == row["oldest"]
            assert page.next_cursor == (row["next_cursor"] if row["has_more"] else None)
