import json
from pathlib import Path

import pytest

from paged_events.jobs import event_table, ingest, write_queue
from paged_events.jobs.runs import start_runs
from paged_events.schemas import (
    CHECKPOINT_STATE,
    CHECKPOINTS,
    EVENTS,
    PAGES,
    PROBES,
    REPORTS,
    RUNS,
    WRITE_TASKS,
)
from paged_events.storage import id_index
from paged_events.storage.editions import current_version_path
from paged_events.storage.store import Transaction
from tests.helpers import (
    START,
    T0,
    checkpoint,
    cursor,
    collect_dicts,
    make_event,
    make_df,
    make_page,
    make_run,
    make_task,
    collect_tuples,
)

THREE_PAGES = [
    make_page(
        0, {"a": 900, "stored": 800}, "after-0", request_cursor=cursor(T0 + 1000)
    ),
    make_page(1, {"b": 700, "a": 600}, "after-1", request_cursor="after-0"),
    make_page(2, {"c": 5, "too old": -1}, "after-2", request_cursor="after-1"),
]


def seed_store(store, **rows_by_table):
    with store.transaction() as transaction:
        for table in (EVENTS, CHECKPOINTS):
            if table.name in rows_by_table:
                transaction.append(
                    table, make_df(store.spark, table, rows_by_table[table.name])
                )


def read_stored_ids(store):
    return [event_id for (event_id,) in collect_tuples(store.read(EVENTS), "event_id")]


def test_load_pages_preserves_existing_rows_and_is_idempotent(spark, store):
    original = make_event("stored", 3, feed_id=9)
    seed_store(store, ingested_events=[original])
    for expected_count in (3, 0):
        ingest.load_pages(
            store,
            make_df(spark, PAGES, THREE_PAGES * 2),
            make_df(spark, RUNS, [make_run()]),
        )
        assert store.last_commit().counts[event_table.EVENTS_ADDED] == expected_count
        rows_by_id = {row["event_id"]: row for row in collect_dicts(store.read(EVENTS))}
        assert read_stored_ids(store) == ["a", "b", "c", "stored"]
        assert (
            rows_by_id["stored"] == original
            and rows_by_id["a"]["timestamp_ms"] == T0 + 900
        )
        assert (
            None not in rows_by_id["a"].values()
            and rows_by_id["a"]["ingested_at"] != START
        )
        assert collect_tuples(store.read(CHECKPOINTS), *CHECKPOINT_STATE) == [
            ("after-2", T0 - 1, 6, 3, "completed")
        ]


def test_load_pages_does_not_complete_unread_ranges_or_regress_checkpoints(
    spark, store
):
    completed_checkpoint = checkpoint(
        run_id=2,
        status="completed",
        fetched_count=500,
        inserted_count=400,
        next_cursor="end",
    )
    advanced_checkpoint = checkpoint(run_id=3, fetched_count=9, next_cursor="far")
    seed_store(
        store,
        worker_checkpoints=[
            checkpoint(start_ms=T0 - 5000),
            completed_checkpoint,
            advanced_checkpoint,
        ],
    )
    pages = [
        make_page(0, {"a": 5, "clipped away": -4000}),
        make_page(0, {"b": 5}, "more", run_id=2),
        make_page(0, {"c": 5}, "near", run_id=3),
        make_page(1, {"behind a missing page": 5}, run_id=4),
        make_page(0, {"of another plan": 5}, run_id=5, request_cursor=cursor(T0 + 500)),
        make_page(0, {}, run_id=6, body="<html>"),
    ]
    ingest.load_pages(
        store,
        make_df(spark, PAGES, pages),
        make_df(spark, RUNS, [make_run(run_id) for run_id in range(1, 7)]),
    )
    assert collect_tuples(
        store.read(CHECKPOINTS),
        "run_id",
        "next_cursor",
        "fetched_count",
        "inserted_count",
        "status",
    ) == [
        (1, None, 0, 0, "running"),
        (2, "end", 500, 401, "completed"),
        (3, "far", 9, 1, "running"),
        (4, None, 1, 1, "running"),
        (5, None, 1, 1, "running"),
        (6, None, 0, 0, "running"),
    ]


def test_resume_appends_reports_without_double_counting_pages(spark, store):
    runs = make_df(spark, RUNS, [make_run()])
    pages = make_df(spark, PAGES, THREE_PAGES)
    for page_filter in ("page_seq = 0", "page_seq = 0", "true"):
        ingest.resume_runs(store, pages.where(page_filter), runs)
    reports = collect_tuples(
        store.read(REPORTS),
        "reported_at",
        "report_id",
        "fetched_count",
        "inserted_count",
        "status",
    )
    expected = [
        (2, 2, "running"),
        (4, 3, "running"),
        (6, 4, "running"),
        (6, 4, "completed"),
    ]
    assert [row[2:] for row in reports] == expected
    assert len({row[1] for row in reports}) == 4


def test_loads_use_and_extend_id_index_across_compaction(spark, store, as_if_huge):
    seed_store(store, ingested_events=[make_event(str(i)) for i in range(300)])
    loads = [
        (290, 310, [300]),
        (305, 320, [300, 10]),
        (0, 330, [300, 20]),
        (325, 340, [300, 20, 10]),
    ]
    for start_id, end_id, expected_segment_sizes in loads:
        write_queue.load_task_rows(
            store,
            make_df(
                spark, WRITE_TASKS, [make_task(1, map(str, range(start_id, end_id)))]
            ),
        )
        assert read_stored_ids(store) == sorted(map(str, range(end_id)))
        assert [
            segment.id_count for segment in id_index.list_segments(store.last_commit())
        ] == expected_segment_sizes
        if end_id == 330:
            event_table.compact_events(store)


def test_interrupted_resume_does_not_lose_or_duplicate_events(
    spark, store, monkeypatch
):
    runs = make_df(spark, RUNS, [make_run()])
    pages = make_df(spark, PAGES, THREE_PAGES)
    ingest.resume_runs(store, pages.where("page_seq = 0"), runs)
    first_page_state = [("after-0", T0 + 800, 2, 2, "running")]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "replace", raise_interrupted)
        ingest.resume_runs(store, pages, runs)
    assert (
        read_stored_ids(store),
        collect_tuples(store.read(CHECKPOINTS), *CHECKPOINT_STATE),
    ) == (["a", "stored"], first_page_state)

    for _ in range(2):
        ingest.resume_runs(store, pages, runs)
        assert read_stored_ids(store) == ["a", "b", "c", "stored"]
        assert collect_tuples(store.read(CHECKPOINTS), *CHECKPOINT_STATE) == [
            ("after-2", T0 - 1, 6, 4, "completed")
        ]


def test_reset_checkpoints_updates_bounds_only_for_given_runs(spark, store):
    seed_store(
        store,
        worker_checkpoints=[
            checkpoint(run_id=run_id, status="completed") for run_id in (1, 2)
        ],
    )
    ingest.reset_checkpoints(
        store, make_df(spark, RUNS, [make_run(1, min_timestamp_ms=T0 - 500)])
    )
    expected = [(1, T0 - 500, "running"), (2, T0, "completed")]
    assert (
        collect_tuples(store.read(CHECKPOINTS), "run_id", "start_ms", "status")
        == expected
    )


def test_quarantine_is_idempotent(spark, store):
    pages = make_df(
        spark,
        PAGES,
        [make_page(0, {"": 1, "fine": 2}), make_page(1, {}, body=None)] * 2,
    )
    assert [ingest.quarantine(store, pages).count() for _ in range(2)] == [2, 0]
    assert collect_tuples(store.read(ingest.QUARANTINE), "reason") == [
        ("empty_id",),
        ("unparseable_page",),
    ]


def test_drain_queue_commits_or_rejects_each_task_atomically(spark, store):
    seed_store(store, worker_checkpoints=[checkpoint()])
    invalid_task = make_task(3, ["c"])
    invalid_task["event_rows"].append(None)
    tasks = make_df(
        spark,
        WRITE_TASKS,
        [make_task(1, ["a"]), make_task(2, ["a", "b"]), invalid_task],
    )
    for inserted_count in (1, 0):
        outcomes = collect_tuples(write_queue.drain_queue(store, tasks))
        assert outcomes == [
            (1, True, 1, inserted_count, True),
            (2, True, 2, inserted_count, True),
            (3, False, 2, 0, False),
        ]
        assert collect_tuples(store.read(EVENTS), "event_id", "payload") == [
            ("a", '{"task":1}'),
            ("b", '{"task":2}'),
        ]
        assert collect_tuples(store.read(CHECKPOINTS), "next_cursor", "start_ms") == [
            ("after-2", T0)
        ]
        assert collect_tuples(
            store.read(write_queue.FAILED_TASKS), "task_id", "event_rows"
        ) == [(3, invalid_task["event_rows"])]
    assert collect_tuples(store.read(CHECKPOINTS), "updated_at") != [(START,)]


def test_bulk_load_rejects_only_invalid_rows(spark, store):
    partially_valid_task = make_task(1, ["a", "a"])
    partially_valid_task["event_rows"][0]["payload"] = "{"
    assert write_queue.load_task_rows(store, make_df(spark, WRITE_TASKS, [])).isEmpty()
    assert [
        write_queue.load_task_rows(
            store, make_df(spark, WRITE_TASKS, [partially_valid_task])
        ).count()
        for _ in range(2)
    ] == [1, 0]
    assert collect_tuples(store.read(EVENTS), "event_id", "payload") == [
        ("a", '{"task":1}')
    ]
    assert collect_tuples(
        store.read(write_queue.REJECTED_ROWS), "task_id", "pos", "payload"
    ) == [(1, 0, "{")]


def test_start_runs_exports_only_after_complete_ingest(spark, store, tmp_path):
    ingest_runs = [
        make_run(1, auto_submit=True),
        make_run(2, feed_id=8, auto_submit=True),
    ]
    runs = [*ingest_runs, make_run(3, run_mode="explore"), make_run(4, run_mode="?")]
    pages = [*THREE_PAGES, make_page(0, {"unfinished": 5}, "more", run_id=2, feed_id=8)]
    probes = [
        {
            "probe_id": run_id,
            "run_id": run_id,
            "probed_at": START,
            "endpoint": "GET /events",
            "http_status": 404,
        }
        for run_id in (3, 4)
    ]
    inputs = (
        make_df(spark, RUNS, runs),
        make_df(spark, PAGES, pages),
        make_df(spark, PROBES, probes),
    )
    assert collect_tuples(start_runs(store, *inputs, str(tmp_path))) == [
        (1, "complete", None, 4, 4),
        (2, "incomplete", None, 1, None),
        (3, "explored", 1, None, None),
        (4, "rejected", None, None, None),
    ]
    [feed_dir] = Path(current_version_path(spark, f"{tmp_path}/event_ids")).glob(
        "feed_id=*"
    )
    assert feed_dir.name == "feed_id=7"
    assert (
        "".join(path.read_text() for path in sorted(feed_dir.glob("part-*")))
        == "a\nb\nc\nstored\n"
    )
    assert collect_tuples(
        spark.read.parquet(current_version_path(spark, f"{tmp_path}/probe_report")),
        "run_id",
    ) == [(3,)]


def test_compaction_writes_one_file_per_small_day_partition(spark, store):
    day = T0 // 86_400_000
    for batch in range(3):
        seed_store(
            store,
            ingested_events=[
                make_event(f"{batch}/{offset}", offset)
                for offset in (-T0 - 1, -1, 0, 5)
            ],
        )
    rows_before = collect_tuples(store.read(EVENTS))
    for _ in range(2):
        event_table.compact_events(store)
        assert collect_tuples(store.read(EVENTS)) == rows_before
        assert sorted(
            Path(file).parent.name for file in store.read(EVENTS).inputFiles()
        ) == [f"event_day={event_day}" for event_day in (-1, day - 1, day)]
    assert len(event_table.read_event_day(store, day).inputFiles()) == 1

    seed_store(store, ingested_events=[make_event("later")])
    assert [
        event_table.read_event_day(store, event_day).count()
        for event_day in (-1, day, day + 1)
    ] == [3, 7, 0]


def test_compaction_is_not_committed_if_rows_change(spark, store, monkeypatch):
    seed_store(store, ingested_events=[make_event("a"), make_event("b")])
    original_replace = Transaction.replace

    def faulty_replace(transaction, table, df, **options):
        return original_replace(
            transaction,
            table,
            df.replace(make_event("a")["payload"], json.dumps({})),
            **options,
        )

    monkeypatch.setattr(Transaction, "replace", faulty_replace)
    with pytest.raises(event_table.CompactionError):
        event_table.compact_events(store)
    assert collect_tuples(store.read(EVENTS), "payload") == [
        (make_event(event_id)["payload"],) for event_id in "ab"
    ]
