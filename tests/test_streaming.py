import os
import threading
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paged_events.jobs.event_table import EVENTS_ADDED
from paged_events.queries.streams import stream_dedup_recent
from paged_events.schemas import (
    CHECKPOINTS,
    EVENTS,
    PAGES,
    REPORTS,
    REQUESTS,
    RUNS,
    WRITE_TASKS,
)
from paged_events.sources.page_files import stream_page_files
from paged_events.sources.tables import Tables
from paged_events.streaming import ingest, monitors
from paged_events.streaming.files import Replay, backfill, read_landing
from paged_events.streaming.runner import StreamJob
from tests.helpers import (
    START,
    T0,
    make_arrow_table,
    at,
    checkpoint,
    make_event,
    make_df,
    make_page,
    make_report,
    request,
    make_run,
    run_sql_definition,
    make_task,
    collect_tuples,
)


class LandingFolder:
    """A streaming source folder. Each call to `add` writes one file, which is read as one micro-batch."""

    def __init__(self, spark, parent, table):
        self._spark = spark
        self._table = table
        self._folder = parent / f"{table.name}.parquet"
        self._folder.mkdir()

    def add(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / f"_{file_index}.parquet"
        pq.write_table(make_arrow_table(self._table, list(rows)), staging_path)
        os.utime(staging_path, (at(file_index).timestamp(),) * 2)
        staging_path.rename(self._folder / f"{file_index}.parquet")
        return self

    def stream(self):
        return read_landing(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingFolder(spark, tmp_path, table)


@pytest.fixture
def read_runs(spark):
    return lambda: make_df(spark, RUNS, [make_run()])


@pytest.fixture
def crash_after_first_commit(monkeypatch):
    """Run a job and fail it after its first batch commits to the store, but before Spark records the commit."""

    def crash(start_job):
        commit_batch = StreamJob._commit_batch

        def commit_and_fail(job, batch, batch_id):
            commit_batch(job, batch, batch_id)
            raise InterruptedError("crashed on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patch.setattr(StreamJob, "_commit_batch", commit_and_fail)
            start_job().wait()

    return crash


def test_replayed_page_batch_is_stored_exactly_once(
    store, read_runs, landing, crash_after_first_commit
):
    pages = (
        landing(PAGES)
        .add(make_page(1, {"a": 5, "b": 4}))
        .add(make_page(0, {"c": 9, "a": 8}))
    )

    def start_job():
        return ingest.ingest_pages(store, pages.stream(), read_runs)

    crash_after_first_commit(start_job)
    start_job().wait()
    assert collect_tuples(store.read(EVENTS), "event_id", "timestamp_ms") == [
        ("a", T0 + 5),
        ("b", T0 + 4),
        ("c", T0 + 9),
    ]
    assert [commit.counts[EVENTS_ADDED] for commit in store.history()] == [2, 1]


def test_page_files_are_ingested_regardless_of_age(spark, store, read_runs, tmp_path):
    chunk_dir = tmp_path / "pages" / "feed_id=7" / "run_id=1" / "chunk_no=0"
    chunk_dir.mkdir(parents=True)
    for page_seq, days_old in [(1, 0), (0, 30)]:
        path = chunk_dir / f"{page_seq}.json"
        path.write_text(make_page(page_seq, {f"from {page_seq}": 1})["body"])
        os.utime(path, (at(-days_old * 86_400).timestamp(),) * 2)
        ingest.ingest_pages(
            store, stream_page_files(spark, f"{tmp_path}/pages", 10), read_runs
        ).wait()
    assert collect_tuples(store.read(EVENTS), "event_id") == [("from 0",), ("from 1",)]


def test_active_stream_picks_up_new_runs(spark, store, landing):
    runs = [make_run(1)]
    pages = landing(PAGES).add(make_page(0, {"first": 1}))
    job = ingest.ingest_pages(
        store, pages.stream(), lambda: make_df(spark, RUNS, runs), every="0 seconds"
    )
    job.query.processAllAvailable()
    runs.append(make_run(2))
    pages.add(make_page(0, {"second": 1}, run_id=2))
    job.query.processAllAvailable()
    job.stop()
    assert collect_tuples(store.read(EVENTS), "event_id") == [("first",), ("second",)]


@pytest.mark.parametrize("file_count", [1, 4])
def test_replay_batches_are_independent_of_file_layout(
    spark, store, landing, tmp_path, file_count
):
    files, batches = landing(REPORTS), []
    for remainder in range(file_count):
        files.add(*(make_report(i, i, 0) for i in range(remainder, 99, file_count)))

    def record_batch(_, batch):
        batches.append(
            [report_id for (report_id,) in collect_tuples(batch, "report_id")]
        )

    replay = Replay(Tables(spark, tmp_path), REPORTS, "reported_at")
    backfill(
        lambda stream, every: StreamJob(
            store, "notes", stream, record_batch, every=every
        ),
        replay,
    )
    assert batches == [list(range(start, start + 33)) for start in (0, 33, 66)]


def test_stop_waits_for_in_flight_batch(store, landing):
    events = landing(EVENTS).add(make_event("a")).add(make_event("b"))
    write_started = threading.Event()
    resume_write = threading.Event()

    def write_batch(transaction, batch):
        write_started.set()
        assert resume_write.wait(60)
        transaction.append(EVENTS, batch)

    job = StreamJob(store, "copy", events.stream(), write_batch, every="0 seconds")
    assert write_started.wait(60)
    threading.Timer(0.5, resume_write.set).start()
    job.stop()
    assert collect_tuples(store.read(EVENTS), "event_id") == [("a",)]

    StreamJob(store, "copy", events.stream(), write_batch).wait()
    assert collect_tuples(store.read(EVENTS), "event_id") == [("a",), ("b",)]


def test_late_task_inserts_events_without_rewinding_checkpoint(
    spark, store, landing, crash_after_first_commit
):
    with store.transaction() as transaction:
        transaction.append(CHECKPOINTS, make_df(spark, CHECKPOINTS, [checkpoint()]))
    tasks = (
        landing(WRITE_TASKS)
        .add(make_task(5, ["a"]), make_task(9, event_rows=[None]))
        .add(make_task(2, ["a", "b"]))
    )
    crash_after_first_commit(lambda: ingest.commit_tasks(store, tasks.stream()))
    ingest.commit_tasks(store, tasks.stream()).wait()
    assert collect_tuples(store.read(CHECKPOINTS), "next_cursor", "task_id") == [
        ("after-5", 5)
    ]
    assert collect_tuples(store.read(EVENTS), "event_id", "payload") == [
        ("a", '{"task":5}'),
        ("b", '{"task":2}'),
    ]


def test_dedup_state_survives_restart_and_later_expires(
    store, landing, crash_after_first_commit
):
    pages = landing(PAGES)
    for page_seq, (event_id, minutes) in enumerate(
        [("a", 0), ("a", 59), ("b", 200), ("c", 201), ("a", 202)]
    ):
        pages.add(make_page(page_seq, {event_id: 1}, fetched_at=at(minutes * 60)))
    crash_after_first_commit(lambda: ingest.drop_recent_repeats(store, pages.stream()))
    ingest.drop_recent_repeats(store, pages.stream()).wait()
    assert collect_tuples(store.read(ingest.PASSED_EVENTS), "page_seq", "event_id") == [
        (0, "a"),
        (2, "b"),
        (3, "c"),
        (4, "a"),
    ]


def test_late_arriving_new_id_is_emitted_once(store, landing):
    late_page = make_page(9, {"five hours late": 1}, fetched_at=at(0))
    pages = (
        landing(PAGES)
        .add(make_page(0, {"a": 1}, fetched_at=at(18_000)))
        .add(make_page(1, {}, fetched_at=at(18_001)))
    )
    ingest.drop_recent_repeats(
        store, pages.add(late_page).add(late_page).stream()
    ).wait()
    assert collect_tuples(store.read(ingest.PASSED_EVENTS), "event_id") == [
        ("a",),
        ("five hours late",),
    ]


def test_emitted_duplicates_are_at_least_an_hour_apart(spark, folder):
    arrivals = defaultdict(list)
    for item in run_sql_definition(folder, "page_items"):
        if item["raw_id"] and item["timestamp_ms"] is not None:
            arrivals[item["raw_id"]].append(item["fetched_at"].timestamp())
    emitted_counts = dict(collect_tuples(stream_dedup_recent(spark, folder)))
    assert emitted_counts.keys() == arrivals.keys()
    for event_id, times in arrivals.items():
        deduplicated_times = []
        for time in sorted(times):
            if not deduplicated_times or time - deduplicated_times[-1] >= 3600:
                deduplicated_times.append(time)
        assert 1 <= emitted_counts[event_id] <= len(deduplicated_times)


def test_chunk_is_complete_only_after_all_pages_arrive(
    store, read_runs, landing, crash_after_first_commit
):
    last_page = make_page(1, {})
    pages = (
        landing(PAGES)
        .add(last_page)
        .add(make_page(0, {"a": 5, "b": 1000}, "next"), last_page)
    )

    def start_job():
        return monitors.track_chunk_progress(store, pages.stream(), read_runs)

    crash_after_first_commit(start_job)
    assert collect_tuples(monitors.current_chunk_progress(store)) == [
        (1, 0, 1, 0, 0, None, None, True, False)
    ]
    start_job().wait()
    assert collect_tuples(monitors.current_chunk_progress(store)) == [
        (1, 0, 2, 2, 1, None, T0 + 5, True, True)
    ]


def test_request_health_counts_late_requests_and_ignores_duplicates(
    store, landing, crash_after_first_commit
):
    first_request = request(1, 0, latency_ms=10)
    requests = (
        landing(REQUESTS)
        .add(first_request, request(2, 86_400, 0))
        .add(first_request, request(3, 59.999, 429))
    )
    crash_after_first_commit(
        lambda: monitors.track_request_health(store, requests.stream())
    )
    monitors.track_request_health(store, requests.stream()).wait()
    expected = [(7, START, 2, 1, 1, 0, 10.0), (7, at(86_400), 1, 0, 0, 1, None)]
    assert collect_tuples(store.read(monitors.REQUEST_HEALTH)) == expected


def test_each_report_updates_moving_average_once(
    store, read_runs, landing, crash_after_first_commit
):
    first = make_report(1, 1, 10)
    second = make_report(2, 2, 30)
    third = make_report(3, 5000, 30)
    reports = (
        landing(REPORTS)
        .add(make_report(0, 0.5, 99), first)
        .add(third, first, second)
        .add(second, third)
    )

    def start_job():
        return monitors.track_worker_rates(store, reports.stream(), read_runs)

    crash_after_first_commit(start_job)
    start_job().wait()
    assert collect_tuples(monitors.current_worker_rates(store)) == [
        (1, 0, 3, at(5000), 30, pytest.approx(9.6))
    ]


def test_requests_stay_unmatched_until_their_page_arrives(store, landing):
    requests = landing(REQUESTS).add(
        request(1, 0), request(2, 0, run_id=2), request(3, 0, 429, page_seq=9)
    )
    pages = landing(PAGES).add(make_page(1, {}))

    def run_and_collect_unmatched():
        monitors.track_unlanded_pages(store, requests.stream(), pages.stream()).wait()
        return collect_tuples(
            monitors.get_requests_missing_pages(store), "request_id", "run_has_pages"
        )

    assert run_and_collect_unmatched() == [(1, True), (2, False)]
    pages.add(make_page(0, {}, fetched_at=at(45)))
    requests.add(
        request(4, 1, page_seq=1),
        request(5, 1.001, page_seq=1),
        request(2, 0, run_id=2),
    )
    assert run_and_collect_unmatched() == [(2, False), (5, True)]

    previous_folders = store.last_commit().folders_of(monitors.PAGE_MATCHES)
    requests.add(request(6, -86_400, page_seq=7))
    assert run_and_collect_unmatched() == [(2, False), (5, True), (6, True)]
    *retained_folders, new_folder = store.last_commit().folders_of(
        monitors.PAGE_MATCHES
    )
    assert (
        retained_folders == previous_folders
        and store.spark.read.parquet(new_folder).count() == 1
    )
