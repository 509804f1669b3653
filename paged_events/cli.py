"""Ingest cursor-paginated JSON event feeds into a single event table with Spark, and report on the ingestion."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from paged_events.functions.replies import (
    FALLBACK_ENDPOINT,
    MAIN_ENDPOINT,
    REQUEST_TIMEOUT_MS,
)
from paged_events.jobs import event_table, exports, ingest, write_queue
from paged_events.jobs.live_ingest import ingest_feeds
from paged_events.jobs.runs import start_runs
from paged_events.plans.settings import EXPLORE, INGEST, resolve_settings
from paged_events.queries import catalog
from paged_events.schemas import (
    CHECKPOINTS,
    EVENTS,
    FAILED,
    PAGES,
    PROBES,
    REPORTS,
    REQUESTS,
    RUNS,
    WRITE_TASKS,
    Table,
)
from paged_events.sources.fetching import FetchPolicy
from paged_events.sources.http_getter import HttpGetter
from paged_events.sources.live_feed import StopSignal
from paged_events.sources.page_files import read_page_files, stream_page_files
from paged_events.sources.tables import Tables
from paged_events.storage.store import Store
from paged_events.streaming import ingest as ingest_streams
from paged_events.streaming import monitors
from paged_events.streaming.files import read_landing
from paged_events.streaming.runner import StreamJob

_DIR_OPTION_HELP = {
    "tables": "folder with the input tables, each as NAME.parquet",
    "store": "folder of the store to write to, created if absent; by default that of the tables",
    "output": "folder for the published files",
}
_RUN_INT_COLUMNS = [
    name
    for name, sql_type in RUNS.types.items()
    if sql_type.startswith(("int", "bigint"))
]
_POLICY_HELP = {
    "max_attempts": "requests for a page before its chunk fails",
    "first_backoff_ms": "the wait after a page's first failure, which then doubles",
    "max_backoff_ms": "the limit of that wait",
    "pages_per_wave": "the most pages of a chunk between two commits",
    "wave_ms": "the longest that a chunk is fetched between two commits",
}
_PAGE_FILES_HELP = "take the pages from JSON files in this folder, laid out as feed_id=7/run_id=1/chunk_no=0/SEQ.json"
_STREAMS = (
    "pages",
    "tasks",
    "recent-repeats",
    "chunk-progress",
    "worker-rates",
    "request-health",
    "unlanded-pages",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("paged_events").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paged_events", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(command=handler)
        for dir_option in dir_options:
            subparser.add_argument(
                f"--{dir_option}",
                required=dir_option != "store",
                help=_DIR_OPTION_HELP[dir_option],
            )
        return subparser

    add_run = add_command("add-run", _add_run, "tables")
    for name in _RUN_INT_COLUMNS:
        add_run.add_argument(
            f"--{name.replace('_', '-')}", type=int, required=name.endswith("_id")
        )
    add_run.add_argument("--run-mode", choices=(INGEST, EXPLORE))
    add_run.add_argument(
        "--auto-submit",
        action="store_true",
        help="export the feed's ids when the run is complete",
    )
    fetch = add_command("fetch", _fetch, "tables", "store")
    fetch.add_argument(
        "--url", required=True, help="the feed's URL, in which {feed_id} is filled in"
    )
    fetch.add_argument(
        "--fallback-url", help="the URL to use once the first denies access"
    )
    fetch.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the API key",
    )
    fetch.add_argument(
        "--timeout-ms",
        type=int,
        default=REQUEST_TIMEOUT_MS,
        help="how long to wait for a reply",
    )
    for name, help_text in _POLICY_HELP.items():
        fetch.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(FetchPolicy, name),
            help=help_text,
        )
    add_command("run", _run, "tables", "store", "output")
    add_command("load", _load, "tables", "store").add_argument(
        "--page-files", help=_PAGE_FILES_HELP
    )
    add_command("reset", _reset, "tables", "store").add_argument(
        "--run-id", type=int, required=True
    )
    add_command("drain", _drain, "tables", "store")
    stream = add_command("stream", _stream, "tables", "store")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help="keep watching at this interval, such as '30 seconds'"
    )
    stream.add_argument("--page-files", help=_PAGE_FILES_HELP)
    add_command("compact", _compact, "tables", "store")
    add_command("export-day", _export_day, "tables", "store", "output").add_argument(
        "day", type=date.fromisoformat
    )
    add_command("export-ids", _export_ids, "tables", "output")
    add_command("list", _list_queries)
    query = add_command("query", _run_query, "tables")
    query.add_argument("name", choices=sorted(catalog()), metavar="NAME")
    query.add_argument(
        "--output", help="publish the result here instead of showing its first rows"
    )
    query.add_argument("--format", choices=("parquet", "json"), default="parquet")
    return parser


def _add_run(options: argparse.Namespace) -> int:
    """Append a run to the runs table, which must be a directory. Omitted settings use their defaults."""
    tables = Tables(_get_spark_session(), options.tables)
    run_values = vars(options) | {"started_at": datetime.now(UTC)}
    run_df = tables.spark.createDataFrame(
        [{name: run_values[name] for name in RUNS.columns}], RUNS.ddl
    )
    run_id_exists = (
        tables.exists(RUNS) and not tables.runs.join(run_df, "run_id").isEmpty()
    )
    error = "run_id_taken" if run_id_exists else resolve_settings(run_df).first().error
    if error:
        print(f"run not added: {error}")
        return 1
    run_df.coalesce(1).write.mode("append").parquet(tables.path(RUNS))
    return 0


def _fetch(options: argparse.Namespace) -> int:
    """Ingest all runs from an HTTP source. SIGTERM keeps the pages fetched so far. Exits with 1 if a run failed."""
    tables, store = _open_tables_and_store(options)
    urls = {MAIN_ENDPOINT: options.url} | (
        {FALLBACK_ENDPOINT: options.fallback_url} if options.fallback_url else {}
    )
    getter = HttpGetter(urls, options.key_variable, timeout_ms=options.timeout_ms)
    stop_signal = StopSignal(store)
    policy = FetchPolicy(
        tuple(urls), **{name: getattr(options, name) for name in _POLICY_HELP}
    )
    with _trap_stop_signals() as shutdown_event, ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest_feeds, store, tables.runs, getter, policy, stop_signal
        )
        while not future.done() and not shutdown_event.is_set():
            shutdown_event.wait(0.5)
        if not future.done():
            stop_signal.set()
    return int(FAILED in _print_counts(future.result(), "status"))


def _run(options: argparse.Namespace) -> int:
    """Resume or explore all runs, and export ids where requested. Exits with 1 if any run is rejected."""
    tables, store = _open_tables_and_store(options)
    probes = tables.probes if tables.exists(PROBES) else store.read(PROBES)
    outcomes = start_runs(store, tables.runs, store.read(PAGES), probes, options.output)
    return int(
        "rejected"
        in _print_counts(
            exports.publish(outcomes, f"{options.output}/outcomes"), "outcome"
        )
    )


def _load(options: argparse.Namespace) -> None:
    """Ingest all landed pages regardless of checkpoints, and quarantine rejected records."""
    tables, store = _open_tables_and_store(options)
    pages = (
        read_page_files(tables.spark, options.page_files)
        if options.page_files
        else store.read(PAGES)
    )
    print(f"events added: {ingest.load_pages(store, pages, tables.runs).count()}")
    print(f"rejects quarantined: {ingest.quarantine(store, pages).count()}")


def _reset(options: argparse.Namespace) -> None:
    """Reset a run's checkpoints so it restarts on its current plan. Stored events are retained."""
    tables, store = _open_tables_and_store(options)
    ingest.reset_checkpoints(store, tables.runs.where(f"run_id = {options.run_id}"))


def _drain(options: argparse.Namespace) -> None:
    """Apply the queued write tasks."""
    tables, store = _open_tables_and_store(options)
    _print_counts(write_queue.drain_queue(store, tables.write_tasks), "committed")
    print(f"events added: {store.last_commit().counts[event_table.EVENTS_ADDED]}")


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over input tables stored as directories. SIGTERM lets the current batch finish."""
    with _trap_stop_signals() as shutdown_event:
        job = _start_stream(options)
        while job.query.isActive and not shutdown_event.is_set():
            shutdown_event.wait(0.5)
        job.stop()


def _start_stream(options: argparse.Namespace) -> StreamJob:
    (tables, store), interval = _open_tables_and_store(options), options.every

    def read_stream(table: Table) -> DataFrame:
        if table is PAGES and options.page_files:
            return stream_page_files(
                tables.spark, options.page_files, options.files_per_batch
            )
        return read_landing(
            tables.spark, tables.path(table), table, options.files_per_batch
        )

    match options.job:
        case "pages":
            return ingest_streams.ingest_pages(
                store, read_stream(PAGES), lambda: tables.runs, every=interval
            )
        case "tasks":
            return ingest_streams.commit_tasks(
                store, read_stream(WRITE_TASKS), every=interval
            )
        case "recent-repeats":
            return ingest_streams.drop_recent_repeats(
                store, read_stream(PAGES), every=interval
            )
        case "chunk-progress":
            return monitors.track_chunk_progress(
                store, read_stream(PAGES), lambda: tables.runs, every=interval
            )
        case "worker-rates":
            return monitors.track_worker_rates(
                store, read_stream(REPORTS), lambda: tables.runs, every=interval
            )
        case "request-health":
            return monitors.track_request_health(
                store, read_stream(REQUESTS), every=interval
            )
        case _:
            return monitors.track_unlanded_pages(
                store, read_stream(REQUESTS), read_stream(PAGES), every=interval
            )


def _compact(options: argparse.Namespace) -> None:
    """Compact the event table into a small number of files per event day."""
    _, store = _open_tables_and_store(options)
    print(f"events rewritten: {event_table.compact_events(store).count()}")


def _export_day(options: argparse.Namespace) -> None:
    """Export the events for one UTC day, given as YYYY-MM-DD."""
    events = event_table.read_event_day(
        _open_tables_and_store(options)[1], (options.day - date(1970, 1, 1)).days
    )
    print(f"events exported: {exports.publish(events, options.output).count()}")


def _export_ids(options: argparse.Namespace) -> None:
    """Export all stored event ids as sorted text files."""
    print(
        f"ids exported: {exports.export_ids(Tables(_get_spark_session(), options.tables).events, options.output)}"
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run one query."""
    result = catalog()[options.name](_get_spark_session(), options.tables)
    if options.output:
        exports.publish(result, options.output, options.format)
    else:
        result.show()


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGTERM and SIGINT set instead of terminating. Restore the previous handlers on exit."""
    event = threading.Event()
    old_handlers = {
        signum: signal.signal(signum, lambda *_: event.set())
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield event
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("paged_events")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _open_tables_and_store(options: argparse.Namespace) -> tuple[Tables, Store]:
    """Return the input tables and the store. Tables that jobs append to are seeded from the inputs."""
    tables = Tables(_get_spark_session(), options.tables)
    return tables, tables.open_store(
        options.store or options.tables, EVENTS, CHECKPOINTS, PAGES, REQUESTS, REPORTS
    )


def _print_counts(df: DataFrame, group_col: str) -> dict:
    """Print and return row counts grouped by a low-cardinality column."""
    counts = dict(df.groupBy(group_col).count().collect())
    for value, count in sorted(counts.items()):
        print(f"{group_col} {value}: {count}")
    return counts
