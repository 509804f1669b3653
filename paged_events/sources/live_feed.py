"""Fetch the next pages of all open chunks in one parallel round, called a *wave*.

A run's chunks are grouped into a *team*, which one task processes with a thread per chunk and a shared rate limiter.
A run with more chunks than a task has workers is split into several teams, each with a share of the quota.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paged_events.operators.keyed import join_summary
from paged_events.schemas import PAGE_KEY, REQUESTS, SOURCE_REPLIES
from paged_events.session import get_shuffle_partitions
from paged_events.sources import fetching, http_getter, rate_limit, recording
from paged_events.sources.fetching import (
    ChunkReader,
    Clock,
    FetchPolicy,
    PageGetter,
    read_concurrently,
)
from paged_events.sources.rate_limit import RateLimit
from paged_events.sources.recording import Recording, VirtualClock
from paged_events.storage.store import Store

Source = PageGetter | DataFrame
"""A page getter, or a DataFrame of recorded `SOURCE_REPLIES`. All responses for a run must fit in memory."""

WORKER_STATE_SCHEMA = (
    "struct<endpoint:string,cursor:string,attempts:int,failures:int,was_denied:boolean,was_refused:boolean,"
    "failed:boolean,not_before_ms:double,delay_ms:double>"
)

# A page can be a megabyte in size, so tasks emit responses in small batches.
_ATTEMPTS_PER_BATCH = 32

# Pickle these small modules by value so that executors don't need the library installed.
for _module in (fetching, http_getter, rate_limit, recording):
    cloudpickle.register_pickle_by_value(_module)


class StopSignal:
    """Signals a running fetch to stop sending new requests.

    Workers poll a marker file in the store. If PyArrow can't read that file system, they finish the current wave.
    """

    def __init__(self, store: Store):
        self._file = store.root / "stops" / uuid.uuid4().hex
        self._event = threading.Event()

    def set(self) -> None:
        if not self._event.is_set():
            self._event.set()
            self._file.write_text("")

    def wait(self, timeout_seconds: float) -> bool:
        """Wait up to ``timeout_seconds`` for the signal and return whether it is set."""
        return self._event.wait(timeout_seconds)

    def for_workers(self) -> Callable[[], Callable[[], bool]]:
        """Return a picklable factory that a task calls to create its stop check."""
        uri = self._file.uri.removeprefix("file:")

        def make_stop_check() -> Callable[[], bool]:
            try:
                file_system, path = FileSystem.from_uri(uri)
            except (pa.ArrowException, OSError):
                return lambda: False
            return lambda: file_system.get_file_info(path).type != FileType.NotFound

        return make_stop_check


def fetch_wave(
    chunks: DataFrame, source: Source, policy: FetchPolicy, stop: StopSignal
) -> DataFrame:
    """Return a row per attempt in one wave, with its chunk's bounds and counts, plus a worker ``state`` row per chunk.

    Evaluating the result sends the requests, so evaluate it only once.
    """
    log_ddl = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in REQUESTS.types.items()
        if name != "request_id"
    )
    chunk_ddl = (
        "start_ms bigint, end_ms bigint, fetched_count bigint, inserted_count bigint"
    )
    fetch_ddl = f"fetched_at timestamp, body string, state {WORKER_STATE_SCHEMA}"
    schema = StructType.fromDDL(f"{log_ddl}, {chunk_ddl}, {fetch_ddl}").toNullable()
    arrow_schema = to_arrow_schema(schema)
    make_stop_check = stop.for_workers()
    getter = None if isinstance(source, DataFrame) else source

    def make_readers(
        team: dict, should_stop: Callable[[], bool]
    ) -> Iterator[ChunkReader]:
        limiter = RateLimit(
            team["teams"], max(chunk["state"]["delay_ms"] for chunk in team["chunks"])
        )
        clock = Clock() if getter else VirtualClock()
        recorded_responses = Recording(team.get("replies") or ())
        for chunk in team["chunks"]:
            yield ChunkReader(
                chunk,
                getter or recorded_responses.new_getter(),
                policy,
                limiter,
                clock,
                should_stop,
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        should_stop = make_stop_check()
        teams = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        rows = read_concurrently(
            (r for team in teams for r in make_readers(team, should_stop)),
            policy.workers_per_task,
        )
        while batch_rows := list(islice(rows, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    teams = _teams(chunks, policy.workers_per_task)
    if getter is None:
        responses = source.groupBy("run_id").agg(
            collect_list(struct(*SOURCE_REPLIES.columns)).alias("replies")
        )
        teams = teams.join(responses, "run_id", "left")
    attempts = teams.repartition(
        get_shuffle_partitions(chunks.sparkSession), "run_id", "team"
    ).mapInArrow(fetch_partition, schema)
    return attempts.withColumn("request_id", xxhash64(*PAGE_KEY, "attempt", "sent_at"))


def _teams(chunks: DataFrame, target_size: int) -> DataFrame:
    """Hash chunks into teams and return one row per team, with its ``chunks`` and the run's team count (``teams``)."""
    team_counts = chunks.groupBy("run_id").agg(
        ceil(count("*") / target_size).alias("teams")
    )
    team_id = pmod(F.hash("chunk_no"), "teams").alias("team")
    grouped_chunks = join_summary(chunks, team_counts, ["run_id"]).groupBy(
        "run_id", "teams", team_id
    )
    return grouped_chunks.agg(collect_list(struct(*chunks.columns)).alias("chunks"))
