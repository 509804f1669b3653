"""Table schemas for the ingestion service, plus the keys and sort orders shared by all jobs.

A *feed* is one source of events. A *run* is one extraction of a feed over a time range. The range
is split into half-open *chunks*, and one worker reads each chunk *page* by page, newest events first.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

CHUNK_KEY = ("run_id", "chunk_no")
PAGE_KEY = (*CHUNK_KEY, "page_seq")
ITEM_KEY = (*PAGE_KEY, "pos")

ARRIVAL_ORDER = ("fetched_at", *ITEM_KEY)
REPORT_ORDER = ("reported_at", "report_id")
REQUEST_ORDER = ("sent_at", "request_id")

# Chunk statuses.
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, primary key and SQL column types."""

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


RUNS = Table(
    "ingest_runs",
    ("run_id",),
    {
        "run_id": "bigint not null",
        "feed_id": "bigint not null",
        "run_mode": "string",
        "partition_count": "int",
        "batch_size": "int",
        "min_timestamp_ms": "bigint",
        "max_timestamp_ms": "bigint",
        "target_events": "bigint",
        "auto_submit": "boolean",
        "started_at": "timestamp not null",
    },
)

PAGES = Table(
    "raw_pages",
    PAGE_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_seq": "bigint not null",
        "feed_id": "bigint not null",
        "fetched_at": "timestamp not null",
        "request_cursor": "string",
        "body": "string",
    },
)

# A load treats an unparseable page as the end of its chunk, so live ingestion quarantines such responses here.
UNREADABLE_REPLIES = replace(
    PAGES, name="unreadable_replies", key=(*PAGE_KEY, "fetched_at")
)

# The next page sequence number for each chunk fetched live. Earlier pages have already been processed.
FETCH_POSITIONS = Table(
    "fetch_positions",
    CHUNK_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "next_seq": "bigint not null",
    },
)

EVENTS = Table(
    "ingested_events",
    ("event_id",),
    {
        "event_id": "string not null",
        "feed_id": "bigint not null",
        "timestamp_ms": "bigint not null",
        "payload": "string not null",
        "ingested_at": "timestamp not null",
    },
)

CHECKPOINTS = Table(
    "worker_checkpoints",
    CHUNK_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "start_ms": "bigint not null",
        "end_ms": "bigint not null",
        "next_cursor": "string",
        "last_ts": "bigint",
        "fetched_count": "bigint not null",
        "inserted_count": "bigint not null",
        "status": "string not null",
        "updated_at": "timestamp not null",
        # The last queued write applied to the row. May be missing from tables never populated from a queue.
        "task_id": "bigint",
    },
)

# The checkpoint columns that are updated as a chunk is read.
CHECKPOINT_STATE = (
    "next_cursor",
    "last_ts",
    "fetched_count",
    "inserted_count",
    "status",
)

WRITE_TASKS = Table(
    "write_tasks",
    ("task_id",),
    {
        "task_id": "bigint not null",
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "feed_id": "bigint not null",
        "enqueued_at": "timestamp not null",
        "event_rows": "array<struct<event_id:string,timestamp_ms:bigint,payload:string>> not null",
        "next_cursor": "string",
        "last_ts": "bigint",
        "fetched_count": "bigint not null",
        "inserted_count": "bigint not null",
        "status": "string not null",
    },
)

REPORTS = Table(
    "progress_reports",
    ("report_id",),
    {
        "report_id": "bigint not null",
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "reported_at": "timestamp not null",
        "fetched_count": "bigint not null",
        "inserted_count": "bigint not null",
        "status": "string not null",
        "fetch_ms": "int",
        "db_tx_ms": "int",
    },
)

REQUESTS = Table(
    "http_requests",
    ("request_id",),
    {
        "request_id": "bigint not null",
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_seq": "bigint not null",
        "feed_id": "bigint not null",
        "attempt": "int not null",
        "sent_at": "timestamp not null",
        "endpoint": "string not null",
        "page_limit": "int not null",
        "request_cursor": "string",
        "http_status": "int not null",
        "latency_ms": "int",
        "response_bytes": "bigint",
        "rate_limit": "string",
        "rate_remaining": "string",
        "rate_reset": "string",
        "retry_after": "string",
    },
)

# Recorded source responses for each run, by endpoint, cursor and attempt number (counted per chunk).
SOURCE_REPLIES = Table(
    "source_replies",
    ("run_id", "endpoint", "request_cursor", "attempt"),
    {
        "run_id": "bigint not null",
        "endpoint": "string not null",
        "request_cursor": "string not null",
        "attempt": "int not null",
        "http_status": "int not null",
        "latency_ms": "int",
        "content_type": "string",
        "body": "string",
        "rate_limit": "string",
        "rate_remaining": "string",
        "rate_reset": "string",
        "retry_after": "string",
    },
)

LOGS = Table(
    "service_logs",
    ("log_id",),
    {"log_id": "bigint not null", "run_id": "bigint not null", "log_line": "string"},
)

PROBES = Table(
    "probe_responses",
    ("probe_id",),
    {
        "probe_id": "bigint not null",
        "run_id": "bigint not null",
        "probed_at": "timestamp not null",
        "endpoint": "string not null",
        "http_status": "int not null",
        "content_type": "string",
        "body": "string",
    },
)
