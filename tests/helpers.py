"""Test row builders and result comparison helpers."""

import base64
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paged_events.queries import load_sql_definition
from paged_events.schemas import Table
from paged_events.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING

START = datetime(2026, 1, 20, tzinfo=UTC)
T0 = 1768176000000

# Force small tables through the large-data code paths: groups are split and nothing is
# broadcast unless its size is bounded. The non-UTC time zone exposes any time zone dependence.
LARGE_DATA_SETTINGS = {
    GROUP_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def cursor(
    ts, event_id="00000000-0000-0000-0000-000000000000", exp=4102444800000
) -> str:
    payload = json.dumps(
        {"id": event_id, "ts": ts, "v": 2, "exp": exp},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    return base64.urlsafe_b64encode(payload.encode()).decode().rstrip("=")


def decode_cursor_fields(text: str) -> dict:
    return json.loads(base64.urlsafe_b64decode(text + "=="))


def make_run(run_id=1, **overrides) -> dict:
    """Build a run for feed 7 with one chunk covering 1000 ms from `T0`."""
    defaults = {
        "feed_id": 7,
        "partition_count": 1,
        "min_timestamp_ms": T0,
        "max_timestamp_ms": T0 + 999,
    }
    return {"run_id": run_id, "started_at": START, **defaults, **overrides}


def make_page(
    page_seq: int, events: dict[str, int], next_cursor: str | None = None, **overrides
) -> dict:
    """Build a flat-envelope page for run 1. ``events`` maps event ids to millisecond offsets from `T0`."""
    items = [
        {"id": event_id, "timestamp": T0 + offset}
        for event_id, offset in events.items()
    ]
    body = json.dumps(
        {"data": items, "hasMore": next_cursor is not None, "nextCursor": next_cursor}
    )
    keys = {"run_id": 1, "chunk_no": 0, "page_seq": page_seq, "feed_id": 7}
    return {**keys, "fetched_at": at(page_seq), "body": body, **overrides}


def make_event(event_id: str, offset: int = 0, **overrides) -> dict:
    content = {
        "timestamp_ms": T0 + offset,
        "payload": json.dumps({"id": event_id, "timestamp": T0 + offset}),
    }
    return {
        "event_id": event_id,
        "feed_id": 7,
        **content,
        "ingested_at": START,
        **overrides,
    }


def checkpoint(**overrides) -> dict:
    chunk = {"run_id": 1, "chunk_no": 0, "start_ms": T0, "end_ms": T0 + 1000}
    return {
        **chunk,
        "fetched_count": 0,
        "inserted_count": 0,
        "status": "running",
        "updated_at": START,
        **overrides,
    }


def make_task(task_id: int, event_ids=(), **overrides) -> dict:
    rows = [
        {"event_id": event_id, "timestamp_ms": T0, "payload": f'{{"task":{task_id}}}'}
        for event_id in event_ids
    ]
    state = {
        "next_cursor": f"after-{task_id}",
        "fetched_count": task_id,
        "inserted_count": 0,
        "status": "running",
    }
    metadata = {
        "task_id": task_id,
        "run_id": 1,
        "chunk_no": 0,
        "feed_id": 7,
        "enqueued_at": at(task_id),
    }
    return {**metadata, "event_rows": rows, **state, **overrides}


def make_report(report_id: int, seconds: float, inserted: int, **overrides) -> dict:
    progress = {
        "fetched_count": inserted,
        "inserted_count": inserted,
        "status": "running",
    }
    return {
        "report_id": report_id,
        "run_id": 1,
        "chunk_no": 0,
        "reported_at": at(seconds),
        **progress,
        **overrides,
    }


def request(request_id: int, seconds: float, status: int = 200, **overrides) -> dict:
    keys = {
        "request_id": request_id,
        "run_id": 1,
        "chunk_no": 0,
        "page_seq": 0,
        "feed_id": 7,
        "attempt": 1,
    }
    return {
        **keys,
        "sent_at": at(seconds),
        "endpoint": "feed",
        "page_limit": 10,
        "http_status": status,
        **overrides,
    }


def make_arrow_table(schema: Table | str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit nullable columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.ddl if isinstance(schema, Table) else schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: Table | str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(folder: Path, table: Table, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")


def read_table_rows(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples."""
    return _to_sorted_tuples(collect_dicts(df.select(*columns) if columns else df))


def run_sql_definition(folder: str, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(load_sql_definition(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def json_value(text: str | None):
    """Parse strict JSON into a canonical form for comparison. Invalid JSON is compared as raw text."""

    def reject_constant(constant):
        raise ValueError(constant)

    def canonicalize(value):
        if isinstance(value, dict):
            return "object", tuple(
                sorted((key, canonicalize(member)) for key, member in value.items())
            )
        if isinstance(value, list):
            return "array", tuple(map(canonicalize, value))
        return (
            ("number", value.as_integer_ratio())
            if isinstance(value, Decimal)
            else ("scalar", value)
        )

    try:
        return canonicalize(
            json.loads(
                text,
                parse_float=Decimal,
                parse_int=Decimal,
                parse_constant=reject_constant,
            )
        )
    except (ValueError, TypeError):
        return "text", text


def assert_same_rows(found: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    assert len(found) == len(expected)
    if found:
        assert list(found[0]) == list(expected[0])
    for found_row, expected_row in zip(
        _to_sorted_tuples(found), _to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} instead of {expected_row}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_sorted_tuples(rows: list[dict]) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            repr(value) if isinstance(value, list | tuple | dict) else value
        )

    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [sort_key(value) for value in row],
    )


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
