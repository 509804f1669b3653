"""Progress reports for ingest workers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from paged_events.operators.ordered import running_sum, with_running_aggregates
from paged_events.schemas import CHUNK_KEY, COMPLETED, PAGE_KEY, REPORTS, RUNNING
from paged_events.storage.store import Transaction

_LAST_REPORT_ID = "last_report_id"


def build_page_reports(pages: DataFrame) -> DataFrame:
    """Build one report per page with its chunk's running totals, plus a completion report after a terminal page.

    ``pages`` must be materialized and contain each page's ``fetched``, ``inserted``, ``ends_chunk`` and ``fetch_ms``,
    along with the chunk's ``fetched_count`` and ``inserted_count`` from before these pages.
    """
    running_sums = {
        f"{name}_since": running_sum(col(name)) for name in ("fetched", "inserted")
    }
    statuses = when(col("ends_chunk"), lit([RUNNING, COMPLETED])).otherwise(
        lit([RUNNING])
    )
    return with_running_aggregates(
        pages, CHUNK_KEY, ["page_seq"], rereadable=True, **running_sums
    ).select(
        *PAGE_KEY,
        *(
            (col(f"{name}_count") + col(f"{name}_since")).alias(f"{name}_count")
            for name in ("fetched", "inserted")
        ),
        "fetch_ms",
        explode(statuses).alias("status"),
    )


def append_reports(transaction: Transaction, reports: DataFrame) -> None:
    """Append reports in the same commit as the events they count. Report IDs increase in page order within a chunk."""
    properties = transaction.commit.properties
    if _LAST_REPORT_ID not in properties and transaction.commit.folders_of(REPORTS):
        properties[_LAST_REPORT_ID] = _max_report_id(transaction.read(REPORTS)) or 0
    last_id = properties.get(_LAST_REPORT_ID, 0)
    is_page_report = col("status") == RUNNING
    new_reports = reports.orderBy(*PAGE_KEY, ~is_page_report).withColumns(
        {
            "report_id": last_id + 1 + monotonically_increasing_id(),
            "reported_at": current_timestamp(),
            "fetch_ms": when(is_page_report, col("fetch_ms")).cast("int"),
            "db_tx_ms": lit(None).cast("int"),
        }
    )
    properties[_LAST_REPORT_ID] = (
        _max_report_id(transaction.append(REPORTS, new_reports.select(REPORTS.columns)))
        or last_id
    )


def _max_report_id(reports: DataFrame) -> int | None:
    return reports.agg(F.max("report_id")).first()[0]
