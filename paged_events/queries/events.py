"""Queries that export, serve, maintain and validate the event table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from paged_events.jobs import event_table, exports
from paged_events.operators import paging
from paged_events.reports import payloads, stored_events
from paged_events.schemas import EVENTS
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder

_log = logging.getLogger(__name__)


def export_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored ids as sorted text files, and return each id with its line number."""
    events = Tables(spark, folder).events
    output_path = new_scratch_folder(spark, "event-ids")
    exported_count = exports.export_ids(events, output_path)
    _log.info("exported %d ids to %s", exported_count, output_path)
    return exports.export_line_numbers(events)


def keyset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each unfinished checkpoint, return the next page of its feed's stored events."""
    tables = Tables(spark, folder)
    return paging.get_next_pages(tables.events, tables.checkpoints, tables.runs)


def repaginate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the event table as cursor-linked JSON pages that can be re-ingested."""
    tables = Tables(spark, folder)
    return exports.publish(
        paging.build_page_documents(tables.events, tables.runs),
        new_scratch_folder(spark, "pages"),
    )


def compact_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a copy of the event table into a few files per event day, and return a daily summary."""
    store = Tables(spark, folder).open_store(
        new_scratch_folder(spark, "compacted"), EVENTS
    )
    return stored_events.summarize_by_day(event_table.compact_events(store))


def stored_count_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event table's row count over time, as if polled every five seconds."""
    return stored_events.count_over_time(Tables(spark, folder).events)


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's median, p95 and maximum lag from event time to ingestion time."""
    return stored_events.compute_lag_percentiles(Tables(spark, folder).events)


def reconcile_checkpoint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each checkpoint's inserted count with the number of events stored for its feed and time range."""
    tables = Tables(spark, folder)
    return stored_events.audit_checkpoint_counts(
        tables.checkpoints, tables.runs, tables.events
    )


def detect_volume_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals with no events where the feed's daily seasonality predicts at least 20."""
    return stored_events.find_volume_gaps(Tables(spark, folder).events)


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the merged payload schema: each path and type, with its occurrence across events and feeds."""
    return payloads.profile_schema(Tables(spark, folder).read_for_parsing(EVENTS))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect payload fields that were added, were removed or changed type in each feed."""
    return payloads.detect_schema_drift(Tables(spark, folder).read_for_parsing(EVENTS))
