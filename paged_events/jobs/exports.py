"""File exports. Each export writes a new version of its output folder; nothing is sent to external systems."""

from pyspark.sql import DataFrame

from paged_events.operators.keyed import deduplicate_by_key
from paged_events.operators.ordered import row_no, with_running_aggregates
from paged_events.operators.redaction import redact
from paged_events.schemas import LOGS
from paged_events.session import get_shuffle_partitions
from paged_events.storage.editions import next_version_path
from paged_events.storage.scratch import materialize

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in partition order.
_MAX_FILES = 100_000

_FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
}


def publish(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as the next version of ``folder``, and return a DataFrame backed by the written files."""
    version_path = next_version_path(df.sparkSession, folder)
    options = _FORMAT_OPTIONS.get(file_format, {})
    df.write.save(version_path, file_format, **options)
    return df.sparkSession.read.load(version_path, file_format, df.schema, **options)


def export_ids(events: DataFrame, folder: str) -> int:
    """Write all event IDs, one per line, sorted ascending across files in name order. Return the ID count."""
    _write_sorted_lines(events.select("event_id"), folder)
    return events.count()


def export_ids_by_feed(events: DataFrame, folder: str) -> None:
    """Write IDs as in `export_ids`, partitioned into one ``feed_id=N`` subfolder per feed."""
    _write_sorted_lines(
        events.select("feed_id", "event_id"), folder, subfolders="feed_id"
    )


def export_line_numbers(events: DataFrame) -> DataFrame:
    """Return each ``event_id`` with ``id_no``, its 1-based line number in the output of `export_ids`."""
    return with_running_aggregates(
        events.select("event_id"), [], ["event_id"], rereadable=True, id_no=row_no()
    )


def export_redacted_logs(logs: DataFrame, folder: str) -> DataFrame:
    """Write the log lines that could be redacted as JSON Lines. Return the redaction result for every line."""
    redacted = materialize(
        deduplicate_by_key(redact(logs.select("log_id", "log_line")), LOGS)
    )
    redacted.where("is_object").select("redacted_line").write.text(
        next_version_path(logs.sparkSession, folder)
    )
    return redacted


def _write_sorted_lines(
    df: DataFrame, folder: str, subfolders: str | None = None
) -> None:
    spark = df.sparkSession
    partitioned = df.repartitionByRange(
        min(get_shuffle_partitions(spark), _MAX_FILES), *df.columns
    )
    writer = partitioned.sortWithinPartitions(*df.columns).write.option(
        "maxRecordsPerFile", 0
    )
    writer.save(
        next_version_path(spark, folder), "text", partitionBy=subfolders, lineSep="\n"
    )
