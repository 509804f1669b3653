"""Event table inserts, compaction and ID index maintenance."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64

from paged_events.functions.expressions import MAX_LONG, MIN_LONG
from paged_events.functions.timestamps import DAY_MS, event_day
from paged_events.operators import sketches
from paged_events.operators.dedup import BLOOM_FILTER_MIN_RATIO, find_stored_ids
from paged_events.operators.keyed import first_per_key, measure_for_broadcast
from paged_events.schemas import EVENTS
from paged_events.session import get_max_group_rows
from paged_events.storage import id_index
from paged_events.storage.files import Location
from paged_events.storage.store import Commit, Store, Transaction, read_folders

EVENTS_ADDED = "events_added"


class CompactionError(RuntimeError):
    """Raised when the compacted files don't match the table's rows. The original files remain active."""


def insert_events(
    transaction: Transaction,
    candidates: DataFrame,
    order_by: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append the first row for each new event ID, with an ingestion timestamp, and return the inserted rows.

    ``candidates`` is scanned more than once, so it should be file-backed. It may omit wide columns, which ``enrich``
    adds after deduplication. Extra columns are preserved, and the inserted row count is recorded in the commit.
    """
    new_events = first_per_key(candidates, ["event_id"], order_by)
    for existing_ids in find_existing_ids(transaction, candidates.select("event_id")):
        new_events = new_events.join(existing_ids, "event_id", "left_anti")
    inserted = transaction.append(
        EVENTS, enrich(new_events).withColumn("ingested_at", current_timestamp())
    )
    transaction.commit.counts[EVENTS_ADDED] = inserted.count()
    return inserted


def find_existing_ids(
    transaction: Transaction, batch_ids: DataFrame
) -> list[DataFrame]:
    """Return the ``batch_ids`` already in the event table, as up to two DataFrames, without shuffling stored IDs.

    A small batch is checked directly against the unindexed folders, provided they aren't much larger than the
    batch. Otherwise those folders are added to the ID index first, a one-time cost that later batches avoid.
    """
    commit = transaction.commit
    spark = batch_ids.sparkSession
    matches = []
    if folders := id_index.list_unindexed_folders(commit):
        (count, is_small), unindexed = measure_for_broadcast(batch_ids), read_folders(
            spark, folders, "event_id string"
        )
        if is_small and unindexed.count() < BLOOM_FILTER_MIN_RATIO * max(
            count, get_max_group_rows(spark)
        ):
            matches.append(find_stored_ids(batch_ids, unindexed))
        else:
            id_index.catch_up(transaction.store, commit)
    return (
        [*matches, id_index.find_indexed_ids(batch_ids, commit)]
        if id_index.list_segments(commit)
        else matches
    )


def read_events_with_new_flag(store: Store, since: Commit) -> DataFrame:
    """Read the event table with an ``is_new`` flag marking rows inserted after the given commit."""
    previous = since.folders_of(EVENTS)
    current = store.last_commit().folders_of(EVENTS)
    if current[: len(previous)] != previous:
        raise ValueError(f"the event table was rewritten after commit {since.number}")
    old_df, new_df = (
        read_folders(store.spark, folders, EVENTS.ddl)
        for folders in (previous, current[len(previous) :])
    )
    return old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )


def compact_events(store: Store) -> DataFrame:
    """Rewrite the event table partitioned by ``event_day``, and return the rewritten rows.

    Spark sizes the files by coalescing small partitions into one task and splitting skewed ones across tasks.
    The new files replace the old ones only if the row count and checksum match.
    """
    with store.transaction() as transaction:
        original = transaction.read(EVENTS)
        is_indexed = bool(id_index.list_segments(transaction.commit))
        if is_indexed:
            id_index.catch_up(store, transaction.commit)
        by_day = (
            original.withColumn("event_day", event_day(col("timestamp_ms")))
            .hint("rebalance", "event_day")
            .sortWithinPartitions("event_day", "feed_id", "timestamp_ms")
        )
        compacted = transaction.replace(EVENTS, by_day, partition_by="event_day")
        expected = _fingerprint(original)
        actual = _fingerprint(compacted)
        if actual != expected:
            raise CompactionError(f"expected {expected}, but wrote {actual}")
        id_index.mark_indexed(transaction.commit, is_indexed)
        transaction.commit.counts["events_rewritten"] = actual.row_count
    return compacted


def read_event_day(store: Store, day: int) -> DataFrame:
    """Read the events for one UTC day, pruning the compacted part of the table to that day's partition."""
    folders = store.last_commit().folders_of(EVENTS)
    if folders:
        oldest = Location(store.spark, folders[0])
        day_partitions = [
            name for name in oldest.child_names() if name.startswith("event_day=")
        ]
        if day_partitions:
            folders[:1] = [
                f"{oldest.uri}/{name}"
                for name in day_partitions
                if name == f"event_day={day}"
            ]
    first_ms = max(day * DAY_MS, MIN_LONG)
    last_ms = min((day + 1) * DAY_MS - 1, MAX_LONG)
    return read_folders(store.spark, folders, EVENTS.ddl).where(
        col("timestamp_ms").between(first_ms, last_ms)
    )


def save_id_filter(store: Store) -> None:
    """Update the ID index and compact it into one segment with one Bloom filter. Later loads use and extend it."""
    with store.transaction() as transaction:
        id_index.catch_up(store, transaction.commit, as_one_segment=True)


def with_maybe_stored(store: Store, df: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` using only the index's Bloom filters, which must cover the whole event table."""
    commit = store.last_commit()
    if id_index.list_unindexed_folders(commit):
        raise ValueError(f"the id filter of {store.root.uri} isn't up to date")
    flagged = df.withColumn("maybe_stored", lit(False))
    for segment in id_index.list_segments(commit):
        probed = sketches.with_bloom_match(
            flagged, segment.words(store.spark), segment.word_count, "_passes"
        )
        flagged = probed.withColumn(
            "maybe_stored", col("maybe_stored") | col("_passes")
        ).drop("_passes")
    return flagged


def _fingerprint(events: DataFrame) -> Row:
    checksum = F.sum(xxhash64(*EVENTS.columns).cast("decimal(38,0)"))
    return events.agg(
        F.count("*").alias("row_count"), checksum.alias("checksum")
    ).first()
