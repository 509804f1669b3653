"""Index of stored event ids, which lets a load deduplicate while shuffling only its own batch.

The index covers the oldest folders of the event table and is committed along with it. It consists of a few
segments, each at least twice the size of the next. A segment stores a Bloom filter and the ids themselves, both
bucketed by Bloom filter word. A batch is shuffled to match those buckets, and only ids that pass the filter
are looked up.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list, explode

from paged_events.functions.expressions import is_one_of
from paged_events.operators import sketches
from paged_events.schemas import EVENTS
from paged_events.session import get_shuffle_partitions
from paged_events.storage.buckets import read_bucketed, write_bucketed
from paged_events.storage.scratch import materialize
from paged_events.storage.store import Commit, Store, read_folders

_SEGMENTS = "id_index"
_INDEXED_FOLDERS = "indexed_event_folders"
_IDS_PER_BUCKET = 8_000_000
_MAX_PUSHDOWN_WORDS = 10_000


class Segment(NamedTuple):
    folder: str
    """Segment path, ending in ``-<id_count>-<buckets>``."""
    id_count: int
    buckets: int

    @classmethod
    def at(cls, folder: str) -> Segment:
        return cls(folder, *map(int, folder.split("-")[-2:]))

    @property
    def word_count(self) -> int:
        return sketches.bloom_word_count(self.id_count)

    def words(self, spark: SparkSession) -> DataFrame:
        return read_bucketed(
            spark,
            f"{self.folder}/filter",
            "word_no bigint, bits bigint",
            "word_no",
            self.buckets,
        )

    def ids_by_word(self, spark: SparkSession) -> DataFrame:
        return read_bucketed(
            spark,
            f"{self.folder}/ids",
            "word_no bigint, ids array<string>",
            "word_no",
            self.buckets,
        )

    def ids(self, spark: SparkSession) -> DataFrame:
        return self.ids_by_word(spark).select(
            "word_no", explode("ids").alias("event_id")
        )


def list_segments(commit: Commit) -> list[Segment]:
    return [Segment.at(folder) for folder in commit.folders.get(_SEGMENTS, [])]


def list_unindexed_folders(commit: Commit) -> list[str]:
    """Return the newest folders of the event table, which are not indexed yet."""
    return commit.folders_of(EVENTS)[commit.properties.get(_INDEXED_FOLDERS, 0) :]


def mark_indexed(commit: Commit, fully_indexed: bool) -> None:
    """Record that the index covers either all of the event table's folders or none of them."""
    commit.properties[_INDEXED_FOLDERS] = (
        len(commit.folders_of(EVENTS)) if fully_indexed else 0
    )


def catch_up(store: Store, commit: Commit, *, as_one_segment: bool = False) -> None:
    """Index the remaining folders in the pending ``commit``, compacting small segments into the new one."""
    spark = store.spark
    segments = list_segments(commit)
    if not list_unindexed_folders(commit) and not as_one_segment:
        return
    ids = read_folders(spark, list_unindexed_folders(commit), "event_id string")
    id_count = ids.count()
    while segments and (as_one_segment or segments[-1].id_count < 2 * id_count):
        to_merge = segments.pop()
        ids = ids.union(to_merge.ids(spark).select("event_id"))
        id_count = id_count + to_merge.id_count
    if id_count or as_one_segment:
        num_buckets = max(get_shuffle_partitions(spark), id_count // _IDS_PER_BUCKET)
        segments.append(
            Segment.at(
                f"{store.root.uri}/{_SEGMENTS}/{uuid.uuid4().hex}-{id_count}-{num_buckets}"
            )
        )
        _write(ids, segments[-1])
    commit.folders[_SEGMENTS] = [segment.folder for segment in segments]
    mark_indexed(commit, True)


def find_indexed_ids(incoming: DataFrame, commit: Commit) -> DataFrame:
    """Return the ``incoming`` event ids that already exist in the index."""
    ids = incoming.select("event_id")
    matches = (
        look_up_candidates(materialize(find_bloom_candidates(ids, segment)), segment)
        for segment in list_segments(commit)
    )
    return reduce(DataFrame.union, matches, ids.limit(0))


def find_bloom_candidates(ids: DataFrame, segment: Segment) -> DataFrame:
    """Return the distinct ids that pass the segment's Bloom filter, with ``word_no``. The filter is not shuffled."""
    keyed_ids = (
        ids.distinct()
        .withColumn("word_no", sketches.bloom_word_no(segment.word_count))
        .hint("shuffle_hash")
    )
    return (
        keyed_ids.join(segment.words(ids.sparkSession), "word_no")
        .where(sketches.bloom_might_contain())
        .drop("bits")
    )


def look_up_candidates(candidates: DataFrame, segment: Segment) -> DataFrame:
    """Return the candidates that exist in the segment, dropping Bloom filter false positives.

    With few candidates, predicate pushdown limits the scan to the Parquet pages containing their words.
    """
    indexed_ids = segment.ids_by_word(candidates.sparkSession)
    word_nos = [
        word_no
        for (word_no,) in candidates.select("word_no").take(_MAX_PUSHDOWN_WORDS + 1)
    ]
    if len(word_nos) <= _MAX_PUSHDOWN_WORDS:
        indexed_ids = indexed_ids.where(is_one_of("word_no", word_nos))
    joined = candidates.hint("shuffle_hash").join(indexed_ids, "word_no")
    return joined.where(array_contains("ids", col("event_id"))).select("event_id")


def _write(ids: DataFrame, segment: Segment) -> None:
    partitioned = ids.withColumn(
        "word_no", sketches.bloom_word_no(segment.word_count)
    ).repartition(segment.buckets, "word_no")
    ids_by_word = partitioned.groupBy("word_no").agg(
        collect_list("event_id").alias("ids")
    )
    write_bucketed(ids_by_word, f"{segment.folder}/ids", "word_no", segment.buckets)
    bloom_words = sketches.build_bloom_words(segment.ids(ids.sparkSession))
    write_bucketed(bloom_words, f"{segment.folder}/filter", "word_no", segment.buckets)
