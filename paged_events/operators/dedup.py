"""Deduplicate events by id, keeping the first occurrence unless the event is already stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from paged_events.operators import sketches
from paged_events.operators.keyed import ROW_BYTES, first_per_key, measure_for_broadcast
from paged_events.session import get_broadcast_threshold

# Minimum ratio of table rows to batch rows at which a Bloom filter is worth building.
BLOOM_FILTER_MIN_RATIO = 8


def find_new_events(
    incoming: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row, ordered by ``order_by``, for each ``event_id`` not already in ``stored``.

    Intended for tables without an index. ``incoming`` is read more than once, so it should be file-backed.
    """
    stored_ids = _prefilter_stored_ids(
        incoming.select("event_id"), stored.select("event_id")
    )
    return first_per_key(incoming, ["event_id"], order_by).join(
        stored_ids, "event_id", "left_anti"
    )


def find_stored_ids(incoming_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter stored ids to ``incoming_ids`` at scan time. Callers must check that those fit in a broadcast."""
    # Stored ids are unique, so the result is no larger than the incoming ids and is also safe to broadcast.
    return broadcast(stored.join(broadcast(incoming_ids), "event_id", "left_semi"))


def _prefilter_stored_ids(incoming_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter stored ids to those that may be in the incoming batch, to minimize the shuffle.

    The event table is usually far larger than one batch. Depending on the batch size, the table scan uses
    the most selective filter that can be broadcast: the exact ids, a Bloom filter, or no filter.
    """
    count, can_broadcast = measure_for_broadcast(incoming_ids)
    if can_broadcast:
        return find_stored_ids(incoming_ids, stored)

    word_count = sketches.bloom_word_count(count)
    if (
        word_count * ROW_BYTES <= get_broadcast_threshold(incoming_ids.sparkSession)
        and stored.count() >= BLOOM_FILTER_MIN_RATIO * count
    ):
        bloom = broadcast(sketches.id_filter(incoming_ids, word_count))
        return sketches.with_bloom_match(
            stored, bloom, word_count, "maybe_offered"
        ).where("maybe_offered")
    return stored
