"""Stage parsed pages as a table so that jobs operate on narrow rows and shuffle each payload at most once.

Pages are parsed at scan time and written without a shuffle. Clipping and deduplication then read only
ids and timestamps. A single final join attaches payloads to the retained events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    inline,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from paged_events.functions.expressions import is_one_of
from paged_events.operators import sketches
from paged_events.operators.keyed import measure_for_broadcast
from paged_events.operators.pages import parse_pages
from paged_events.schemas import PAGE_KEY

ROW_NO = "row_no"

_PARSED_COLUMNS = (
    "readable",
    "has_more",
    "next_cursor",
    "fetched",
    "item_ids",
    "event_times",
    "item_texts",
)
_MAX_PUSHDOWN_RUNS = 1000
_MAX_FILTER_WORDS = 1 << 20


def build_page_rows(pages: DataFrame, *further: str) -> DataFrame:
    """Parse pages and assign each row a `ROW_NO`, which is stable only after the rows are written."""
    row_no = monotonically_increasing_id().alias(ROW_NO)
    return parse_pages(pages).select(
        row_no, *PAGE_KEY, "feed_id", "fetched_at", *_PARSED_COLUMNS, *further
    )


def with_payloads(winners: DataFrame, table: DataFrame, *further: str) -> DataFrame:
    """Look up the full event for each row of ``winners`` by `ROW_NO` and ``pos``, keeping its ``further`` columns."""

    def build_event(event_ref: Column) -> Column:
        array_cols = {
            "event_id": "item_ids",
            "timestamp_ms": "event_times",
            "payload": "item_texts",
        }
        event_fields = (
            get(array_col, event_ref["pos"]).alias(name)
            for name, array_col in array_cols.items()
        )
        return struct(
            *(event_ref[name].alias(name) for name in ("pos", *further)), *event_fields
        )

    refs_by_page = winners.groupBy(ROW_NO).agg(
        collect_list(struct("pos", *further)).alias("winners")
    )
    events = inline(transform("winners", build_event))
    return table.join(refs_by_page, ROW_NO).select(
        *PAGE_KEY, "feed_id", "fetched_at", events
    )


def prune_to_runs(pages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Push down the run ids in ``lookup_df``, or their range if there are many, to prune partitions and row groups."""
    run_ids = [
        run_id
        for (run_id,) in lookup_df.select("run_id")
        .distinct()
        .take(_MAX_PUSHDOWN_RUNS + 1)
    ]
    if len(run_ids) > _MAX_PUSHDOWN_RUNS:
        return pages.where(
            col("run_id").between(
                *lookup_df.agg(F.min("run_id"), F.max("run_id")).first()
            )
        )
    return pages.where(is_one_of("run_id", run_ids))


def prefilter_pages(
    pages: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Filter pages at scan time to those matching ``lookup_df`` under ``condition``. False positives may remain.

    Broadcasts ``lookup_df`` if its measured size allows, and otherwise a size-capped Bloom filter of its join keys.
    """
    count, can_broadcast = measure_for_broadcast(lookup_df)
    if not can_broadcast:
        key_hash = xxhash64(*keys)
        word_count = min(sketches.bloom_word_count(count), _MAX_FILTER_WORDS)
        bloom = broadcast(sketches.id_filter(lookup_df, word_count, key_hash))
        return (
            sketches.with_bloom_match(pages, bloom, word_count, "_wanted", key_hash)
            .where("_wanted")
            .drop("_wanted")
        )
    matched = pages.join(broadcast(lookup_df), list(keys))
    return (matched if condition is None else matched.where(condition)).select(
        *pages.columns
    )
