"""Paginate the event table like a feed, newest events first.

The pagination key is (timestamp, event id), so a page boundary between events with the same
timestamp neither skips nor duplicates events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    format_string,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from paged_events.functions.cursors import encode_cursor, with_cursor_fields
from paged_events.functions.expressions import floor_div
from paged_events.functions.json_values import with_json_validity
from paged_events.operators.keyed import join_summary, last_per_key
from paged_events.operators.ordered import (
    group_sum,
    row_no,
    running_sum,
    with_running_aggregates,
)
from paged_events.plans.checkpoints import filter_unfinished
from paged_events.plans.settings import MAX_BATCH_SIZE, valid_ingest_runs
from paged_events.schemas import CHUNK_KEY
from paged_events.storage.scratch import materialize

_POSITION_COLUMNS = ("timestamp_ms", "event_id")


def get_next_pages(
    events: DataFrame, checkpoints: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the page of feed events that follows each unfinished checkpoint's cursor.

    Events and cursors are unioned and sorted per feed. A running count gives the number of events
    that sort before each cursor, so its page can be fetched with an equi-join on the event number.
    """
    settings = valid_ingest_runs(runs).select("run_id", "feed_id", "batch_size")
    decoded = with_cursor_fields(
        filter_unfinished(checkpoints).join(settings, "run_id"), "next_cursor"
    )
    requests = decoded.select(
        "feed_id",
        coalesce("cursor_ts", "end_ms").alias("timestamp_ms"),
        coalesce(when(isnotnull("cursor_ts"), col("cursor_id")), lit("")).alias(
            "event_id"
        ),
        lit(0).alias("is_event"),
        *CHUNK_KEY,
        "batch_size",
    )
    requests = materialize(requests)
    positions = events.select("feed_id", *_POSITION_COLUMNS, lit(1).alias("is_event"))
    requested_feed_events = join_summary(
        positions, requests.select("feed_id").distinct(), ["feed_id"], "left_semi"
    )
    combined = requests.unionByName(requested_feed_events, allowMissingColumns=True)
    order_by = [*_POSITION_COLUMNS, "is_event", *CHUNK_KEY]
    numbered = materialize(
        with_running_aggregates(
            combined,
            ["feed_id"],
            order_by,
            rereadable=True,
            event_no=running_sum(col("is_event")),
        )
    )
    page_length = least("batch_size", "event_no").cast("int")
    page_slots = (
        numbered.where((col("is_event") == 0) & (col("event_no") > 0))
        .withColumn("pos", explode(sequence(lit(0), page_length - 1)))
        .select(
            "feed_id",
            (col("event_no") - col("pos")).alias("event_no"),
            *CHUNK_KEY,
            "pos",
            (col("event_no") > col("batch_size")).alias("has_more"),
        )
    )
    numbered_events = numbered.where(col("is_event") == 1).select(
        "feed_id", "event_no", *_POSITION_COLUMNS
    )
    # Force a sort-merge join: Spark underestimates the output of explode and might broadcast page_slots.
    page_events = page_slots.hint("merge").join(
        numbered_events, ["feed_id", "event_no"]
    )
    return page_events.select(*CHUNK_KEY, "pos", "event_id", "timestamp_ms", "has_more")


def build_page_documents(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Serialize each feed's events as cursor-linked flat pages, using the page size of its latest valid run."""
    settings = valid_ingest_runs(runs).select(
        "feed_id", "started_at", "run_id", "batch_size"
    )
    page_sizes = last_per_key(settings, ["feed_id"], ["started_at", "run_id"]).select(
        "feed_id", "batch_size"
    )
    numbered = with_running_aggregates(
        with_json_validity(
            events.select("feed_id", *_POSITION_COLUMNS, "payload"),
            array("payload"),
            "is_json",
        ),
        ["feed_id"],
        _POSITION_COLUMNS,
        descending=True,
        rereadable=True,
        event_no=row_no(),
        feed_events=group_sum(lit(1)),
    )
    page_seq = floor_div(
        col("event_no") - 1, coalesce("batch_size", lit(MAX_BATCH_SIZE))
    )
    payload_json = when(col("is_json"), col("payload")).otherwise(
        _json_string(col("payload"))
    )
    item = struct("event_no", *_POSITION_COLUMNS, payload_json.alias("text"))
    pages = (
        join_summary(numbered, page_sizes, ["feed_id"], "left")
        .groupBy("feed_id", page_seq.alias("page_seq"))
        .agg(
            count("*").alias("item_count"),
            sort_array(collect_list(item)).alias("items"),
            (F.max("event_no") < F.max("feed_events")).alias("has_more"),
        )
    )
    first = element_at("items", 1)
    last = element_at("items", -1)
    linked = pages.withColumn(
        "next_cursor",
        when(col("has_more"), encode_cursor(last.timestamp_ms, last.event_id)),
    )
    body = format_string(
        '{"data":[%s],"hasMore":%s,"nextCursor":%s}',
        array_join("items.text", ","),
        "has_more",
        coalesce(_json_string(col("next_cursor")), lit("null")),
    )
    return linked.select(
        "feed_id",
        "page_seq",
        "item_count",
        first.event_id.alias("first_id"),
        last.event_id.alias("last_id"),
        "has_more",
        "next_cursor",
        body.alias("body"),
    )


def _json_string(text: Column) -> Column:
    return to_json(text.cast("variant"))
