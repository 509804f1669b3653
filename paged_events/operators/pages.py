"""Parse raw API responses into pages, items and events.

Pages are parsed map-side, before any shuffle. A parsed page stores its items in parallel
arrays, so that column pruning lets Spark compute and shuffle only the arrays a job uses.
"""

from functools import cache

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    zip_with,
)

from paged_events.functions import page_contents
from paged_events.functions.json_values import (
    JsonValue,
    apply_python_fallback,
    parsed_json,
    with_json,
)
from paged_events.functions.timestamps import epoch_ms, classify_timestamp_format
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.schemas import ITEM_KEY, PAGE_KEY, PAGES

WHOLE_PAGE_POS = -1

_BODY = "_body"

cloudpickle.register_pickle_by_value(page_contents)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each row's ``body``, detecting its envelope format. Requires no shuffle and supports streaming.

    Adds the columns:

    - ``shape``: nested, paginated or flat; or unparseable or unknown, for which ``readable`` is false
    - ``has_more``, ``next_cursor`` and ``total``: the pagination fields
    - ``item_count`` and ``fetched``: the number of items and of records (objects with a string id)
    - ``items``, ``item_ids``, ``item_texts``: each item's value and, for records, the id and exact JSON text
    - ``read_exactly``: whether the page needed the Python fallback parser, in which case all items have exact text
    - ``event_times``: each item's timestamp in milliseconds if it is an event, otherwise null. An event is
      a record with a non-empty id and a parseable timestamp.

    An id with an unpaired surrogate could collide with other ids when stored, so it is treated as a non-string.
    """

    def parse_items_in_python(parser, condition: Column) -> Column:
        return apply_python_fallback(
            parser, when(condition, col("body")), "array<string>"
        )

    parsed, _ = with_json(
        pages,
        "body",
        _BODY,
        _exact_ids=lambda check: parse_items_in_python(
            page_contents.item_ids, check.alters_strings
        ),
        _exact_texts=lambda check: parse_items_in_python(
            page_contents.item_texts, check.alters_values
        ),
    )
    *intermediate_projections, output_columns = _build_parse_projections()
    for columns in intermediate_projections:
        parsed = parsed.select("*", *columns)
    return parsed.select(*pages.columns, *output_columns)


def parse_distinct_pages(pages: DataFrame) -> DataFrame:
    """Apply `parse_pages` and deduplicate pages that landed more than once."""
    return deduplicate_by_key(parse_pages(pages), PAGES)


def explode_events(
    parsed: DataFrame,
    *extra_cols: str,
    times: str = "event_times",
    payload: bool = False
) -> DataFrame:
    """Return one row per item with a timestamp in the ``times`` array, including the page's ``extra_cols``."""
    arrays = [col("item_ids").alias("event_id"), col(times).alias("timestamp_ms")]
    if payload:
        arrays.append(col("item_texts").alias("payload"))
    page_cols = ("feed_id", "fetched_at", *extra_cols)
    items = parsed.select(
        *PAGE_KEY, *page_cols, posexplode(arrays_zip(*arrays)).alias("pos", "item")
    )
    return items.select(*ITEM_KEY, *page_cols, "item.*").where(
        col("timestamp_ms").isNotNull()
    )


def extract_delivered_events(pages: DataFrame, *, payload: bool = False) -> DataFrame:
    """Return all events from the distinct landed pages, without range filtering or event deduplication."""
    return explode_events(parse_distinct_pages(pages), payload=payload)


def extract_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, with its position among the page's items, ``raw_id`` and ``item_json``."""
    record = arrays_zip(
        col("item_ids").alias("raw_id"), col("item_texts").alias("item_json")
    )
    items = parse_distinct_pages(pages).select(
        *PAGE_KEY, posexplode(record).alias("pos", "record")
    )
    return items.select(*ITEM_KEY, "record.*").where(col("raw_id").isNotNull())


def extract_record_timestamps(pages: DataFrame) -> DataFrame:
    """Return one row per record, with its timestamp format (``form``) and parsed ``timestamp_ms``."""
    items = parse_pages(pages).select(
        *PAGE_KEY, posexplode_outer("items").alias("pos", "item")
    )
    item = JsonValue(col("item"))
    records = items.where(item["id"].string().isNotNull()).withColumn(
        "timestamp_ms", epoch_ms(item["timestamp"])
    )
    timestamp_format = classify_timestamp_format(item["timestamp"], col("timestamp_ms"))
    return records.select(
        *ITEM_KEY, timestamp_format.alias("form"), "timestamp_ms"
    ).distinct()


def extract_rejects(pages: DataFrame) -> DataFrame:
    """Return unreadable pages and items that are not valid events, each with a ``reason`` and its ``raw_text``."""
    entries = parse_pages(pages).select(
        *PAGE_KEY,
        "shape",
        "readable",
        when(~col("readable"), col("body")).alias("unreadable_body"),
        "read_exactly",
        arrays_zip("items", "item_ids", "item_texts", "event_times").alias("entries"),
    )
    # A page without items produces a single row with a null pos.
    exploded = entries.select("*", posexplode_outer("entries").alias("pos", "entry"))
    item = JsonValue(col("entry.items"))
    item_id = col("entry.item_ids")
    reason = (
        when(col("shape") == "unparseable", "unparseable_page")
        .when(col("shape") == "unknown", "unknown_shape")
        .when(~item.is_object(), "not_object")
        .when(item_id.isNull(), "id_not_string")
        .when(item_id == "", "empty_id")
        .when(
            classify_timestamp_format(item["timestamp"], lit(None)) == "out_of_range",
            "timestamp_out_of_range",
        )
        .otherwise("invalid_timestamp")
    )
    exact_text = when(col("read_exactly"), col("entry.item_texts"))
    rejected = exploded.where(
        ~col("readable") | (col("pos").isNotNull() & col("entry.event_times").isNull())
    )
    return rejected.select(
        *PAGE_KEY,
        coalesce("pos", lit(WHOLE_PAGE_POS)).alias("pos"),
        reason.alias("reason"),
        coalesce(exact_text, item.text(), "unreadable_body").alias("raw_text"),
    ).dropDuplicates(list(ITEM_KEY))


def count_non_null(array: Column | str) -> Column:
    """Count the non-null elements of an array."""
    return size(array_compact(array)).cast("bigint")


@cache
def _build_parse_projections() -> tuple[list[Column], ...]:
    """Build the projections for `parse_pages`. Cached per process because the expressions are large."""
    body = parsed_json(_BODY)
    data = body["data"]

    def build_envelope(shape: str, pagination: JsonValue, meta: JsonValue) -> Column:
        return struct(
            lit(shape).alias("shape"),
            pagination["hasMore"].is_truthy().alias("has_more"),
            pagination["nextCursor"].string().alias("next_cursor"),
            meta["total"].whole_number().alias("total"),
        )

    def parse_event_time(item_id: Column, record: Column) -> Column:
        return when(length(item_id) > 0, epoch_ms(JsonValue(record.timestamp)))

    def cast_items(sql_type: str) -> Column:
        return coalesce(
            data["data"].elements(sql_type), data.elements(sql_type), F.array()
        )

    has_nested_array = col("_nested").isNotNull()
    has_direct_array = col("_direct").isNotNull()
    unreadable_shape = when(body.variant.isNull(), "unparseable").otherwise("unknown")
    return (
        [
            data["data"].length().alias("_nested"),
            data.length().alias("_direct"),
            # Only JSON strings can be cast to binary, so ids of any other type become null.
            cast_items("struct<id:binary,timestamp:variant>").alias("_records"),
        ],
        [
            when(
                has_nested_array,
                build_envelope("nested", data["pagination"], data["meta"]),
            )
            .when(
                has_direct_array & body["pagination"].is_object(),
                build_envelope("paginated", body["pagination"], body["meta"]),
            )
            .when(has_direct_array, build_envelope("flat", body, body["meta"]))
            .alias("_envelope"),
            coalesce("_exact_ids", col("_records.id").cast("array<string>")).alias(
                "item_ids"
            ),
        ],
        [
            coalesce("_envelope.shape", unreadable_shape).alias("shape"),
            col("_envelope").isNotNull().alias("readable"),
            coalesce("_envelope.has_more", lit(False)).alias("has_more"),
            col("_envelope.next_cursor"),
            col("_envelope.total"),
            coalesce("_nested", "_direct", lit(0)).cast("bigint").alias("item_count"),
            count_non_null("item_ids").alias("fetched"),
            cast_items("variant").alias("items"),
            col("item_ids"),
            coalesce("_exact_texts", cast_items("string")).alias("item_texts"),
            isnotnull("_exact_texts").alias("read_exactly"),
            zip_with("item_ids", "_records", parse_event_time).alias("event_times"),
        ],
    )
