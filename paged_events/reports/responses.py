"""Reports that describe the structure of source responses without exposing their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    json_object_keys,
    lit,
    sort_array,
    when,
)

from paged_events.functions import exact_json
from paged_events.functions.json_values import (
    apply_python_fallback,
    has_lone_surrogate,
    with_json,
)
from paged_events.functions.replies import NO_RESPONSE, is_success
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.operators.pages import parse_pages
from paged_events.schemas import PAGES


def summarize_probes(probes: DataFrame) -> DataFrame:
    """Return each probe's status and outcome, and the type and top-level keys of its response body.

    A response with a JSON content type but an invalid JSON body counts as no response, since a client can't use it.
    """
    has_json_content_type = coalesce(
        col("content_type").contains("application/json"), lit(False)
    )
    parsed, body = with_json(probes, when(has_json_content_type, col("body")))
    status = when(has_json_content_type & body.variant.isNull(), NO_RESPONSE).otherwise(
        col("http_status")
    )
    succeeded = is_success("status")
    return (
        parsed.withColumn("status", status)
        .withColumn(
            "body_kind", when(succeeded, coalesce(body.type_name(), lit("text")))
        )
        .transform(_with_body_keys, col("body_kind") == "object")
        .select(
            "probe_id",
            "run_id",
            "endpoint",
            "status",
            when(succeeded, "ok").otherwise("error").alias("outcome"),
            "body_kind",
            array_join("keys", ", ").alias("top_keys"),
        )
    )


def profile_response_shapes(pages: DataFrame) -> DataFrame:
    """Return page, feed and item counts and first/last seen times per envelope shape and set of top-level keys."""
    pages_with_keys = _with_body_keys(
        parse_pages(pages), col("shape") != "unparseable"
    ).withColumn("top_keys", coalesce(array_join(sort_array("keys"), ", "), lit("")))
    return (
        deduplicate_by_key(pages_with_keys, PAGES)
        .groupBy("shape", "top_keys")
        .agg(
            count("*").alias("page_count"),
            count_distinct("feed_id").alias("feed_count"),
            F.sum("item_count").alias("item_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _with_body_keys(rows: DataFrame, is_wanted: Column) -> DataFrame:
    """Add the distinct top-level ``keys`` in order of first appearance, which a parsed VARIANT does not preserve."""

    def extract_exact_keys(text: str) -> list[str] | None:
        value = exact_json.parse(text)
        return (
            [exact_json.escape_surrogates(key) for key in value]
            if isinstance(value, dict)
            else None
        )

    body = when(is_wanted, col("body"))
    fallback_keys = apply_python_fallback(
        extract_exact_keys,
        when(isnull("keys") | has_lone_surrogate(body), body),
        "array<string>",
    )
    with_native_keys = rows.withColumn("keys", json_object_keys(body))
    return with_native_keys.withColumn(
        "keys", coalesce(fallback_keys, array_distinct("keys"))
    )
