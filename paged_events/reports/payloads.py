"""Schema profiling, drift detection and duplicate conflict detection for schemaless event payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode_outer,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from paged_events.functions import exact_json
from paged_events.functions.json_values import (
    JsonValue,
    apply_python_fallback,
    has_lone_surrogate,
    with_json,
    with_native_json,
)
from paged_events.functions.timestamps import event_day
from paged_events.operators.keyed import join_summary
from paged_events.operators.pages import explode_events, parse_pages
from paged_events.storage.scratch import materialize, scratch_table

# Paths grow with each nesting level, so the few payloads deeper than this are traversed outside the main scan.
_MAX_SCAN_DEPTH = 12
_TYPED_PATHS_SCHEMA = "array<struct<path: string, json_type: string>>"


def find_payload_conflicts(pages: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return delivered ids whose payloads, including the stored one, differ as JSON values, with the differing keys."""

    def canonicalize_members(text: str) -> list[tuple[str, str]]:
        members = exact_json.parse(text)
        return [
            (exact_json.escape_surrogates(key), exact_json.canonicalize(members[key]))
            for key in sorted(members)
        ]

    with scratch_table(
        explode_events(parse_pages(pages), payload=True).select("event_id", "payload")
    ) as delivered_events:
        payload_texts = materialize(
            _get_duplicate_id_payloads(delivered_events, stored_events)
        )
    # Identical strings are equal JSON values, so only canonicalize ids with more than one distinct payload string.
    version = apply_python_fallback(
        canonicalize_members, col("text"), "array<struct<key: string, value: string>>"
    )
    versions = materialize(
        _filter_multi_version_ids(payload_texts)
        .select("event_id", "is_stored", version.alias("version"))
        .distinct()
    )
    event_columns = ("event_id", "versions", "is_stored")
    differs = (count("*") < col("versions")) | (F.min("value") != F.max("value"))
    return (
        _filter_multi_version_ids(versions)
        .select(*event_columns, inline("version"))
        .groupBy(*event_columns, "key")
        .agg(differs.alias("differs"))
        .where("differs")
        .groupBy(*event_columns)
        .agg(sort_array(collect_list("key")).alias("differing_keys"))
    )


def profile_schema(events: DataFrame) -> DataFrame:
    """Count the events and feeds for every path and JSON type in the payloads, at any depth.

    Paths are JSON pointers from the root ``$``, with ``*`` for any array index.
    """

    def extract_typed_paths(text: str) -> list[tuple[str, str]]:
        if not exact_json.is_json(text):
            return [("$", "invalid")]
        nodes = [("$", exact_json.parse(text))]
        for path, value in nodes:
            if isinstance(value, list):
                nodes += [(f"{path}/*", element) for element in value]
            elif isinstance(value, dict):
                nodes += [
                    (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", value[key])
                    for key in value
                ]
        return sorted(
            {
                (exact_json.escape_surrogates(path), exact_json.type_name(value))
                for path, value in nodes
            }
        )

    counts = materialize(count_paths(events))
    path_counts = counts.where(isnotnull("path")).drop("left_over")
    fallback_payloads = counts.where(isnull("path"))
    if not fallback_payloads.isEmpty():
        fallback_paths = inline_outer(
            apply_python_fallback(
                extract_typed_paths, col("left_over"), _TYPED_PATHS_SCHEMA
            )
        )
        path_counts = path_counts.unionByName(
            fallback_payloads.select("feed_id", fallback_paths, "events")
        )
    return path_counts.groupBy("path", "json_type").agg(
        F.sum("events").alias("event_count"),
        count_distinct("feed_id").alias("feed_count"),
    )


def count_paths(events: DataFrame) -> DataFrame:
    """Count ``events`` per feed, path and type by traversing each payload breadth-first in the JVM.

    A payload that can't be fully traversed in the JVM is counted with a null path and returned in ``left_over``.
    """

    def get_children(node: Column) -> Column:
        def build_child(segment: Column, value: Column) -> Column:
            return struct(
                concat(node.path, lit("/"), segment).alias("path"), value.alias("value")
            )

        def build_member_child(entry: Column) -> Column:
            escaped_key = replace(
                replace(entry["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
            )
            return build_child(escaped_key, entry["value"])

        elements = transform(
            JsonValue(node.value).elements(),
            lambda element: build_child(lit("*"), element),
        )
        return coalesce(
            transform(map_entries(JsonValue(node.value).members()), build_member_child),
            elements,
            array(),
        )

    def to_typed_path(node: Column) -> Column:
        return struct(
            node.path.alias("path"),
            JsonValue(node.value).type_name().alias("json_type"),
        )

    def build_state(paths: Column, level: Column) -> Column:
        fields = struct(paths.alias("found"), level.alias("level"))
        return fields.cast(
            f"struct<found: {_TYPED_PATHS_SCHEMA}, level: array<struct<path: string, value: variant>>>"
        )

    def visit_level(acc: Column, _: Column) -> Column:
        paths = concat(acc.found, array_distinct(transform(acc.level, to_typed_path)))
        next_level = flatten(transform(acc.level, get_children))
        return when(size(acc.level) > 0, build_state(paths, next_level)).otherwise(acc)

    parsed, payload = with_native_json(events, "payload")
    root = array(struct(lit("$"), payload.alone()))
    traversal = aggregate(
        sequence(lit(1), lit(_MAX_SCAN_DEPTH)), build_state(array(), root), visit_level
    )
    is_complete = (
        payload.variant.isNotNull()
        & (size("level") == 0)
        & ~has_lone_surrogate(col("payload"))
    )
    return (
        parsed.select("*", inline_outer(array(traversal)))
        .withColumns(
            {
                "left_over": when(~is_complete, col("payload")),
                "found": when(is_complete, col("found")),
            }
        )
        .select("feed_id", "left_over", inline_outer("found"))
        .groupBy("feed_id", "path", "json_type", "left_over")
        .agg(count("*").alias("events"))
    )


def detect_schema_drift(events: DataFrame) -> DataFrame:
    """Find top-level (field, type) pairs that appear after a feed's first event day or disappear before its last."""
    parsed, payload = with_json(events, "payload")
    day = event_day(col("timestamp_ms")).alias("day")
    # An empty object produces a row with a null field, so it still counts towards its feed's date range.
    members = parsed.where(payload.is_object()).select(
        "feed_id", day, explode_outer(payload.members())
    )
    field_stats = materialize(
        members.groupBy(
            "feed_id",
            col("key").alias("field_name"),
            JsonValue(col("value")).type_name().alias("json_type"),
        ).agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("event_count"),
        )
    )
    feed_ranges = field_stats.groupBy("feed_id").agg(
        F.min("first_day").alias("feed_first"), F.max("last_day").alias("feed_last")
    )
    return (
        join_summary(
            field_stats.where(col("json_type") != "null"), feed_ranges, ["feed_id"]
        )
        .select(
            *field_stats.columns,
            (col("first_day") > col("feed_first")).alias("appeared"),
            (col("last_day") < col("feed_last")).alias("vanished"),
        )
        .where("appeared or vanished")
    )


def _get_duplicate_id_payloads(
    delivered_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return the distinct payload strings of redelivered or already stored ids. Other ids need no comparison."""
    counts = delivered_events.groupBy("event_id").count()
    joined = counts.join(
        stored_events.select("event_id", "payload"), "event_id", "left"
    )
    duplicates = materialize(
        joined.withColumn("is_stored", isnotnull("payload")).where(
            col("is_stored") | (col("count") > 1)
        )
    )
    parsed, payload = with_json(
        duplicates, "payload", _is_exact=lambda check: ~check.alters_values
    )
    text = when(col("_is_exact"), payload.text()).otherwise(col("payload"))
    stored_payloads = parsed.where(payload.is_object()).select(
        "event_id", "is_stored", text.alias("payload")
    )
    all_payloads = delivered_events.join(
        duplicates.select("event_id", "is_stored"), "event_id"
    ).unionByName(stored_payloads)
    return all_payloads.withColumnRenamed("payload", "text").distinct()


def _filter_multi_version_ids(df: DataFrame) -> DataFrame:
    """Filter to event ids with more than one row and add their row count as ``versions``."""
    counts = df.groupBy("event_id").agg(count("*").alias("versions"))
    return join_summary(df, counts.where(col("versions") > 1), ["event_id"])
