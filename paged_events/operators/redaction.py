"""Redact credentials from JSON log lines before the logs are shared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    map_entries,
    map_filter,
    map_keys,
    sort_array,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    when,
)

from paged_events.functions import exact_json
from paged_events.functions.json_values import (
    JsonValue,
    apply_python_fallback,
    with_json,
)

# JSON keys that the service uses for credentials.
CREDENTIAL_KEYS = ("apiKey", "token", "TARGET_API_KEY", "authorization")


def redact(
    df: DataFrame, line_col: str = "log_line", keys: Sequence[str] = CREDENTIAL_KEYS
) -> DataFrame:
    """Replace ``line_col`` with ``is_object``, ``redacted_line`` and the sorted ``removed`` paths.

    ``keys`` are removed from the top-level object and its direct child objects. Credentials nested
    deeper, in arrays or inside strings are not redacted. A line that isn't a JSON object can't be
    redacted, so its ``redacted_line`` is null.
    """

    def redact_in_python(text: str) -> tuple[str, list[str]] | None:
        members, removed = exact_json.parse(text), []
        if not isinstance(members, dict):
            return None
        children = [
            (f"{key}.", child)
            for key, child in members.items()
            if isinstance(child, dict) and key not in keys
        ]
        for prefix, obj in [("", members), *children]:
            for key in obj.keys() & keys:
                del obj[key]
                removed.append(exact_json.escape_surrogates(prefix + key))
        return exact_json.dump(members), removed

    result_schema = "struct<line: string, removed: array<string>>"
    parsed, value = with_json(
        df,
        line_col,
        _exact=lambda check: apply_python_fallback(
            redact_in_python, when(check.alters_values, col(line_col)), result_schema
        ),
    )

    def is_credential(key: Column) -> Column:
        return key.isin(*keys)

    def redact_map(members: Column) -> Column:
        return map_filter(members, lambda key, _: ~is_credential(key))

    def find_credential_keys(members: Column) -> Column:
        return coalesce(F.filter(map_keys(members), is_credential), array())

    def redact_child(_: Column, child: Column) -> Column:
        return coalesce(
            to_variant_object(redact_map(JsonValue(child).members())), child
        )

    def find_child_paths(entry: Column) -> Column:
        credential_keys = find_credential_keys(JsonValue(entry["value"]).members())
        return transform(
            credential_keys, lambda key: concat(entry["key"], lit("."), key)
        )

    root = col("_members")
    child_paths = coalesce(
        flatten(transform(map_entries(redact_map(root)), find_child_paths)), array()
    )
    return parsed.withColumn("_members", value.members()).select(
        *(name for name in df.columns if name != line_col),
        root.isNotNull().alias("is_object"),
        coalesce(
            "_exact.line", to_json(transform_values(redact_map(root), redact_child))
        ).alias("redacted_line"),
        sort_array(
            coalesce("_exact.removed", concat(find_credential_keys(root), child_paths))
        ).alias("removed"),
    )
