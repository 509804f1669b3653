"""Pagination cursors: feed positions encoded as base64url JSON with the keys id, ts, v and exp.

A *token* is a cursor built from a timestamp alone. It lets a worker start in the middle of a feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    col,
    lit,
    replace,
    rtrim,
    struct,
    to_json,
    translate,
    try_to_binary,
    try_validate_utf8,
    when,
)

from paged_events.functions.json_values import with_native_json

# The fixed fields of a token: the nil UUID, the format version, and an expiry in the year 2100.
TOKEN_ID = "00000000-0000-0000-0000-000000000000"
CURSOR_VERSION = 2
TOKEN_EXPIRES_MS = 4102444800000

_BASE64_PATTERN = r"^[A-Za-z0-9+/_-]+={0,2}\z"


def encode_cursor(timestamp_ms: Column, event_id: Column) -> Column:
    """Encode a cursor that resumes after the given event, or return null if the timestamp is null."""
    fields = struct(
        event_id.alias("id"),
        timestamp_ms.alias("ts"),
        lit(CURSOR_VERSION).alias("v"),
        lit(TOKEN_EXPIRES_MS).alias("exp"),
    )
    encoded = base64(to_json(fields).cast("binary"))
    return when(timestamp_ms.isNotNull(), translate(encoded, "+/=\r\n", "-_"))


def encode_time_cursor(timestamp_ms: Column) -> Column:
    """Encode a cursor for fetching events older than ``timestamp_ms``."""
    return encode_cursor(timestamp_ms, lit(TOKEN_ID))


def with_cursor_fields(df: DataFrame, cursor_col: str) -> DataFrame:
    """Add ``cursor_id``, ``cursor_ts`` and ``expires_ms``, each null if it can't be decoded from the cursor.

    Accepts standard and URL-safe base64, with or without padding. Malformed cursors never raise an error.
    """
    standard_base64 = replace(
        replace(cursor_col, lit("-"), lit("+")), lit("_"), lit("/")
    )
    encoded = when(
        col(cursor_col).rlike(_BASE64_PATTERN), rtrim(standard_base64, lit("="))
    )
    text = try_validate_utf8(try_to_binary(encoded, lit("base64")).cast("string"))
    decoded_df, fields = with_native_json(df, text, "_cursor")
    return decoded_df.withColumns(
        {
            "cursor_id": fields["id"].string(),
            "cursor_ts": fields["ts"].floored(),
            "expires_ms": fields["exp"].floored(),
        }
    ).drop("_cursor")
