"""Tests for cursor encoding and decoding. The malformed cursors are synthetic test data."""

import base64

from pyspark.sql.functions import col

from paged_events.functions.cursors import (
    TOKEN_EXPIRES_MS,
    encode_cursor,
    encode_time_cursor,
    with_cursor_fields,
)
from tests.helpers import cursor, make_df, collect_tuples


def test_tokens_are_single_line_unpadded_base64url(spark):
    timestamps = [0, 17, 170, -1, 1768000000000, 2**63 - 1]
    tokens_df = make_df(
        spark, "ts bigint", [(ts,) for ts in [*timestamps, None]]
    ).withColumn("token", encode_time_cursor(col("ts")))
    assert dict(collect_tuples(tokens_df)) == {ts: cursor(ts) for ts in timestamps} | {
        None: None
    }


def test_cursor_encoding_round_trips(spark):
    positions = [
        (-(2**63), ""),
        (0, 'quote " and \\'),
        (1768123456789, "ÿÿ>>??" * 40),
        (2**63 - 1, "\U0001f9ed"),
    ]
    encoded_df = make_df(spark, "ts bigint, id string", positions).select(
        encode_cursor(col("ts"), col("id")).alias("c")
    )
    decoded_rows = collect_tuples(
        with_cursor_fields(encoded_df, "c"), "cursor_ts", "cursor_id", "expires_ms"
    )
    assert decoded_rows == [(*position, TOKEN_EXPIRES_MS) for position in positions]


def test_malformed_cursors_decode_to_null_timestamp(spark):
    def encode_standard_base64(raw: bytes) -> str:
        return base64.b64encode(raw).decode()

    malformed = [
        None,
        "",
        "=",
        "abcde",
        "not-valid-base64",
        "page:2",
        cursor(5)[:-6],
        f" {cursor(5)}",
        cursor("5"),
    ]
    malformed += [
        cursor(1e30),
        encode_standard_base64(b"[5]"),
        encode_standard_base64(b'{"ts":5} x'),
        encode_standard_base64(b'{"ts":5,"id":"\xff"}'),
    ]
    expected = dict.fromkeys(malformed) | {
        encode_standard_base64(b'{"id":">>>???","ts":5.9}'): 5,
        encode_standard_base64(b'{"ts":1,"ts":27}'): 27,
    }
    decoded_df = with_cursor_fields(
        make_df(spark, "c string", [(text,) for text in expected]), "c"
    )
    assert dict(collect_tuples(decoded_df, "c", "cursor_ts")) == expected
