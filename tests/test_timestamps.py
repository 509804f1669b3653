import json
from datetime import UTC, datetime, timedelta, timezone
from email.utils import format_datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paged_events.functions.json_values import with_json
from paged_events.functions.timestamps import epoch_ms, classify_timestamp_format
from tests.helpers import make_df, session_settings, collect_tuples

JAN_10 = 1768003200000
HALF_PAST_EIGHT = JAN_10 + 30_600_000

TIMESTAMP_CASES = {
    "1768000000000": ("number", 1768000000000),
    "1768000000": ("number", 1768000000000),
    "1768000000000.7": ("number", 1768000000000),
    "1768000000.7": ("number", 1768000000000),
    "1.768e9": ("number", 1768000000000),
    "999999999999": ("number", 999999999999000),
    "1000000000000": ("number", 1000000000000),
    "-5.5": ("number", -6000),
    "0": ("number", 0),
    '"1768000000000"': ("digits", 1768000000000),
    '"001768000000"': ("digits", 1768000000000),
    '"2026"': ("digits", 2026000),
    '"2026-01"': ("iso", JAN_10 - 9 * 86_400_000),
    '"2026-01-10"': ("iso", JAN_10),
    '"2026-01-10 08:30"': ("iso", HALF_PAST_EIGHT),
    '"2026-01-10T08:30Z"': ("iso", HALF_PAST_EIGHT),
    '"2026-01-10T10:30+02:00"': ("iso", HALF_PAST_EIGHT),
    '"2026-01-10T08:30:00.5Z"': ("iso", HALF_PAST_EIGHT + 500),
    '"2026-01-10T08:00:01.2349999-00:30"': ("iso", HALF_PAST_EIGHT + 1234),
    '"Sat, 10 Jan 2026 08:30:00 GMT"': ("rfc", HALF_PAST_EIGHT),
    '"Mon, 10 Jan 2026 10:30:00 +0200"': ("rfc", HALF_PAST_EIGHT),
    '"9 Jan 2026 23:30:00 -0900"': ("rfc", HALF_PAST_EIGHT),
    **dict.fromkeys(
        ["1e30", "-1e17", "1e400", "9223372036854775807", f'"{"9" * 400}"'],
        ("out_of_range", None),
    ),
    **dict.fromkeys(["null", "true", "[1768000000]", "{}"], ("invalid", None)),
    **dict.fromkeys(
        map(
            json.dumps,
            [
                "",
                "NaN",
                "soon",
                "12:30",
                "-5",
                "1768000000.5",
                " 1768000000",
                "1768000000\n",
                "١٧٦٨",
            ],
        ),
        ("invalid", None),
    ),
    **dict.fromkeys(
        map(
            json.dumps,
            ["2026-13", "2026-02-30", "2026-1-5", "2026-01-10Z", "2026-01-10T25:00"],
        ),
        ("invalid", None),
    ),
    '"2026-01-10T08:30:60"': ("invalid", None),
    '"31 Apr 2026 08:30:00 GMT"': ("invalid", None),
    '"10 Jan 2026 08:30:00 EST"': ("invalid", None),
}


def read(spark, json_strings):
    parsed, value = with_json(
        make_df(spark, "text string", [(text,) for text in json_strings]), "text"
    )
    classified = parsed.withColumn("ms", epoch_ms(value)).withColumn(
        "form", classify_timestamp_format(value, col("ms"))
    )
    return {
        text: (fmt, ms)
        for text, fmt, ms in collect_tuples(classified, "text", "form", "ms")
    }


@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/St_Johns", "false")]
)
def test_parses_all_formats_regardless_of_time_zone_and_ansi_mode(spark, zone, ansi):
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert read(spark, TIMESTAMP_CASES) == TIMESTAMP_CASES


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**44), 2**47), st.integers(-1439, 1439)),
        min_size=30,
        max_size=100,
    )
)
def test_iso_and_rfc_timestamps_round_trip(spark, instants):
    expected = {}
    for ms, offset_minutes in instants:
        zone = timezone(timedelta(minutes=offset_minutes))
        dt = (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)).astimezone(
            zone
        )
        expected[json.dumps(dt.isoformat())] = ("iso", ms)
        expected[json.dumps(format_datetime(dt))] = ("rfc", ms // 1000 * 1000)
    assert read(spark, expected) == expected
