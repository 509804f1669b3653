"""Normalize event timestamps from every format that feeds use to epoch milliseconds.

Dates are validated by regex and then computed from their fields. Spark's casts are far more
lenient (``12:30`` is parsed as 12:30 today) and depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    floor,
    lit,
    octet_length,
    regexp_extract,
    rpad,
    split,
    substring_index,
    unix_date,
    when,
)

from paged_events.functions.expressions import MIN_LONG, floor_div, let
from paged_events.functions.json_values import JsonValue

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Numeric timestamps below this value are epoch seconds; all others are epoch milliseconds.
EPOCH_MS_THRESHOLD = 1_000_000_000_000

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_DIGITS = r"^[0-9]+\z"
_ISO_CLOCK = rf"[T ]{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})?"
ISO_DATE = rf"[0-9]{{4}}-[0-9]{{2}}(?:-[0-9]{{2}}(?:{_ISO_CLOCK})?)?"
RFC_DATE = (
    rf"(?:[A-Za-z]{{3}}, )?[0-9]{{1,2}} (?:{'|'.join(_MONTHS)}) [0-9]{{4}}"
    rf" {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND} (?:GMT|[+-]{_HOUR}{_MINUTE_OR_SECOND})"
)
_ISO_DATE = rf"^{ISO_DATE}\z"
_RFC_DATE = rf"^{RFC_DATE}\z"


def epoch_ms(value: JsonValue) -> Column:
    """Convert a JSON number, digit string, ISO 8601 date or RFC 2822 date to epoch milliseconds.

    Returns null for any other input, for invalid dates, and on 64-bit overflow.
    """
    return let(
        value.unquoted(),
        lambda text: when(text.rlike(_DIGITS), let(text.cast("double"), _number_ms))
        .when(text.rlike(_ISO_DATE), _iso_date_ms(text))
        .otherwise(coalesce(rfc_date_ms(text), let(value.number(), _number_ms))),
    )


def classify_timestamp_format(value: JsonValue, timestamp_ms: Column) -> Column:
    """Classify ``value``, given its `epoch_ms` result, as number, digits, iso, rfc, out_of_range or invalid."""
    text = value.string()
    numeric_format = when(value.number().isNotNull(), "number").when(
        text.rlike(_DIGITS), "digits"
    )
    parsed_format = coalesce(
        numeric_format, when(text.rlike(_ISO_DATE), "iso"), lit("rfc")
    )
    return (
        when(timestamp_ms.isNotNull(), parsed_format)
        .when(numeric_format.isNotNull(), "out_of_range")
        .otherwise("invalid")
    )


def rfc_date_ms(text: Column) -> Column:
    """Parse a date like ``Sat, 10 Jan 2026 08:30:00 GMT`` to epoch ms, or null. The weekday isn't validated."""

    def to_epoch_ms(fields: Column) -> Column:
        day, month_name, year, hour, minute, second, zone = (
            fields[index] for index in range(7)
        )
        month = find_in_set(month_name, lit(",".join(_MONTHS))).cast("string")
        offset_ms = when(zone == "GMT", 0).otherwise(_offset_ms(zone))
        time_ms = _clock_ms(hour, minute) + second.cast("int") * 1000
        return _midnight_ms(concat_ws("-", year, month, day)) + time_ms - offset_ms

    return when(
        text.rlike(_RFC_DATE),
        let(split(substring_index(text, ", ", -1), "[ :]"), to_epoch_ms),
    )


def event_day(timestamp_ms: Column) -> Column:
    """Return the UTC day as the number of days since the epoch."""
    return floor_div(timestamp_ms, DAY_MS)


def _number_ms(number: Column) -> Column:
    seconds_as_ms = floor(number) * 1000.0
    return when(
        number < EPOCH_MS_THRESHOLD,
        when(seconds_as_ms >= float(MIN_LONG), seconds_as_ms.cast("bigint")),
    ).when(number < -float(MIN_LONG), floor(number))


def _iso_date_ms(text: Column) -> Column:
    """Parse a date like ``2026-01-10T08:30:00.250+05:30`` to epoch ms. Fields before the fraction are fixed-width."""
    seconds = when(text.substr(17, 1) == ":", text.substr(18, 2).cast("int")).otherwise(
        0
    )
    fraction_ms = rpad(
        regexp_extract(text.substr(20, 4), r"^\.([0-9]+)", 1), 3, "0"
    ).cast("int")
    offset_ms = when(
        text.substr(-6, 1).isin("+", "-"), _offset_ms(text.substr(-6, 6))
    ).otherwise(0)
    time_ms = (
        _clock_ms(text.substr(12, 2), text.substr(15, 2))
        + seconds * 1000
        + fraction_ms
        - offset_ms
    )
    return _midnight_ms(text.substr(1, 10)) + when(
        octet_length(text) > 10, time_ms
    ).otherwise(0)


def _midnight_ms(date_text: Column) -> Column:
    return unix_date(date_text.try_cast("date")).cast("bigint") * DAY_MS


def _clock_ms(hour: Column, minute: Column) -> Column:
    return hour.cast("int") * HOUR_MS + minute.cast("int") * MINUTE_MS


def _offset_ms(zone: Column) -> Column:
    """Convert a UTC offset such as ``+0530`` or ``-05:30`` to milliseconds."""
    return when(zone.startswith("-"), -1).otherwise(1) * _clock_ms(
        zone.substr(2, 2), zone.substr(-2, 2)
    )
