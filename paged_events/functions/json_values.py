"""Strict JSON parsing and typed access to schemaless values, on top of Spark's VARIANT.

Feeds mix types freely and the difference matters: the id ``"7"`` is valid and the id ``7`` is not.
Spark's built-in accessors coerce between types, so each accessor here checks the JSON type first.

Spark's parser rejects some valid JSON (deep nesting, very long tokens) and is lossy for some (numbers
exceeding decimal precision, lone surrogates). Only those inputs fall back to `exact_json` in Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    exists,
    explode_outer,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    str_to_map,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paged_events.functions import exact_json
from paged_events.functions.expressions import let
from paged_events.session import configure

# Pickle this small module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(exact_json)

_LARGEST_EXACT_DOUBLE = 2.0**53

# Valid JSON shorter than this never exceeds the parser's limits.
_MIN_REJECTED_BYTES = 1000

# Matches numbers that the parser stores as doubles: those with an exponent or too many digits for a decimal.
_DOUBLE_PATTERN = r"[:,\[]\s*+-?([0-9](?:[0-9.]*+[eE][0-9+-]++|[0-9.]{38,}+))"

# Escape sequences for the high and low halves of a surrogate pair.
_HIGH_SURROGATE = r"\\u[dD][89abAB].."
_LOW_SURROGATE = r"\\u[dD][c-fC-F].."

# Only objects can be cast to this type, and the cast doesn't copy them.
_ANY_OBJECT = "struct<_:int>"

# Maps the prefix of each inferred SQL type to its scalar JSON type.
_SCALAR_TYPES = "STRI:string,BIGI:number,DECI:number,DOUB:number,BOOL:boolean,VOID:null"


@dataclass(frozen=True, eq=False)
class JsonValue:
    """The value at ``path`` in a VARIANT column. Accessors return null on a JSON type mismatch."""

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(self.variant, f"{self.path}.{key}")

    def string(self) -> Column:
        # String is the only JSON type that can be cast to binary.
        return self._converted("binary").cast("string")

    def unquoted(self) -> Column:
        """Return a string's content, or the JSON text of any other non-null value."""
        return self._converted("string")

    def number(self) -> Column:
        """Return a JSON number as a double."""
        return when(
            self.string().isNull() & ~self.unquoted().isin("true", "false"),
            self._converted("double"),
        )

    def floored(self) -> Column:
        """Return the floor of a JSON number as an exact bigint, or null on 64-bit overflow."""
        decimal_floor = floor(self._converted("decimal(38,18)")).try_cast("bigint")
        return let(
            self.number(),
            lambda number: when(
                F.abs(number) < _LARGEST_EXACT_DOUBLE, floor(number)
            ).when(number.isNotNull(), decimal_floor),
        )

    def whole_number(self) -> Column:
        """Return a JSON number as a bigint if it has no fractional part."""
        is_integer = (self._converted("double") % 1 == 0) & ~self.unquoted().rlike(
            r"^-?[0-9]+\.[0-9]*[1-9]\z"
        )
        return when(is_integer, self.floored())

    def elements(self, sql_type: str = "variant") -> Column:
        """Return an array's elements cast to ``sql_type``, with null where the cast fails."""
        return self._converted(f"array<{sql_type}>")

    def length(self) -> Column:
        """Return the number of elements in an array."""
        return array_size(self.elements(_ANY_OBJECT))

    def members(self) -> Column:
        return self._converted("map<string,variant>")

    def is_object(self) -> Column:
        return self._converted(_ANY_OBJECT).isNotNull()

    def is_truthy(self) -> Column:
        """Return false for a missing value, null, false, 0 or the empty string, and true otherwise."""
        return coalesce(
            self.string() != "",
            self._converted("double") != 0,
            self.unquoted().isNotNull(),
        )

    def type_name(self) -> Column:
        """Return the JSON type (object, array, string, number, boolean or null), or SQL null for a missing value."""
        scalar = try_element_at(
            str_to_map(lit(_SCALAR_TYPES)), schema_of_variant(self.alone()).substr(1, 4)
        )
        return (
            when(self.is_object(), "object")
            .when(self.length().isNotNull(), "array")
            .otherwise(scalar)
        )

    def text(self) -> Column:
        """Serialize the value as compact JSON with sorted keys."""
        return to_json(self.alone())

    def alone(self) -> Column:
        """Extract the value as a standalone VARIANT."""
        return self.variant if self.path == "$" else self._converted("variant")

    def _converted(self, sql_type: str) -> Column:
        return try_variant_get(self.variant, self.path, sql_type)


class ParserCheck(NamedTuple):
    """Flags for input that Spark's parser rejected or altered. The checks are cheap and may give false positives."""

    refused: Column
    alters_strings: Column
    alters_values: Column


def with_json(
    df: DataFrame,
    text: Column | str,
    name: str = "_json",
    **extra_cols: Callable[[ParserCheck], Column],
) -> tuple[DataFrame, JsonValue]:
    """Parse ``text`` once per row into the column ``name``, which is null for invalid JSON.

    Returns the DataFrame and the parsed value. Duplicate keys keep their last value. Valid JSON that Spark
    rejects is truncated by `exact_json.tamed`. Callers that need lossless values downstream can compute
    them as ``extra_cols`` in the same Python round trip.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed_df, json_value = with_native_json(df, text, name)
    rejected = json_value.variant.isNull() & (octet_length(text) >= _MIN_REJECTED_BYTES)
    alters_strings = rejected | has_lone_surrogate(text)
    check = ParserCheck(
        rejected, alters_strings, alters_strings | _has_inexact_double(text)
    )
    truncated = apply_python_fallback(exact_json.tamed, when(rejected, text), "string")
    fallback_df = parsed_df.withColumns(
        {"_tamed": truncated} | {col: func(check) for col, func in extra_cols.items()}
    )
    resolved = when(isnull("_tamed"), array(name)).otherwise(
        _parse_strict(F.col("_tamed"))
    )
    return (
        fallback_df.withColumn(name, explode_outer(resolved)).drop("_tamed"),
        json_value,
    )


def with_native_json(
    df: DataFrame, text: Column | str, name: str = "_json"
) -> tuple[DataFrame, JsonValue]:
    """Parse like `with_json` but without the Python fallback, so JSON exceeding the parser's limits is also null.

    The column uses a generator because Spark would inline a plain expression into every filter on it.
    """
    configure(df.sparkSession)
    parsed = explode_outer(
        _parse_strict(F.col(text) if isinstance(text, str) else text)
    )
    return df.withColumn(name, parsed), parsed_json(name)


def parsed_json(name: str) -> JsonValue:
    """Return the parsed value in a column created by `with_json`."""
    return JsonValue(F.col(name), "$[0]")


def apply_python_fallback(func: Callable, input_col: Column, sql_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to the non-null values of a sparse column. A ValueError produces null."""
    result_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(result_type)

    def try_apply(value):
        try:
            return func(value)
        except ValueError:
            return None

    def python_fallback_udf(values: pa.Array) -> pa.Array:
        if values.null_count == len(values):
            return pa.nulls(len(values), arrow_type)
        return pa.array(
            [
                None if value is None else try_apply(value)
                for value in values.to_pylist()
            ],
            arrow_type,
        )

    return arrow_udf(python_fallback_udf, result_type)(input_col)


def with_json_validity(df: DataFrame, texts: Column, name: str) -> DataFrame:
    """Add a non-null boolean column ``name`` that is true if every element of ``texts`` is exactly one JSON value."""
    configure(df.sparkSession)
    rejected = F.filter(texts, lambda text: size(_parse_strict(text)) == 0)
    is_valid = apply_python_fallback(
        lambda values: all(map(exact_json.is_json, values)),
        when(size(name) > 0, F.col(name)),
        "boolean",
    )
    return df.withColumn(name, explode_outer(array(rejected))).withColumn(
        name, coalesce(is_valid, lit(True))
    )


def has_lone_surrogate(text: Column) -> Column:
    """Check whether JSON text may contain a lone surrogate, which the parser replaces with a question mark."""
    pattern = rf"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|{_LOW_SURROGATE}(?<![^\\]{_HIGH_SURROGATE}{_LOW_SURROGATE})"
    return text.contains("\\u") & text.rlike(pattern)


def _has_inexact_double(text: Column) -> Column:
    """Check whether any number loses precision in a round trip through double. Most, such as 1.768e9, don't."""

    def significand(number: Column) -> Column:
        return btrim(regexp_replace(number, r"\.|[eE].*", ""), lit("0"))

    doubles = regexp_extract_all(text, lit(_DOUBLE_PATTERN))
    return exists(
        doubles,
        lambda x: significand(x) != significand(x.try_cast("double").cast("string")),
    )


def _parse_strict(text: Column) -> Column:
    """Return an array containing the VARIANT ``[value, sentinel]`` for valid JSON, or an empty array otherwise.

    Spark's parser stops after the first value, so it reads ``404 not found`` as a number. An appended sentinel
    forces it to consume the whole input. The sentinel is the text's hash, which the text can't contain.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
