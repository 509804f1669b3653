"""General helpers for writing column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    least,
    lit,
    transform,
    unix_micros,
)

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark doesn't eliminate common subexpressions inside array functions or pushed-down filters, so an
    expensive expression would otherwise be re-evaluated for every reference.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards positive infinity."""
    return call_function("div", dividend, lit(divisor)) + (dividend % divisor > 0).cast(
        "int"
    )


def exclusive_end(inclusive_end: Column) -> Column:
    """Convert an inclusive upper bound to an exclusive one, capped at ``MAX_LONG`` to avoid overflow."""
    return least(inclusive_end, lit(MAX_LONG - 1)) + 1


def coalesce_zero(col_name: str) -> Column:
    """Replace nulls in a count column, such as those from an outer join or an empty sum, with 0."""
    return coalesce(col_name, lit(0)).alias(col_name)


def is_one_of(col_name: str, values: Sequence[int]) -> Column:
    """Build a SQL IN predicate. Unlike ``isin``, this avoids a JVM call for each of thousands of values."""
    return (
        expr(f"{col_name} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
