"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from paged_events.functions.expressions import ceil_div
from paged_events.operators.ordered import (
    group_sum,
    running_sum,
    with_running_aggregates,
)


def with_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add a 1-based ``rank`` by ascending ``value_col``, and ``ranked``, the group's non-null count.

    Ties get consecutive ranks. Nulls have rank 0 and aren't counted.
    """
    non_null = col(value_col).isNotNull().cast("int")
    return with_running_aggregates(
        df, keys, [value_col], rank=running_sum(non_null), ranked=group_sum(non_null)
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_ranks` output to the smallest value with at least ``percent``% of values at or below it."""
    return F.max(
        when(col("rank") == ceil_div(col("ranked") * percent, 100), col(value_col))
    )
