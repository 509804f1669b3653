"""Skew-tolerant helpers for selecting and joining one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, min_by, octet_length, struct

from paged_events.schemas import Table
from paged_events.session import get_broadcast_threshold

# Estimated size of a row in a broadcast hash table, excluding string data.
ROW_BYTES = 64


def measure_for_broadcast(df: DataFrame) -> tuple[int, bool]:
    """Return the row count of a narrow DataFrame and whether it is small enough to broadcast."""
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    )
    count, size_bytes = df.agg(
        F.count("*"), F.sum(sum(string_sizes, lit(ROW_BYTES)))
    ).first()
    return count, (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


def deduplicate_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate on the key of ``table``, assuming rows with the same key are identical."""
    return df.dropDuplicates(list(table.key))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, with any additional per-key aggregates.

    This uses an aggregation, so each task emits one row per key regardless of skew.
    """
    first_row = min_by(_non_key_struct(df, keys), struct(*order_by))
    return _select_row_per_key(df, keys, first_row, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. See `first_per_key`."""
    last_row = max_by(_non_key_struct(df, keys), struct(*order_by))
    return _select_row_per_key(df, keys, last_row, extra_aggs)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which an aggregate on the join key doesn't. The rebalance hint adds that shuffle. Spark still
    broadcasts the summary if it is small at runtime.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(row_agg.alias("_picked"), *extra_aggs)
        .select("*", "_picked.*")
        .drop("_picked")
    )
