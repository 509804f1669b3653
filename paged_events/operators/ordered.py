"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when one feed or chunk holds a
large share of a table. `with_running_aggregates` gives the same results, but splits large groups into
blocks at sampled boundaries. The window runs per block, and each result is then merged with an aggregate
of the preceding blocks. Sampling affects only the partitioning, never the results.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from paged_events.functions.expressions import let
from paged_events.session import get_max_group_rows, get_shuffle_partitions
from paged_events.storage.scratch import materialize

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
_BLOCK = "_block"
_TIE_BREAK = "_tie_break"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` from the first row of a group to ``frame_end``. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    """Combines the result for the other blocks with the result within a row's own block."""
    frame_end: int = Window.currentRow


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda others, own: coalesce(others + own, others, own)
    )


def row_no() -> RunningAggregate:
    """Return the one-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> RunningAggregate:
    """Return the group total on every row of the group."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


def running_min(value: Column) -> RunningAggregate:
    """Return the cumulative minimum, including the current row."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column) -> RunningAggregate:
    """Return the cumulative maximum, excluding the current row."""
    return RunningAggregate(value, F.max, greatest, -1)


def forward_fill(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, _last_non_null, _coalesce_local_first)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null, _coalesce_local_first, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    rereadable: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggs``, partitioned by ``keys`` (which must be non-null) and ordered by ``order_by``.

    The input is read more than once, so it is materialized first; ties in ``order_by`` are broken in
    an arbitrary but fixed order. Set ``rereadable`` to skip materialization when the input is read
    directly from files and no result depends on the order of ties.
    """
    input_cols = df.columns
    if not rereadable:
        df = materialize(df.withColumn(_TIE_BREAK, monotonically_increasing_id()))
        order_by = [*order_by, _TIE_BREAK]

    boundaries = _sample_block_boundaries(df, keys, order_by)
    if boundaries is None:
        window = _build_window(keys, order_by, descending)
        return df.select(
            *input_cols,
            *(
                _aggregate_over_window(window, agg).alias(name)
                for name, agg in aggs.items()
            ),
        )

    blocked_df = df.withColumn(_BLOCK, boundaries.block)
    # Safe to broadcast: at most two rows per boundary, and the shuffle partition count bounds the boundary count.
    offsets = _compute_block_offsets(
        blocked_df.where(boundaries.in_large_group), keys, order_by, descending, aggs
    )
    window = _build_window([*keys, _BLOCK], order_by, descending)
    partials = blocked_df.withColumns(
        {name: _aggregate_over_window(window, agg) for name, agg in aggs.items()}
    )
    merged_cols = (
        agg.merge(col(f"_carried_{name}"), col(name)).alias(name)
        for name, agg in aggs.items()
    )
    return partials.join(broadcast(offsets), [*keys, _BLOCK], "left").select(
        *input_cols, *merged_cols
    )


class _BlockBoundaries(NamedTuple):
    """Block assignment expressions: ``block`` increases with the sort order in large groups and is 0 elsewhere."""

    in_large_group: Column
    block: Column


def _sample_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _BlockBoundaries | None:
    """Sample boundaries that split large groups into roughly task-sized blocks. Return None if no split is needed."""
    spark = df.sparkSession
    row_count = df.count()
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    rows_per_block = max(
        get_max_group_rows(spark) if keys else 1, row_count // max_blocks
    )
    if row_count <= rows_per_block:
        return None

    dtypes = dict(df.dtypes)
    sort_key = struct(
        *(
            (unix_micros(name) if dtypes[name] == "timestamp" else col(name)).alias(
                name
            )
            for name in [*keys, *order_by]
        )
    )
    group_hash = xxhash64(lit(0), *keys)
    stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
    # The sample has about stride * max_blocks rows, regardless of the input size.
    sample = df.select(group_hash.alias("group"), sort_key.alias("position")).sample(
        stride / rows_per_block, seed=0
    )
    numbered = sample.withColumn(
        "no", row_number().over(Window.partitionBy("group").orderBy("position"))
    )
    boundaries = (
        numbered.where(col("no") % stride == 0)
        .orderBy("position")
        .limit(2 * max_blocks)
        .collect()
    )
    if not boundaries:
        return None

    key_type = sample.schema["position"].dataType.toNullable()
    boundary_keys = from_json(
        lit(json.dumps([row.position.asDict() for row in boundaries])),
        ArrayType(key_type),
    )
    block_index = let(
        sort_key.cast(key_type),
        lambda own: _count_at_or_below(boundary_keys, len(boundaries), own),
    )
    in_large_group = group_hash.isin({row.group for row in boundaries})
    return _BlockBoundaries(
        in_large_group, coalesce(when(in_large_group, block_index), lit(0))
    )


def _count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in a constant ascending array using binary search."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def _compute_block_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """For each block of a large group, compute the other blocks' contribution to each aggregate."""

    def summarize_block(agg: RunningAggregate) -> Column:
        if agg.aggregate is not _last_non_null:
            return agg.aggregate(agg.value)
        last_by = min_by if descending else max_by
        return last_by(agg.value, when(agg.value.isNotNull(), struct(*order_by)))

    def compute_offset(name: str, agg: RunningAggregate) -> Column:
        frame_end = agg.frame_end if agg.frame_end == Window.unboundedFollowing else -1
        frame = _build_window(keys, [_BLOCK], descending).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return agg.aggregate(col(name)).over(frame).alias(f"_carried_{name}")

    return (
        df.groupBy(*keys, _BLOCK)
        .agg(*(summarize_block(agg).alias(name) for name, agg in aggs.items()))
        .select(
            *keys, _BLOCK, *(compute_offset(name, agg) for name, agg in aggs.items())
        )
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, order_by)
    )


def _aggregate_over_window(window: WindowSpec, agg: RunningAggregate) -> Column:
    return agg.aggregate(agg.value).over(
        window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _coalesce_local_first(others: Column, own: Column) -> Column:
    return coalesce(own, others)
