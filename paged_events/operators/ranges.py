"""As-of joins and range aggregations that avoid comparing every timestamp with every range.

Ranges have the columns ``start_ms`` (inclusive) and ``end_ms`` (exclusive). A range join keyed on
the feed would compare all events of a hot feed with all its ranges. These operators union and
sort points and bounds instead, so their cost scales with the sum of the input sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from paged_events.functions.expressions import ceil_div, floor_div
from paged_events.operators.keyed import join_summary
from paged_events.operators.ordered import (
    forward_fill,
    row_no,
    running_sum,
    with_running_aggregates,
)
from paged_events.storage.scratch import materialize


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the nearest ``right`` row at or before its ``order_col`` value.

    With ``forward``, match at or after it instead. ``right`` must be unique by ``keys`` and ``order_col``.
    ``left`` is scanned more than once and is not materialized, so it should be file-backed.
    """
    values = struct(*(name for name in right.columns if name not in (*keys, order_col)))
    tagged_right = right.select(
        *keys,
        order_col,
        lit(1 if forward else -1).alias("_turn"),
        values.alias("_mark"),
    )
    # The order of tied rows doesn't matter. The hash is only a salt that lets a skewed value be split.
    tagged_left = left.withColumns({"_turn": lit(0), "_spread": F.hash(*left.columns)})
    filled = with_running_aggregates(
        tagged_left.unionByName(materialize(tagged_right), allowMissingColumns=True),
        keys,
        [order_col, "_turn", "_spread"],
        descending=forward,
        rereadable=True,
        _nearest=forward_fill(col("_mark")),
    )
    return filled.where(col("_turn") == 0).select(*left.columns, "_nearest.*")


def sum_within_ranges(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """For each distinct range, sum the named measures over the points whose ``timestamp_ms`` it contains.

    Ranges may overlap. Each sum is the running total at the range's end minus the total at its start.
    """
    bounds = ranges.select(
        *keys,
        struct(*ranges.columns).alias("_range"),
        posexplode(array("start_ms", greatest("start_ms", "end_ms"))).alias(
            "_turn", "timestamp_ms"
        ),
        *(lit(0).alias(f"_{name}") for name in measures),
    )
    point_values = points.select(
        *keys,
        "timestamp_ms",
        lit(2).alias("_turn"),
        *(expr.alias(f"_{name}") for name, expr in measures.items()),
    )
    totals = with_running_aggregates(
        bounds.unionByName(point_values, allowMissingColumns=True),
        keys,
        ["timestamp_ms", "_turn"],
        **{name: running_sum(col(f"_{name}")) for name in measures},
    )
    sign = when(col("_turn") == 0, -1).otherwise(1)
    return (
        totals.where(col("_range").isNotNull())
        .groupBy("_range")
        .agg(*(F.sum(sign * col(name)).alias(name) for name in measures))
        .select("_range.*", *measures)
    )


def flatten_overlapping_ranges(
    ranges: DataFrame, keys: Sequence[str], priority: Column
) -> DataFrame:
    """Flatten overlapping ranges into boundary rows for `join_as_of`: ``keys``, ``timestamp_ms`` and ``claim``.

    From each boundary to the next, ``claim`` is the highest ``priority`` among the covering ranges, or
    null if there are none. Ranges must be non-empty, and each must have a unique priority.

    Bounds are indexed in sort order, and each range is decomposed into the few segment tree nodes
    that cover its index interval. Each bound then only needs to look up its ancestor nodes.
    """
    bounds = ranges.select(
        *keys,
        priority.alias("claim"),
        explode(array("start_ms", "end_ms")).alias("timestamp_ms"),
    )
    numbered = with_running_aggregates(bounds, keys, ["timestamp_ms"], place=row_no())
    node_key = [*keys, "width", "node"]

    start_node = ceil_div(col("first"), col("width"))
    end_node = floor_div(col("beyond"), col("width"))
    edge_nodes = array(
        when(start_node % 2 == 1, start_node), when(end_node % 2 == 1, end_node - 1)
    )
    node_priorities = (
        numbered.groupBy(*keys, "claim")
        .agg(F.min("place").alias("first"), F.max("place").alias("beyond"))
        .withColumn("width", explode(_powers_of_two_through(col("beyond"))))
        .where(start_node < end_node)
        .withColumn("node", explode(array_compact(edge_nodes)))
        .groupBy(*node_key)
        .agg(F.max("claim").alias("claim"))
    )
    ancestor_nodes = (
        numbered.drop("claim")
        .withColumn("width", explode(_powers_of_two_through(col("place"))))
        .withColumn("node", floor_div(col("place"), col("width")))
    )
    # When bounds share a timestamp, use the last: it reflects every range that starts or ends there.
    return (
        join_summary(ancestor_nodes, node_priorities, node_key, "left")
        .groupBy(*keys, "timestamp_ms")
        .agg(F.max(struct("place", "claim"))["claim"].alias("claim"))
    )


def _powers_of_two_through(limit: Column) -> Column:
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("bigint"))
