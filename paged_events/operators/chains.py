"""Traverse chains of linked rows of any length."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode_outer,
    struct,
)

from paged_events.session import get_max_group_rows
from paged_events.storage.scratch import IterationMaterializer, materialize


def walk_chains(starts: DataFrame, links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from each group's start node, as ``keys``, ``node`` and a zero-based ``hop``.

    ``links`` has one row per group and bigint ``node``, whose ``next_node`` is a node in the same group or
    null. ``starts`` has at most one ``node`` per group. Traversal stops before revisiting a node.
    ``links`` is read several times, so it should be materialized.

    Groups within the row limit are traversed in a single task. Larger groups are distributed across the cluster.
    """
    keys = list(keys)
    starts = starts.select(*keys, "node")
    links = links.select(*keys, "node", "next_node")
    hot_keys = (
        links.groupBy(keys)
        .count()
        .where(col("count") > get_max_group_rows(links.sparkSession))
        .select(keys)
    )
    if hot_keys.isEmpty():
        return _walk_within_tasks(starts, links, keys)
    hot_keys = materialize(hot_keys)
    small_walks = _walk_within_tasks(
        starts, links.join(hot_keys, keys, "left_anti"), keys
    )
    large_walks = _walk_by_pointer_jumping(
        starts.join(hot_keys, keys, "left_semi"),
        links.join(hot_keys, keys, "left_semi"),
        keys,
    )
    return small_walks.unionByName(large_walks)


def _walk_within_tasks(
    starts: DataFrame, links: DataFrame, keys: list[str]
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def build_paths(start_nodes: pa.Array, groups: pa.Array) -> pa.Array:
        def traverse(node, successors):
            while node in successors:
                yield node
                node = successors.pop(node)

        walks = [
            list(
                traverse(
                    start_node,
                    {link["node"]: link["next_node"] for link in group.as_py()},
                )
            )
            for start_node, group in zip(start_nodes.to_pylist(), groups, strict=True)
        ]
        return pa.array(walks, pa.list_(pa.int64()))

    groups = (
        links.groupBy(keys)
        .agg(collect_list(struct("node", "next_node")).alias("links"))
        .join(starts, keys)
    )
    walks = groups.select(
        *keys, posexplode_outer(build_paths("node", "links")).alias("hop", "node")
    )
    return walks.select(*keys, "node", col("hop").cast("bigint"))


def _walk_by_pointer_jumping(
    starts: DataFrame, links: DataFrame, keys: list[str]
) -> DataFrame:
    """Traverse chains by pointer jumping. Each iteration doubles the visited prefix and the jump length."""
    node_key = [*keys, "node"]
    jumps = links.where(col("next_node").isNotNull()).withColumnRenamed(
        "next_node", "target"
    )
    visited = starts.withColumn("hop", lit(0).cast("bigint"))
    jump_length = 1
    visited_writer = IterationMaterializer()
    jumps_writer = IterationMaterializer()
    while True:
        reached = visited.join(jumps, node_key).select(
            *keys, col("target").alias("node"), (col("hop") + jump_length).alias("hop")
        )
        visited = visited_writer.write(
            visited.unionByName(reached)
            .groupBy(node_key)
            .agg(F.min("hop").alias("hop"))
        )
        jump_length *= 2
        if visited.where(col("hop") == jump_length - 1).isEmpty():
            return visited
        midpoints = jumps.select(
            *keys, col("node").alias("origin"), col("target").alias("node")
        )
        doubled_jumps = midpoints.join(jumps, node_key).select(
            *keys, col("origin").alias("node"), "target"
        )
        jumps = jumps_writer.write(doubled_jumps)
