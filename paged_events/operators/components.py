"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from paged_events.operators.keyed import join_summary
from paged_events.storage.scratch import IterationMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Relink bigint edges (``node``, ``parent``), where ``parent < node``, to each component's minimum node.

    The result has one row per connected node, excluding the minimum nodes. The number of iterations
    is logarithmic in the component size.
    """
    large_star_writer = IterationMaterializer()
    small_star_writer = IterationMaterializer()
    edges = small_star_writer.write(
        _merge_within_batches(edges.select("node", "parent").distinct()).distinct()
    )
    while not _is_star_forest(edges):
        edges = small_star_writer.write(
            _small_star(large_star_writer.write(_large_star(edges)))
        )
    return edges


def _merge_within_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch to reduce the number of iterations without a shuffle."""

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(parents: dict[int, int], node: int) -> int:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents: dict[int, int] = {}
            for edge in zip(
                batch["node"].to_pylist(), batch["parent"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted(
                    find_root(parents, endpoint) for endpoint in edge
                )
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), [find_root(parents, node) for node in parents]],
                schema=batch.schema,
            )

    # Sort so that a task retried after executor loss reads the same batches and produces the same edges.
    return edges.sortWithinPartitions("parent", "node").mapInArrow(
        merge_components, edges.schema
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("parent").alias("node"), col("node").alias("parent"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(F.min("parent").alias("least"), count("*").alias("degree"))
    return node_stats.where(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node of its neighbourhood."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined = join_summary(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_summary(edges, min_parents, ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )
