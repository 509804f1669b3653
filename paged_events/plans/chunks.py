"""Split a run's time range into equal-width chunks."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from paged_events.functions.cursors import encode_time_cursor
from paged_events.functions.expressions import exclusive_end
from paged_events.operators.ranges import join_as_of, flatten_overlapping_ranges
from paged_events.plans.settings import valid_ingest_runs

PLAN_SETTINGS = ("min_timestamp_ms", "max_timestamp_ms", "partition_count")

_CHUNKS_PER_BLOCK = 1 << 16


def chunk_start(
    first_ms: Column, last_ms: Column, count: Column, chunk_no: Column
) -> Column:
    """Return a chunk's start when ``first_ms`` to ``last_ms`` (inclusive) is split into ``count`` chunks.

    A chunk ends where the next one starts; ``chunk_no == count`` gives the end of the last chunk. The
    width is a double so that the bounds match those in checkpoints saved by other clients.
    """
    width = (last_ms.cast("double") - first_ms) / count
    clamped_start = least(
        greatest(floor(first_ms + width * chunk_no), first_ms), last_ms
    )
    return (
        when(chunk_no <= 0, first_ms)
        .when(chunk_no >= count, exclusive_end(last_ms))
        .otherwise(clamped_start)
    )


def chunk_no_for_timestamp(
    first_ms: Column, last_ms: Column, count: Column, timestamp_ms: Column
) -> Column:
    """Return the chunk number for an in-range timestamp: the last chunk that starts at or before it."""

    def starts_at_or_before(chunk_no: Column) -> Column:
        return (chunk_no < count) & (
            chunk_start(first_ms, last_ms, count, chunk_no) <= timestamp_ms
        )

    fraction = try_divide(
        timestamp_ms.cast("double") - first_ms, last_ms.cast("double") - first_ms
    )
    estimate = floor(fraction * count)
    # The estimate can be wrong at chunk boundaries and among empty chunks; fall back to binary search there.
    search_result = aggregate(
        expr("transform(sequence(30, 0), bit -> shiftleft(1, bit))"),
        lit(0),
        lambda acc, step: when(starts_at_or_before(acc + step), acc + step).otherwise(
            acc
        ),
    )
    return when(
        starts_at_or_before(estimate) & ~starts_at_or_before(estimate + 1),
        estimate.cast("int"),
    ).otherwise(search_result)


def is_planned() -> Column:
    """Check whether a row's ``chunk_no`` is in the plan defined by its `PLAN_SETTINGS`."""
    return (col("chunk_no") >= 0) & (col("chunk_no") < col("partition_count"))


@cache
def planned_bounds() -> tuple[Column, Column]:
    """Return the start and end of a row's chunk, computed from its ``chunk_no`` and `PLAN_SETTINGS`."""
    settings = [col(name) for name in PLAN_SETTINGS]
    chunk_no = col("chunk_no").cast("bigint")
    return chunk_start(*settings, chunk_no), chunk_start(*settings, chunk_no + 1)


def plan_chunks(runs: DataFrame) -> DataFrame:
    """Generate the chunks of all valid ingest runs, each with its initial cursor in ``start_token``."""
    start, end = planned_bounds()
    last_no = col("partition_count") - 1
    settings = valid_ingest_runs(runs).select("run_id", *PLAN_SETTINGS)
    # A run's chunk count is unbounded, so generate chunk numbers in blocks distributed across tasks.
    blocks = settings.withColumn(
        "first_no", explode(sequence(lit(0), last_no, lit(_CHUNKS_PER_BLOCK)))
    )
    repartitioned = blocks.repartition(
        runs.sparkSession.sparkContext.defaultParallelism, "run_id", "first_no"
    )
    block_end = col("first_no") + least(
        last_no - col("first_no"), lit(_CHUNKS_PER_BLOCK - 1)
    )
    numbered = repartitioned.withColumn(
        "chunk_no", explode(sequence("first_no", block_end))
    )
    chunks = numbered.select(
        "run_id", "chunk_no", start.alias("start_ms"), end.alias("end_ms")
    )
    return chunks.withColumn("start_token", encode_time_cursor(col("end_ms")))


def with_planned_bounds(
    df: DataFrame, runs: DataFrame, *, keep_unplanned: bool = False
) -> DataFrame:
    """Add the ``start_ms`` and ``end_ms`` of each row's chunk.

    Rows of unplanned chunks are dropped, or get null bounds if ``keep_unplanned`` is set.
    The bounds are computed from the run's settings, so the join needs only one row per run.
    """
    start, end = planned_bounds()
    settings = valid_ingest_runs(runs).select("run_id", *PLAN_SETTINGS)
    if keep_unplanned:
        joined = df.join(settings, "run_id", "left")
        start = when(is_planned(), start)
        end = when(is_planned(), end)
    else:
        joined = df.join(settings, "run_id").where(is_planned())
    return joined.select(*df.columns, start.alias("start_ms"), end.alias("end_ms"))


def get_run_ranges(runs: DataFrame) -> DataFrame:
    """Return the valid ingest runs with their full time range as the half-open interval ``[start_ms, end_ms)``."""
    return valid_ingest_runs(runs).withColumns(
        {
            "start_ms": col("min_timestamp_ms"),
            "end_ms": exclusive_end(col("max_timestamp_ms")),
        }
    )


def assign_to_chunks(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` and ``chunk_no`` that cover each event's feed and timestamp, or nulls if none do.

    Where runs overlap, the most recently started run takes precedence.
    """
    priority = struct("started_at", "run_id", *PLAN_SETTINGS)
    joined = join_as_of(
        events,
        flatten_overlapping_ranges(get_run_ranges(runs), ["feed_id"], priority),
        ["feed_id"],
        "timestamp_ms",
    )
    chunk_no = chunk_no_for_timestamp(
        *(col("claim")[name] for name in PLAN_SETTINGS), col("timestamp_ms")
    )
    return joined.select(
        *events.columns,
        "claim.run_id",
        when(isnotnull("claim"), chunk_no).alias("chunk_no")
    )
