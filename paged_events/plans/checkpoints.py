"""Diff and reconcile saved checkpoints against the current plan, and compute resume points for a restart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    least,
    lit,
    try_subtract,
    when,
)

from paged_events.functions.cursors import encode_time_cursor, with_cursor_fields
from paged_events.functions.expressions import MAX_LONG, coalesce_zero
from paged_events.operators.keyed import join_summary, last_per_key
from paged_events.plans.chunks import (
    PLAN_SETTINGS,
    is_planned,
    plan_chunks,
    planned_bounds,
)
from paged_events.plans.settings import valid_ingest_runs
from paged_events.schemas import CHECKPOINT_STATE, CHUNK_KEY, COMPLETED, RUNNING


def diff_checkpoints_against_plan(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Report how each valid ingest run's checkpoints differ from its plan and whether a restart resets them."""
    settings = valid_ingest_runs(runs).select("run_id", *PLAN_SETTINGS)
    start, end = planned_bounds()
    matches_plan = is_planned() & (col("start_ms") == start) & (col("end_ms") == end)
    saved_counts = (
        checkpoints.join(settings, "run_id")
        .groupBy("run_id")
        .agg(
            count("*").alias("saved_chunks"),
            count_if(matches_plan).alias("matching"),
            count_if(~is_planned()).alias("surplus"),
        )
    )
    diff = settings.join(saved_counts, "run_id", "left").select(
        "run_id",
        col("partition_count").cast("bigint").alias("planned_chunks"),
        coalesce_zero("saved_chunks"),
        (
            col("partition_count")
            - coalesce_zero("matching")
            + coalesce_zero("surplus")
        ).alias("differing_chunks"),
    )
    diff_status = (
        when(col("saved_chunks") == 0, "fresh")
        .when(col("saved_chunks") != col("planned_chunks"), "count_changed")
        .when(col("differing_chunks") > 0, "bounds_changed")
        .otherwise("unchanged")
    )
    return diff.withColumns(
        {"verdict": diff_status, "will_reset": diff_status == "count_changed"}
    )


def reconcile_checkpoints(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the initial checkpoint table for a restart, with each row's ``origin``: kept, reset or created.

    A run is reset if its partition count changed. Otherwise it keeps its saved bounds,
    because its cursors are only valid within them.
    """
    saved_counts = checkpoints.groupBy("run_id").count()
    reset_runs = (
        valid_ingest_runs(runs)
        .join(saved_counts, "run_id")
        .where(col("count") != col("partition_count"))
        .select("run_id", lit("reset").alias("origin"))
    )
    retained = join_summary(checkpoints, reset_runs, ["run_id"], "left_anti")
    missing_chunks = (
        plan_chunks(runs)
        .drop("start_token")
        .join(retained, list(CHUNK_KEY), "left_anti")
    )
    new_checkpoints = join_summary(
        missing_chunks, reset_runs, ["run_id"], "left"
    ).withColumns(
        {
            "fetched_count": lit(0),
            "inserted_count": lit(0),
            "status": lit(RUNNING),
            "updated_at": current_timestamp(),
            "origin": coalesce("origin", lit("created")),
        }
    )
    return retained.withColumn("origin", lit("kept")).unionByName(
        new_checkpoints, allowMissingColumns=True
    )


def get_updated_checkpoints(checkpoints: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the checkpoints changed by ``updates``, each with the state from its highest ``task_id``.

    The entire state is overwritten, including with nulls, and the bounds are preserved. No checkpoints
    are inserted, and updates at or below the last applied ``task_id`` are ignored.
    """
    latest_updates = last_per_key(
        updates.select(*CHUNK_KEY, *CHECKPOINT_STATE, "task_id"), CHUNK_KEY, ["task_id"]
    )
    existing = checkpoints.select(
        *CHUNK_KEY, "start_ms", "end_ms", col("task_id").alias("applied_id")
    )
    return (
        existing.join(latest_updates, list(CHUNK_KEY))
        .where(isnull("applied_id") | (col("applied_id") < col("task_id")))
        .drop("applied_id")
        .withColumn("updated_at", current_timestamp())
    )


def filter_unfinished(checkpoints: DataFrame) -> DataFrame:
    """Return the chunks to process on restart, including failed chunks, which are retried."""
    return checkpoints.where(col("status") != COMPLETED)


def with_resume_points(checkpoints: DataFrame) -> DataFrame:
    """Return unfinished chunks with ``resume_cursor``, ``resume_ts``, ``fallback_cursor`` and ``remaining_ms``.

    The fallback cursor is used when the source rejects the saved cursor as expired.
    """
    unfinished = filter_unfinished(checkpoints).withColumn(
        "resume_cursor", coalesce("next_cursor", encode_time_cursor(col("end_ms")))
    )
    position = greatest(least(coalesce("cursor_ts", "last_ts"), "end_ms"), "start_ms")
    return with_cursor_fields(unfinished, "resume_cursor").select(
        *unfinished.columns,
        col("cursor_ts").alias("resume_ts"),
        encode_time_cursor(col("last_ts")).alias("fallback_cursor"),
        coalesce(try_subtract(position, "start_ms"), lit(MAX_LONG)).alias(
            "remaining_ms"
        ),
    )
