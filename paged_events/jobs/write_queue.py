"""Write queue processing. Each task holds one page of events and the corresponding checkpoint.

Tasks are processed as one batch, with the same result as applying them sequentially in ``task_id``
order: first-write-wins for each event ID, and last-write-wins for each chunk's checkpoint.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
)

from paged_events.functions.expressions import coalesce_zero
from paged_events.functions.json_values import with_json_validity
from paged_events.jobs.event_table import insert_events
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.plans.checkpoints import get_updated_checkpoints
from paged_events.schemas import CHECKPOINTS, CHUNK_KEY, WRITE_TASKS, Table
from paged_events.storage.scratch import materialize, scratch_table
from paged_events.storage.store import Store, Transaction

QUEUE_ORDER = ("task_id", "pos")

FAILED_TASKS = replace(WRITE_TASKS, name="failed_tasks")
REJECTED_ROWS = Table(
    "rejected_rows",
    QUEUE_ORDER,
    {
        "task_id": "bigint not null",
        "pos": "int not null",
        "feed_id": "bigint not null",
        "event_id": "string",
        "timestamp_ms": "bigint",
        "payload": "string",
    },
)


def drain_queue(store: Store, tasks: DataFrame) -> DataFrame:
    """Atomically commit the events and checkpoints of valid tasks, and quarantine invalid tasks in full.

    Return one row per task with its ``committed`` flag, ``offered`` and ``inserted`` row counts, and
    ``checkpoint_updated`` flag.
    """
    with store.transaction() as transaction, scratch_table(
        validate_tasks(tasks)
    ) as validated:
        inserted = write_validated_tasks(transaction, validated)
        return materialize(
            _summarize_task_outcomes(validated, inserted, transaction.read(CHECKPOINTS))
        )


def load_task_rows(store: Store, tasks: DataFrame) -> DataFrame:
    """Bulk load the tasks' events, quarantining individual invalid rows. Return the inserted events."""
    event = struct("event_id", "timestamp_ms", "payload")
    flagged_rows = _with_validity_flag(
        _explode_event_rows(tasks), array(event), "sound"
    )
    with store.transaction() as transaction, scratch_table(flagged_rows) as validated:
        transaction.upsert(
            REJECTED_ROWS, validated.where("not sound").drop("sound").distinct()
        )
        return insert_events(
            transaction, validated.where("sound").drop("sound"), QUEUE_ORDER
        )


def update_checkpoints(store: Store, updates: DataFrame) -> DataFrame:
    """Apply only the tasks' checkpoint updates. Return the updated checkpoints."""
    with store.transaction() as transaction:
        return transaction.upsert(
            CHECKPOINTS, get_updated_checkpoints(transaction.read(CHECKPOINTS), updates)
        )


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Add ``committed``: whether every row of the task meets the constraints of the event table."""
    validated = _with_validity_flag(tasks, col("event_rows"), "committed")
    return validated.withColumn("offered", size("event_rows").cast("bigint"))


def write_validated_tasks(transaction: Transaction, validated: DataFrame) -> DataFrame:
    """Write the tasks returned by `validate_tasks`. Return the inserted events."""
    valid_tasks = validated.where("committed")
    failed_tasks = validated.where("not committed").select(WRITE_TASKS.columns)
    transaction.upsert(FAILED_TASKS, deduplicate_by_key(failed_tasks, WRITE_TASKS))
    transaction.upsert(
        CHECKPOINTS, get_updated_checkpoints(transaction.read(CHECKPOINTS), valid_tasks)
    )
    return insert_events(transaction, _explode_event_rows(valid_tasks), QUEUE_ORDER)


def _with_validity_flag(df: DataFrame, events: Column, flag_col: str) -> DataFrame:
    has_required_fields = forall(
        events,
        lambda event: event.event_id.isNotNull() & event.timestamp_ms.isNotNull(),
    )
    return with_json_validity(df, events.payload, flag_col).withColumn(
        flag_col, col(flag_col) & has_required_fields
    )


def _explode_event_rows(tasks: DataFrame) -> DataFrame:
    exploded = tasks.select(
        "task_id", "feed_id", posexplode("event_rows").alias("pos", "row")
    )
    return exploded.select(*QUEUE_ORDER, "feed_id", "row.*")


def _summarize_task_outcomes(
    validated: DataFrame, inserted: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    inserted_counts = inserted.groupBy("task_id").agg(count("*").alias("inserted"))
    return (
        validated.select("task_id", *CHUNK_KEY, "committed", "offered")
        .join(
            checkpoints.select(*CHUNK_KEY, lit(True).alias("saved")).hint("rebalance"),
            list(CHUNK_KEY),
            "left",
        )
        .dropDuplicates(["task_id"])
        .join(inserted_counts, "task_id", "left")
        .select(
            "task_id",
            "committed",
            "offered",
            coalesce_zero("inserted"),
            (col("committed") & isnotnull("saved")).alias("checkpoint_updated"),
        )
    )
