"""Run history derived from the service's JSON logs."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    lit,
    max_by,
    try_element_at,
    when,
)

from paged_events.functions.json_values import with_json
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.schemas import LOGS

# Minimum numeric log level for each severity.
WARNING_LEVEL = 40
ERROR_LEVEL = 50

# Maps each state transition message to the resulting run state.
STATE_AFTER_MESSAGE = {
    "run started": "running",
    "stop requested": "stopped",
    "run complete": "complete",
    "run failed": "failed",
}


def summarize_run_logs(logs: DataFrame) -> DataFrame:
    """Return each run's log line counts by severity, start count and last logged state."""
    parsed_logs, log_entry = with_json(logs, "log_line")
    state_by_message = create_map(
        *map(lit, chain.from_iterable(STATE_AFTER_MESSAGE.items()))
    )
    lines = parsed_logs.select(
        "log_id",
        "run_id",
        log_entry.is_object().alias("is_object"),
        log_entry["level"].number().alias("level"),
        try_element_at(state_by_message, log_entry["msg"].string()).alias("state"),
    )
    level = col("level")
    last_state = max_by("state", when(isnotnull("state"), col("log_id")))
    return (
        deduplicate_by_key(lines, LOGS)
        .groupBy("run_id")
        .agg(
            count("*").alias("line_count"),
            count_if(~col("is_object")).alias("bad_lines"),
            count_if((level >= WARNING_LEVEL) & (level < ERROR_LEVEL)).alias(
                "warning_count"
            ),
            count_if(level >= ERROR_LEVEL).alias("error_count"),
            count_if(col("state") == "running").alias("start_count"),
            coalesce(last_state, lit("unknown")).alias("state"),
        )
    )
