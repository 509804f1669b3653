"""Resolve and validate the effective settings of each run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    when,
)

# Run modes.
INGEST = "ingest"
EXPLORE = "explore"

# Defaults for unset run settings. The default page size is also the maximum that sources support.
DEFAULT_PARTITION_COUNT = 8
MAX_BATCH_SIZE = 5000
DEFAULT_MIN_TIMESTAMP_MS = 1766700000000
DEFAULT_MAX_TIMESTAMP_MS = 1769900000000


def resolve_settings(runs: DataFrame) -> DataFrame:
    """Fill in defaults, apply limits, and add ``error``: bad_mode, bad_range, or null if the run is valid."""
    settings = runs.withColumns(
        {
            "run_mode": coalesce(nullif("run_mode", lit("")), lit(INGEST)),
            "partition_count": greatest(
                coalesce("partition_count", lit(DEFAULT_PARTITION_COUNT)), lit(1)
            ),
            "batch_size": greatest(least("batch_size", lit(MAX_BATCH_SIZE)), lit(1)),
            "min_timestamp_ms": coalesce(
                "min_timestamp_ms", lit(DEFAULT_MIN_TIMESTAMP_MS)
            ),
            "max_timestamp_ms": coalesce(
                "max_timestamp_ms", lit(DEFAULT_MAX_TIMESTAMP_MS)
            ),
            "auto_submit": coalesce("auto_submit", lit(False)),
        }
    )
    bad_mode = ~col("run_mode").isin(INGEST, EXPLORE)
    bad_range = col("min_timestamp_ms") >= col("max_timestamp_ms")
    return settings.withColumn(
        "error", when(bad_mode, "bad_mode").when(bad_range, "bad_range")
    )


def valid_ingest_runs(runs: DataFrame) -> DataFrame:
    """Return the effective settings of the ingest runs that pass validation."""
    return (
        resolve_settings(runs)
        .where(isnull("error") & (col("run_mode") == INGEST))
        .drop("error")
    )
