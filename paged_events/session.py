"""Required Spark settings and the library's own configuration options."""

from pyspark.sql import SparkSession

_REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

GROUP_ROWS_SETTING = "spark.paged_events.groupRows"
BROADCAST_BYTES_SETTING = "spark.paged_events.broadcastBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results and skew handling. Idempotent."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a batch's IDs or their Bloom filter."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
