"""Read and write bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark supports bucketing only through its catalog, so each call registers an external table and then drops it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Small Parquet pages let point lookups skip nearly all of a file.
_PAGE_ROWS = 512


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per task and bucket. ``df`` should be partitioned by ``key`` to match the buckets."""
    options = {
        "path": path,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.enable.dictionary": False,
    }
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", **options
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"paged_events_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
