"""Read responses that another client saved as individual JSON files.

The layout is ``feed_id=7/run_id=12/chunk_no=3/41.json``, where the file name is the ``page_seq``.
Files may be compressed, as in ``41.json.gz``. Filters on feed, run or chunk use partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from paged_events.session import configure

_FILE_SCHEMA = "value string, feed_id bigint, run_id bigint, chunk_no int"
_FILE_OPTIONS = {"wholetext": "true", "pathGlobFilter": "[0-9]*.json{,.gz,.bz2}"}

# By default, a stream ignores files over a week older than the newest. Raise the limit to keep late-arriving files.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as landed pages. ``request_cursor`` is null because the files don't record it."""
    return _as_pages(
        configure(spark).read.load(path, "text", _FILE_SCHEMA, **_FILE_OPTIONS)
    )


def stream_page_files(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of `read_page_files`. A file must be fully written before it appears under its final name."""
    options = {**_FILE_OPTIONS, **NO_AGE_LIMIT, "maxFilesPerTrigger": files_per_batch}
    return _as_pages(
        configure(spark).readStream.load(path, "text", _FILE_SCHEMA, **options)
    )


def _as_pages(files: DataFrame) -> DataFrame:
    return files.select(
        "run_id",
        "chunk_no",
        regexp_extract("_metadata.file_name", "^[0-9]+", 0)
        .cast("bigint")
        .alias("page_seq"),
        "feed_id",
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(None).cast("string").alias("request_cursor"),
        col("value").alias("body"),
    )
