"""Parquet file streaming sources, and replay of stored tables as file streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from paged_events.schemas import Table
from paged_events.session import configure
from paged_events.sources.page_files import NO_AGE_LIMIT
from paged_events.sources.tables import Tables
from paged_events.storage.files import Location
from paged_events.storage.scratch import new_scratch_folder
from paged_events.streaming.runner import StreamJob

_MIN_BATCHES = 3
_BYTES_PER_CORE = 128 << 20
_UNLIMITED_FILES_PER_BATCH = 2**31 - 1


def read_landing(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the files that land in ``folder``, oldest first, with at most ``files_per_batch`` per micro-batch."""
    return (
        configure(spark)
        .readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .options(**NO_AGE_LIMIT)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class Replay:
    """Replays a stored table as a ``stream`` of several micro-batches, to backfill a job with history.

    The table is split by ``time_col`` into time slices of about one input split per core, which land one at
    a time. A job therefore receives its batches in time order, regardless of file layout. No rows are shuffled.
    """

    def __init__(self, tables: Tables, table: Table, time_col: str):
        scratch = Location(
            tables.spark, new_scratch_folder(tables.spark, f"replayed-{table.name}")
        )
        self._slices = _write_slices(tables, table, time_col, scratch / "waiting")
        self._landing = scratch / "landed"
        self._landing.make_folder()
        self.stream = read_landing(
            tables.spark, self._landing.uri, table, _UNLIMITED_FILES_PER_BATCH
        )

    def land_next(self) -> bool:
        """Move the next slice into the landing folder. Return False if there was none left."""
        if not self._slices:
            return False
        self._slices.pop(0).rename_to_new(self._landing / f"left-{len(self._slices)}")
        return True


def backfill(start_job: Callable[..., StreamJob], *replays: Replay) -> None:
    """Run a job until all replays are exhausted, landing the next slices only once it has caught up."""
    job = start_job(*(replay.stream for replay in replays), every="0 seconds")
    try:
        while sum(replay.land_next() for replay in replays):
            job.catch_up()
    finally:
        job.stop()


def _write_slices(
    tables: Tables, table: Table, time_col: str, folder: Location
) -> list[Location]:
    num_cores = tables.spark.sparkContext.defaultParallelism
    num_slices = max(
        _MIN_BATCHES,
        math.ceil(tables.size_bytes(table) / (num_cores * _BYTES_PER_CORE)),
    )
    quantiles = percentile_approx(
        unix_micros(time_col), [i / num_slices for i in range(1, num_slices)]
    )
    boundaries = lit(tables.read(table).agg(quantiles).first()[0] or [0])
    slice_index = size(
        F.filter(boundaries, lambda boundary: boundary < unix_micros(time_col))
    )
    sliced = tables.read_for_parsing(table).withColumn("slice", slice_index)
    sliced.write.parquet(folder.uri, partitionBy="slice")
    return [
        slice_folder
        for i in range(num_slices)
        if (slice_folder := folder / f"slice={i}").exists()
    ]
