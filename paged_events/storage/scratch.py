"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paged_events.session import is_local
from paged_events.storage.files import Location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="paged-events-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so that repeated reads don't recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which gives accurate size statistics and allows column pruning."""
    return _write_and_read_back(
        rows, new_scratch_folder(rows.sparkSession, "pass"), rows.sparkSession
    )


class IterationMaterializer:
    """Materializes each iteration of a loop as a table, which is deleted once the next one is written.

    A checkpoint would retain Spark's size estimate, which every self-join squares. After about
    twenty iterations, just multiplying those estimates stalls the planner.
    """

    def __init__(self):
        self._folder: Location | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, Location(
            rows.sparkSession, new_scratch_folder(rows.sparkSession, "pass")
        )
        materialized = _write_and_read_back(rows, self._folder.uri, rows.sparkSession)
        if previous_folder:
            previous_folder.remove()
        return materialized


@contextmanager
def scratch_table(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Stage a wide DataFrame as Parquet for the duration of the block, so that each read can prune columns.

    Pass ``reader`` to read it back in another session. This moves a stateful stream's micro-batch out of
    its own session, where adaptive query execution, and therefore skew join handling, is disabled.
    """
    spark = reader or rows.sparkSession
    folder = Location(spark, new_scratch_folder(spark, "scratch"))
    try:
        yield _write_and_read_back(rows, folder.uri, spark)
    finally:
        folder.remove()


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession
) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", False).parquet(folder)
    return reader.read.schema(rows.schema).parquet(folder)
