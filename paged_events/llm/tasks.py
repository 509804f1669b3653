"""Spark utilities for corpus operators: size-limited Arrow batches, intermediate tables and size-aware joins."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paged_events.operators.keyed import ROW_BYTES
from paged_events.session import get_broadcast_threshold, configure
from paged_events.storage.files import Location
from paged_events.storage.scratch import (
    materialize_as_table,
    new_scratch_folder,
    scratch_table,
)

_SPARK_CONF = {
    # Limit Python worker memory, since NumPy needs tens of bytes per byte of text.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Partial aggregates depend on batch boundaries. If a retry's output differs, Spark must not mix the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

# Approximate ratio of a nested row's size in a broadcast hash table to its size as JSON.
_BYTES_PER_JSON_BYTE = 4

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()

Columns = list
"""The columns of an output batch: Arrow arrays, NumPy arrays or lists."""


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators require and distribute this library to the executors. Idempotent."""
    for name, value in _SPARK_CONF.items():
        spark.conf.set(name, value)
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)
    return configure(spark)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches, skipping empty batches."""
    configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def replace_columns(
    df: DataFrame, input_cols: list[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Replace ``input_cols`` with the output of ``func``. Other columns pass through unless their names conflict."""
    output_schema = StructType.fromDDL(schema)
    passthrough = df.drop(*input_cols, *output_schema.names).schema
    passthrough_idx, input_idx = (
        [df.columns.index(name) for name in names]
        for names in (passthrough.names, input_cols)
    )

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        return [
            *map(batch.column, passthrough_idx),
            *func(*map(batch.column, input_idx)),
        ]

    # Rename columns to their positions, since Spark would parse a dotted name as a nested field path.
    return map_batches(
        df.toDF(*map(str, range(len(df.columns)))),
        transform_batch,
        StructType([*passthrough, *output_schema]),
    )


class ScratchSpace(ExitStack):
    """Context manager for a job's intermediate tables, which are stored in the shared folder and deleted on exit.

    A materialized table survives executor loss, so its upstream shuffle files are released as soon as it is written.
    """

    def table(self, df: DataFrame) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(scratch_table(df))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that is retained after the context exits."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return materialize_as_table(df)


def join_results(
    docs: DataFrame, results: DataFrame, how: str, join_key: str = "doc_id"
) -> DataFrame:
    """Join a materialized ``results`` table to the documents using null-safe key equality.

    The results are broadcast if their estimated size is within the session's threshold, to avoid shuffling text.
    Otherwise a sort-merge join is used. In both cases, row order is stable across task retries.
    Non-key columns in ``results`` replace columns of the same name in ``docs``.
    """
    size_bytes = results.agg(
        F.sum(ROW_BYTES + _BYTES_PER_JSON_BYTE * octet_length(to_json(struct("*"))))
    ).first()[0]
    can_broadcast = (size_bytes or 0) <= get_broadcast_threshold(docs.sparkSession)
    renamed = results.withColumnRenamed(join_key, "_found_in").hint(
        "broadcast" if can_broadcast else "merge"
    )
    docs = docs.drop(*(name for name in results.columns if name != join_key))
    return docs.join(
        renamed, docs[join_key].eqNullSafe(renamed["_found_in"]), how
    ).drop(renamed["_found_in"])


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _distribute_library(spark: SparkSession) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return  # Imported from an archive that was already distributed at job submission.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{new_scratch_folder(spark, package.name)}.zip")
    target.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.uri)
