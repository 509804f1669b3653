"""Write a stream to a store with exactly-once semantics.

Spark replays a micro-batch that was in progress when a job stopped. To keep writes idempotent, each commit
records its batch id together with its rows, and batches that are already committed are skipped.
"""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from paged_events.session import is_local
from paged_events.storage.store import Store, Transaction

BatchWriter = Callable[[Transaction, DataFrame], None]

RunsReader = Callable[[], DataFrame]
"""Reads the runs table. Called for every micro-batch, so that a stream sees runs added after it started."""

_STATE_SETTINGS = {
    # RocksDB spills state that exceeds executor memory to disk, and changelog checkpointing uploads only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _StopRequested(Exception):
    """Raised to reject a batch that starts after `StreamJob.stop`, so that Spark replays it on restart."""


class StreamJob:
    """A running streaming query that writes to ``store`` through ``write_batch``, one commit per micro-batch.

    Its checkpoint (offsets and state) is kept in the store under ``name``, and a restart resumes from it.
    With a trigger interval in ``every``, such as ``"30 seconds"``, it keeps polling for files. Otherwise it
    processes the files available now and terminates.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        stream: DataFrame,
        write_batch: BatchWriter,
        *,
        output_mode: str = "append",
        every: str | None = None,
    ):
        self._store = store
        self._write = write_batch
        self._position = store.root / "streams" / name
        self._writing = threading.Lock()
        self._stopping = threading.Event()
        self._turned_away = False
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _default_state_settings(stream.sparkSession):
            self.query = (
                stream.writeStream.foreachBatch(self._commit_batch)
                .outputMode(output_mode)
                .option("checkpointLocation", self._position.uri)
                .trigger(**trigger)
                .start()
            )

    def wait(self) -> None:
        """Block until the query terminates, and raise its error if it failed."""
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if not self._turned_away:
                raise

    def catch_up(self) -> None:
        """Block until a job with a processing-time trigger has processed all files that have landed so far."""
        # The first call may return based on a file listing that started before the files landed.
        for _ in range(2):
            self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop gracefully: let the in-flight batch finish and reject any new ones."""
        self._stopping.set()
        with self._writing:
            self.query.stop()
        self.wait()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._stopping.is_set() or not self._writing.acquire(blocking=False):
            self._turned_away = True
            raise _StopRequested
        try:
            # Track batch ids per query id: a new checkpoint resets the batch ids and gets a new query id.
            query_id = json.loads((self._position / "metadata").read_text())["id"]
            last_batch_key = f"last_batch:{query_id}"
            if batch_id <= self._store.last_commit().properties.get(last_batch_key, -1):
                # Stateful operators only commit a batch's state once all its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self._store.transaction() as transaction:
                self._write(transaction, batch_df)
                transaction.commit.properties[last_batch_key] = batch_id
        finally:
            self._writing.release()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for the streaming state settings that the session leaves unset."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Every state partition is committed in every batch, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
