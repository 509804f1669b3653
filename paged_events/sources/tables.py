"""Read the service's tables from a directory that stores each one as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from paged_events import schemas
from paged_events.schemas import Table
from paged_events.session import get_broadcast_threshold, configure
from paged_events.storage.files import Location
from paged_events.storage.store import Commit, Store, read_table

# Spark doesn't create input splits much smaller than this, however expensive their rows are to parse.
_MIN_SPLIT_BYTES = 8 << 20


class Tables:
    """Reads the tables in ``base_path``, each a Parquet file or directory, using their declared schemas.

    The path may also be a store root. Tables in the store are then read from a consistent snapshot:
    the latest commit at the time this object was created.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = configure(spark)
        self.folder = str(base_path).rstrip("/")
        self._stored = Store(spark, self.folder).last_commit()

    def path(self, table: Table) -> str:
        """Return the path where external producers write the table's files."""
        return f"{self.folder}/{table.name}.parquet"

    def folders(self, table: Table) -> list[str]:
        """Return the paths the table is read from."""
        return self._source(table).folders_of(table)

    def exists(self, table: Table) -> bool:
        return (
            bool(self._stored.folders_of(table))
            or Location(self.spark, self.path(table)).exists()
        )

    def size_bytes(self, table: Table) -> int:
        return sum(
            Location(self.spark, path).size_bytes() for path in self.folders(table)
        )

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self._source(table), table)

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Like `read`, but repartition across all cores if the table is too small to give each an input split."""
        parallelism = self.spark.sparkContext.defaultParallelism
        df = self.read(table)
        is_small = self.size_bytes(table) < min(
            parallelism * _MIN_SPLIT_BYTES, get_broadcast_threshold(self.spark)
        )
        return df.repartition(parallelism) if is_small else df

    def open_store(self, root: str, *tables: Table) -> Store:
        """Open the store at ``root``, seeding any of ``tables`` that it lacks from this source."""
        store = Store(self.spark, root)
        existing_tables = store.last_commit().folders
        missing_tables = [
            table
            for table in tables
            if table.name not in existing_tables and self.exists(table)
        ]
        if missing_tables:
            with store.transaction() as transaction:
                for table in missing_tables:
                    transaction.adopt(table, self._source(table))
        return store

    def _source(self, table: Table) -> Commit:
        return (
            self._stored
            if self._stored.folders_of(table)
            else Commit(folders={table.name: [self.path(table)]})
        )

    @property
    def runs(self) -> DataFrame:
        return self.read(schemas.RUNS)

    @property
    def pages(self) -> DataFrame:
        return self.read_for_parsing(schemas.PAGES)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)

    @property
    def checkpoints(self) -> DataFrame:
        return self.read(schemas.CHECKPOINTS)

    @property
    def write_tasks(self) -> DataFrame:
        return self.read_for_parsing(schemas.WRITE_TASKS)

    @property
    def reports(self) -> DataFrame:
        return self.read(schemas.REPORTS)

    @property
    def requests(self) -> DataFrame:
        return self.read(schemas.REQUESTS)

    @property
    def logs(self) -> DataFrame:
        return self.read_for_parsing(schemas.LOGS)

    @property
    def probes(self) -> DataFrame:
        return self.read(schemas.PROBES)
