"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small commit file, created last, lists the folders
that make up each table as of that commit. If a job stops before then, the previous commit stays current,
which keeps events consistent with their checkpoints. A store supports one writer at a time, and all
of its commit files must be retained.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, struct
from pyspark.sql.types import StructType

from paged_events.schemas import Table
from paged_events.session import configure
from paged_events.storage.files import Location

MOST_REVISIONS = 32

_REVISION = "_revision"

_log = logging.getLogger(__name__)


@dataclass
class Commit:
    """The content of a commit file."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    """Data folders by table name."""
    revised: list[str] = field(default_factory=list)
    """Merge-on-read tables, in which a later folder may supersede rows of an earlier one."""
    properties: dict[str, int] = field(default_factory=dict)
    """Metadata carried forward until a later commit changes it, such as a stream's last committed batch id."""
    counts: dict[str, int] = field(default_factory=dict)
    """Metrics reported by the job that made this commit, such as the number of events inserted."""

    def folders_of(self, table: Table) -> list[str]:
        """Return the table's data folders, oldest first, or an empty list if it was never written."""
        return self.folders.get(table.name, [])


class Store:
    """The tables under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Location(spark, root)
        self._commits = self.root / "commits"
        self._known_number = 0

    def last_commit(self) -> Commit:
        commit_no = self._last_number()
        return self._load(commit_no) if commit_no else Commit()

    def history(self) -> Iterator[Commit]:
        """Iterate over all commits, oldest first."""
        return map(self._load, range(1, self._last_number() + 1))

    def read(self, table: Table) -> DataFrame:
        """Read the latest snapshot of the table. Later commits don't affect the returned DataFrame."""
        return read_table(self.spark, self.last_commit(), table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction whose writes are committed atomically if the block exits without an error."""
        transaction = Transaction(self)
        yield transaction
        self._save(transaction.commit)
        _log.info(
            "commit %d in %s %s",
            transaction.commit.number,
            self.root.uri,
            transaction.commit.counts or "",
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders orphaned by replaced versions and aborted jobs, for the owner's retention policy."""
        referenced = set(self.last_commit().folders_of(table))
        table_root = self.root / table.name
        return [
            path
            for name in table_root.child_names()
            if (path := f"{table_root.uri}/{name}") not in referenced
        ]

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search from the last known one. Numbering has no gaps."""
        commit_no, step = self._known_number, 1
        while self._commit_file(commit_no + step).exists():
            commit_no, step = commit_no + step, 2 * step
        while step := step // 2:
            if self._commit_file(commit_no + step).exists():
                commit_no += step
        self._known_number = commit_no
        return commit_no

    def _commit_file(self, commit_no: int) -> Location:
        return self._commits / f"{commit_no:010d}.json"

    def _save(self, commit: Commit) -> None:
        """Write the commit file. Paths under the root are made relative so that the store can be moved or copied."""
        content = asdict(commit) | {
            "folders": _replace_path_prefix(commit.folders, f"{self.root.uri}/", "./")
        }
        temp_file = self.root / f"_commit-{uuid.uuid4().hex}.json"
        temp_file.write_text(json.dumps(content, indent=1))
        self._commits.make_folder()
        temp_file.rename_to_new(self._commit_file(commit.number))

    def _load(self, commit_no: int) -> Commit:
        content = json.loads(self._commit_file(commit_no).read_text())
        return Commit(
            **content
            | {
                "folders": _replace_path_prefix(
                    content["folders"], "./", f"{self.root.uri}/"
                )
            }
        )


class Transaction:
    """The writes of a single commit. Every write returns its rows, read back from the new files."""

    def __init__(self, store: Store):
        self.store = store
        self.commit = store.last_commit()
        self.commit.number += 1
        self.commit.counts = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return read_table(self.store.spark, self.commit, table)

    def adopt(self, table: Table, source: Commit) -> None:
        """Create ``table`` as a shallow clone of the one in ``source``. The files are shared and never modified."""
        if self.commit.folders_of(table):
            raise ValueError(f"{table.name} already exists in {self.store.root.uri}")
        self.commit.folders[table.name] = [
            Location(self.store.spark, path).uri for path in source.folders_of(table)
        ]
        if table.name in source.revised:
            self.commit.revised.append(table.name)

    def append(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows. Columns outside the table schema are kept only in the files and the returned DataFrame."""
        missing = [name for name in table.columns if name not in df.columns]
        if missing:
            raise ValueError(f"rows for {table.name} lack the columns {missing}")
        folder = f"{self.store.root.uri}/{table.name}/{self.commit.number:010d}-{uuid.uuid4().hex}"
        df.write.parquet(folder, partitionBy=partition_by)
        self.commit.folders.setdefault(table.name, []).append(folder)
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert rows, superseding any existing rows with the same key.

        The other rows are rewritten only by periodic compaction, which limits the number of folders merged on read.
        """
        if len(self.commit.folders_of(table)) >= MOST_REVISIONS:
            self.replace(table, self.read(table))
        if self.commit.folders_of(table) and table.name not in self.commit.revised:
            self.commit.revised.append(table.name)
        versioned = df.withColumn(_REVISION, lit(len(self.commit.folders_of(table))))
        return self.append(table, versioned).drop(_REVISION)

    def replace(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        self.commit.folders[table.name] = []
        self.commit.revised = [
            name for name in self.commit.revised if name != table.name
        ]
        return self.append(table, df, partition_by)


def read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read Parquet ``folders`` recursively, without partition discovery. An empty list gives an empty DataFrame."""
    if not folders:
        return (
            spark.range(0)
            .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def read_table(spark: SparkSession, commit: Commit, table: Table) -> DataFrame:
    """Read the table as of ``commit``, resolving upserts to the latest revision per key."""
    folders = commit.folders_of(table)
    if table.name not in commit.revised:
        return read_folders(spark, folders, table.ddl)
    versions = read_folders(spark, folders, f"{table.ddl}, {_REVISION} int")
    values = struct(*(name for name in table.columns if name not in table.key))
    latest_values = max_by(values, coalesce(_REVISION, lit(0))).alias("newest")
    return (
        versions.groupBy(*table.key)
        .agg(latest_values)
        .select(*table.key, "newest.*")
        .select(*table.columns)
    )


def _replace_path_prefix(
    folders: dict[str, list[str]], old: str, new: str
) -> dict[str, list[str]]:
    return {
        name: [
            new + path.removeprefix(old) if path.startswith(old) else path
            for path in paths
        ]
        for name, paths in folders.items()
    }
