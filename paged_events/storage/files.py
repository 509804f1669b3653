"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        return sorted(status.getPath().getName() for status in self._children())

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file with ``content``. Fails if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to_new(self, target: Location) -> None:
        """Rename this file or directory to ``target``, failing if it already exists.

        If two writers race to rename a file to the same target, only one succeeds. HDFS guarantees this natively.
        On a local or mounted disk a rename would overwrite, so a hard link is used. Object stores give no guarantee.
        """
        if self.uri.startswith("file:") and self._file_system.isFile(self._path):
            os.link(self._path.toUri().getPath(), target._path.toUri().getPath())
            self.remove()
        elif target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths the caller has just created."""
        self._file_system.delete(self._path, True)

    def _children(self):
        return self._file_system.listStatus(self._path) if self.exists() else []
