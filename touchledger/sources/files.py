"""Small control files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the session's Hadoop file system, such as HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(self._child(name)) or not self._fs.rename(
            temp_path, self._child(name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class UniqueFolder(Folder):
    """A folder under ``parent`` with a newly generated random name, so it only holds data from this run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(UniqueFolder):
    """A new, randomly named folder under ``parent``. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "touchledger-")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
