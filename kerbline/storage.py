"""Directory operations on Spark's configured file system: HDFS, an object store or local disk."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.path = self._root.toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total bytes stored at or below this path, which may be a glob pattern."""
        statuses = self._fs.globStatus(self._root) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def make(self, name: str = ".") -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class ManagedTempDir(Folder):
    """A directory with a newly generated unique name. No other ``Folder`` supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
