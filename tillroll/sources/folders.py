"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class AppendOnlyFolder:
    """A folder on cluster storage whose existing contents are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        folder = self._at(subfolder)
        if not self._fs.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(folder)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the rest."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file that appears whole or not at all. Raises if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        temp_dir = self._at(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
