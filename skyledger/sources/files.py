"""File utilities for any file system Spark is configured to use: HDFS, an object store or local disk."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_of(self._path, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if ``name`` already exists."""
        temp_path = self._path_of(self._path, f".{uuid4().hex}")
        target_path = self._path_of(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def create_folder(self, name: str, write_func: Callable[[str], object]) -> None:
        """Create a subdirectory atomically if absent: call ``write_func`` on a hidden path, then rename it."""
        temp_path = self._path_of(self._path, f"_{uuid4().hex}")
        target_path = self._path_of(self._path, name)
        if not self.holds(name):
            write_func(temp_path.toString())
            if self.holds(name) or not self._fs.rename(temp_path, target_path):
                raise FileExistsError(target_path.toString())

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits, and return its path."""
        temp_dir = self._path_of(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
