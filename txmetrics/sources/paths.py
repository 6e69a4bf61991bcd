"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark treats them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


class StoragePath:
    """A file or directory on any file system accessible through the session's Hadoop config."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        # Looking up the fully qualified class name takes one JVM call instead of one per package.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.isFile(self._path)

    def file_size(self) -> int:
        return self._storage.getFileStatus(self._path).getLen()

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system (the `file` scheme)."""
        return self._storage.getUri().getScheme() == "file"

    def mounted_path(self) -> str:
        """Return the absolute local path. Only meaningful if `is_mounted` is true."""
        return self._storage.makeQualified(self._path).toUri().getPath()

    def holds_files(self) -> bool:
        """Return whether the path contains a file at any depth, including marker or hidden files."""
        return self.exists() and self._storage.listFiles(self._path, True).hasNext()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match the glob `pattern`."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in `matches`, or None, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = StoragePath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}.tmp"
        )
        stream = self._storage.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: "StoragePath") -> None:
        if not self._storage.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        self._storage.delete(self._path, True)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        glob = StoragePath(self._spark, f"{escape_glob(self._location)}/{pattern}")
        return self._storage.globStatus(glob._path) or ()
