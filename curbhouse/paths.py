"""The few file operations that DataFrames lack, on any file system that Spark can reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the Hadoop file system that its scheme names, such as HDFS, S3 or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """The bytes in this file or below this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """The names in this folder, sorted; none if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """The greatest name in this folder, without fetching the others from the JVM."""
        entries = self._entries()
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a new file. An existing one is an error and is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to_free_name(self, target: SharedPath) -> bool:
        """Rename this file unless the target exists, and tell whether that happened."""
        self._files.mkdirs(target._path.getParent())
        return not target.exists() and self._files.rename(self._path, target._path)

    def create_temporary_folder(self) -> None:
        """Make this folder, which must be new, and have it removed when the application ends."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def _entries(self) -> Sequence:
        """Unlike a plain listing, a glob is sorted, and is empty for a missing folder."""
        return self._files.globStatus(self._path.suffix("/*"))
