"""File utilities that resolve the file system from the path's scheme."""

from __future__ import annotations

import os
import uuid
from contextlib import suppress
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from ratebreaker.session import PARQUET_TIMESTAMP_CONF, session_settings

# File systems with atomic directory renames. Object stores copy file by file instead.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")


class Location:
    """A file or directory, accessed through the same Hadoop client that Spark uses for I/O."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._hadoop_path)

    def is_local(self) -> bool:
        """Return whether this path is on a local disk or mount."""
        return self._file_system.getUri().getScheme() == "file"

    def moves_atomically(self) -> bool:
        """Return whether the file system supports atomic directory renames."""
        return self._file_system.getUri().getScheme() in _ATOMIC_SCHEMES

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._entries(pattern))

    def folders_holding(self, entry: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain `entry`."""
        return sorted(
            status.getPath().getParent().getName()
            for status in self._entries(f"*/{entry}")
        )

    def count(self, pattern: str = "*") -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._entries(pattern))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_parquet(
        self, df: DataFrame, *partition_by: str, **options: object
    ) -> None:
        """Append `df` to this directory as Parquet files, preserving existing files."""
        has_timestamps = any(
            isinstance(field.dataType, TimestampType) for field in df.schema
        )
        with session_settings(
            df.sparkSession, PARQUET_TIMESTAMP_CONF if has_timestamps else {}
        ):
            writer = df.write.mode("append").options(**options)
            writer.partitionBy(*partition_by).parquet(self.path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file, raising `FileExistsError` if it already exists.

        Only one concurrent writer succeeds. This is not guaranteed on object stores or on mounts
        without hard links.
        """
        parent = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent}/.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._take_place_of(temp_file):
            raise FileExistsError(self.path)

    def _take_place_of(self, temp_file: Location) -> bool:
        try:
            # A local rename would overwrite a concurrent writer's file, so try a hard link first.
            if self.is_local():
                with suppress(OSError):
                    os.link(
                        *(
                            file._hadoop_path.toUri().getPath()
                            for file in (temp_file, self)
                        )
                    )
                    return True
            rename = self._file_system.rename
            return not self.exists() and rename(
                temp_file._hadoop_path, self._hadoop_path
            )
        finally:
            self._file_system.delete(temp_file._hadoop_path, False)

    def _entries(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []


class ManagedFolder(Location):
    """A directory with a unique random name, making it the only kind that is safe to delete."""

    def __init__(self, parent: Location, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)

    def move(self, src_path: str, dst_path: str) -> None:
        """Move a file or subdirectory. Both paths are relative to this directory."""
        src, dst = self / src_path, self / dst_path
        if not self._file_system.rename(src._hadoop_path, dst._hadoop_path):
            raise OSError(f"could not move {src.path} to {dst.path}")

    def remove(self, child: str | None = None) -> None:
        """Recursively delete this directory, or only `child` if given."""
        target = self / child if child else self
        self._file_system.delete(target._hadoop_path, True)
