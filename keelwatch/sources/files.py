"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import posixpath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a summary or a marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system. Skip the rename if ``new_path`` already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    fs.mkdirs(_path(spark, posixpath.dirname(new_path) or "."))
    destination = _path(spark, new_path)
    if not (fs.exists(destination) or fs.rename(source, destination)):
        raise OSError(f"could not move {path} to {new_path}")


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time, which determines its read order in file streams."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


class ManagedFolder:
    """A directory created and owned by this run. A run may only delete directories that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
