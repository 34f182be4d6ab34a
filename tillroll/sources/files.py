"""Helpers for small files and folders on any Hadoop file system configured in Spark."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_stat(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None for a folder or a missing path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder and return whether it succeeded."""
    fs, hadoop_path = get_filesystem_and_path(spark, source)
    return fs.rename(hadoop_path, get_filesystem_and_path(spark, target)[1])
