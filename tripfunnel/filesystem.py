"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over matching paths in descending order, fetching each lazily from the JVM."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or ()
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def iter_directory(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the paths in a directory in arbitrary order, paginating to support large listings."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().toString()


def get_file_status(spark: SparkSession, path: str) -> dict:
    """Return the path, modification time, file count and size, used to detect changes."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    summary = filesystem.getContentSummary(hadoop_path)
    return {
        "path": status.getPath().toString(),
        "modified": status.getModificationTime(),
        "n_files": summary.getFileCount(),
        "n_bytes": summary.getLength(),
    }


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, failing if it exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
