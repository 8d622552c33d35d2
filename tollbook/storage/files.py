"""File utilities built on the Hadoop FileSystem API, so they support every URI scheme Spark can read."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tollbook.functions.utc import EPOCH


@dataclass(frozen=True)
class FileEntry:
    """A file or directory. ``url_path`` is its URL-encoded path without the scheme and host."""

    name: str
    path: str
    url_path: str
    modified_at: datetime


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URL-encoded path without the scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> bool:
    """Create a directory if it doesn't exist, and return whether it was created."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, entry: FileEntry, folder: str) -> None:
    fs, source_path = get_fs_and_path(spark, entry.path)
    if not fs.rename(source_path, get_fs_and_path(spark, f"{folder}/{entry.name}")[1]):
        raise OSError(f"'{entry.path}' could not be moved into '{folder}'.")


def list_entries(
    spark: SparkSession, path: str, limit: int | None = None
) -> list[FileEntry]:
    """List a directory's contents or the matches of a file name or glob, excluding hidden entries."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        statuses = fs.listStatus(hadoop_path)
    elif not (statuses := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"Nothing was found at '{path}'.")
    entries = (_entry_from_status(status) for status in statuses)
    return list(
        islice(
            (entry for entry in entries if not entry.name.startswith(("_", "."))), limit
        )
    )


def _entry_from_status(status: JavaObject) -> FileEntry:
    path = status.getPath()
    modified_at = EPOCH + timedelta(milliseconds=status.getModificationTime())
    return FileEntry(
        path.getName(), path.toString(), path.toUri().getRawPath(), modified_at
    )


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return _entry_from_status(fs.getFileStatus(hadoop_path))


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the non-hidden files under ``path``, or ``path`` itself if it is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    file_paths = []
    for status in fs.listStatus(hadoop_path):
        if (
            not (child := status.getPath().toString())
            .rpartition("/")[2]
            .startswith(("_", "."))
        ):
            file_paths += (
                list_files_recursive(spark, child) if status.isDirectory() else [child]
            )
    return file_paths


@contextmanager
def opened(spark: SparkSession, path: str) -> Iterator[Callable[[int], bytes]]:
    """Open a file, decompressing it if needed, and yield a function that reads up to ``size`` bytes per call."""
    open_stream = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    ).createInputStream
    stream = open_stream(
        spark._jsc.hadoopConfiguration(), get_fs_and_path(spark, path)[1]
    )
    try:
        yield lambda size: bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it doesn't exist."""
    if not exists(spark, path):
        return ""
    with opened(spark, path) as read:
        return read(2**31 - 1).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
