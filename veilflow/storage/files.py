"""Thin wrappers around the Hadoop FileSystem API that work with any URI Spark can read."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def first_match(spark: SparkSession, pattern: str) -> str | None:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[0].getPath().toString() if matches else None


def matches_any(spark: SparkSession, pattern: str) -> bool:
    return first_match(spark, pattern) is not None


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder with an entry not prefixed with ``.`` or ``_``."""
    return is_file(spark, path) or matches_any(spark, f"{path.rstrip('/')}/[^._]*")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that pyarrow file systems can resolve on the executors."""
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)), safe="/:@")


def require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    """Raise if the destination equals, contains or is inside the source, as writing it would corrupt the source."""
    outer, inner = sorted(
        (qualify_path(spark, path).rstrip("/") + "/" for path in (source, destination)),
        key=len,
    )
    if inner.startswith(outer):
        raise ValueError(f"The destination {destination} overlaps the source {source}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not create {target}")


def move_matches(spark: SparkSession, pattern: str, folder: str) -> None:
    for path in glob(spark, pattern):
        rename(spark, path, f"{folder}/{path.rpartition('/')[2]}")


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


class TemporaryFolder:
    """Context manager that creates a folder on entry and deletes it on exit. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _get_filesystem_and_path(spark, path)
        self._path = path

    def __enter__(self) -> str:
        if self._system.exists(self._location):
            raise FileExistsError(self._path)
        self._system.mkdirs(self._location)
        return self._path

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
