"""I/O for small control files (config, metadata, markers) on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def validate_folder_name(name: str) -> str:
    """Validate a caller-supplied folder name to prevent path traversal, and return it."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching a glob pattern, or ``[]`` if the folder is missing."""
    return sorted(
        status.getPath().getName()
        for status in _list_matching_statuses(spark, folder, pattern)
    )


def count_names(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries ``list_names`` would return, without fetching their names from the JVM."""
    return len(_list_matching_statuses(spark, folder, pattern))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, serializing dates and times as strings."""
    write_text(spark, path, json.dumps(content, indent=2, default=str) + "\n")


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a new JSON file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file; return ``None`` if missing or left empty by an interrupted write."""
    text = read_text(spark, path)
    return json.loads(text) if text else None


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like ``make_temporary_folder``, but delete the folder as soon as the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _list_matching_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.listStatus(hadoop_path, glob_filter)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
