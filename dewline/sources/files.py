"""File operations used by the store, for any file system that Spark supports.

Deletion is deliberately restricted to paths that this process created through this module and
their direct children, so a mistyped path cannot cause data loss.
"""

import posixpath
import re
import threading
import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()
_publish_lock = threading.Lock()


def new_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this process."""
    path = posixpath.join(parent, f"{prefix}{uuid.uuid4().hex[:16]}")
    _owned_paths.add(path)
    return path


def is_owned_path(path: str) -> bool:
    """Return whether this process owns ``path`` or its immediate parent."""
    parent, name = posixpath.split(path)
    return path in _owned_paths or (parent in _owned_paths and name != "..")


def remove_own(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path`` if this process owns it. Return whether it was owned."""
    if not is_owned_path(path):
        return False
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.discard(path)
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder, in bytes."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
    )


def list_names(
    spark: SparkSession, folder: str, older_than: timedelta | None = None
) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist.

    If ``older_than`` is set, include only entries last modified at least that long ago.
    """
    fs, hadoop_path = _resolve(spark, folder)
    statuses = list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
    if older_than:
        cutoff_ms = 1000 * (time.time() - older_than.total_seconds())
        statuses = [
            status for status in statuses if status.getModificationTime() <= cutoff_ms
        ]
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file in place. Not atomic: readers may see a partial file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file unless it exists. Return whether this call created it."""
    temp_path = new_path(posixpath.dirname(path), "_draft-")
    write_text(spark, temp_path, text)
    fs, temp_hadoop_path = _resolve(spark, temp_path)
    _, hadoop_path = _resolve(spark, path)
    with _publish_lock:
        published = not fs.exists(hadoop_path) and fs.rename(
            temp_hadoop_path, hadoop_path
        )
    remove_own(spark, temp_path)
    if published:
        _owned_paths.add(path)
    elif not fs.exists(hadoop_path):
        raise OSError(f"could not write {path}")
    return published


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
