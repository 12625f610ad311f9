"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dewline.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_paths: ContextVar[list[str]] = ContextVar("to_discard")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path that is accessible to all executors."""
    return files.new_path(_shared_root(spark), f"dewline-{purpose}-")


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write the rows to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    _cleanup_paths.get([]).append(folder)
    rows.write.options(**parquet_options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def discarding_materialized(
    spark: SparkSession, keep_last: bool = False
) -> Iterator[None]:
    """Delete the data materialized inside the block on exit.

    With ``keep_last``, a successful block keeps its last materialized DataFrame as the result,
    and only the intermediate ones are deleted.
    """
    outer_folders = _cleanup_paths.get([])
    folders = []
    token = _cleanup_paths.set(folders)
    try:
        yield
        if keep_last and folders:
            outer_folders.append(folders.pop())
    finally:
        _cleanup_paths.reset(token)
        for folder in folders:
            files.remove_own(spark, folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_root()
    raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="dewline-")
