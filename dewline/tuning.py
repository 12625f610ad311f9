"""Session settings that control partitioning and task size. None of them affects results."""

import math
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

SLICE_SECONDS = "spark.dewline.sliceSeconds"
GROUP_ROWS = "spark.dewline.groupRows"
BROADCAST_ROWS = "spark.dewline.broadcastRows"
FILE_BYTES = "spark.sql.files.maxPartitionBytes"

# Both limits are in compressed bytes. Sorting the rows takes about 10x and 4x that, respectively.
TASK_BYTES = {
    FILE_BYTES: 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

_override_lock = threading.Lock()
_previous_values: dict[tuple[SparkSession, str], list[str]] = {}


def slice_width(spark: SparkSession) -> timedelta | None:
    """Return the configured time span one task sorts per device, or None if it is inferred."""
    is_configured = spark.conf.get(SLICE_SECONDS, None) is not None
    return (
        timedelta(seconds=get_positive_int(spark, SLICE_SECONDS, 1))
        if is_configured
        else None
    )


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    return get_positive_int(spark, GROUP_ROWS, 200_000)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast limit for changed, registered or unknown keys; larger sets shuffle."""
    return get_positive_int(spark, BROADCAST_ROWS, 250_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return get_positive_int(spark, "spark.sql.shuffle.partitions", 200)


def task_count_for_bytes(spark: SparkSession, file_bytes: int) -> int:
    """Return the number of tasks needed for ``file_bytes`` so that none exceeds ``TASK_BYTES``."""
    return math.ceil(file_bytes / _task_bytes(spark, FILE_BYTES))


def get_positive_int(spark: SparkSession, setting: str, default: int) -> int:
    """Return a setting's value, raising ``ValueError`` unless it is a positive integer."""
    value = int(spark.conf.get(setting, str(default)))
    if value < 1:
        raise ValueError(f"{setting} must be at least 1, not {value}")
    return value


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it when the last thread exits the context."""
    with _override_lock:
        _previous_values.setdefault((spark, setting), []).append(
            spark.conf.get(setting)
        )
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _override_lock:
            spark.conf.set(setting, _previous_values[spark, setting].pop())
            if not _previous_values[spark, setting]:
                del _previous_values[spark, setting]


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap file and shuffle partition sizes at ``TASK_BYTES``, preserving any lower settings.

    Spark splits a skewed shuffle partition only at map output boundaries, so reduce tasks can be
    small only if the map tasks are too.
    """
    with ExitStack() as stack:
        for setting in TASK_BYTES:
            stack.enter_context(
                overridden(spark, setting, str(_task_bytes(spark, setting)))
            )
        yield


def _task_bytes(spark: SparkSession, setting: str) -> int:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return min(TASK_BYTES[setting], parse_bytes(spark.conf.get(setting)))
