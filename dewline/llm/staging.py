"""Materialization and size limits for the corpus operators. These settings never affect results."""

from pyspark.sql import DataFrame, SparkSession

from dewline import tuning
from dewline.sources.scratch import materialize

BLOCK_BYTES_CONF = "spark.dewline.llm.blockBytes"
BROADCAST_ROWS_CONF = "spark.dewline.llm.broadcastRows"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task processes at a time. Larger documents are not split."""
    return tuning.get_positive_int(spark, BLOCK_BYTES_CONF, 2 << 20)


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in narrow rows, keys or words. Larger inputs are shuffled."""
    return tuning.get_positive_int(spark, BROADCAST_ROWS_CONF, 500_000)


def materialize_to_parquet(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write the DataFrame to shared storage and clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection. With eager cleanup, a
    multi-step job needs only as much local disk as its largest step.
    """
    with tuning.overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, **{"compression": "zstd", **parquet_options})
