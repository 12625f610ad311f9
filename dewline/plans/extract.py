"""Helpers for reading a fleet extract: a folder with one Parquet file or folder per table.

An extract contains a snapshot of the four core tables, plus the traffic and registration requests
received after the snapshot. Queries that only use core tables also accept a store's folder.

The two timestamps below come from the sample fleet and are the queries' default reference times.
"""

import posixpath
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.concurrency import run_concurrently
from dewline.functions.clock import in_time_range
from dewline.jobs.refresh import build_rollup
from dewline.operators.rollups import Rollup
from dewline.sources.scratch import new_folder
from dewline.sources.store import Store
from dewline.sources.table import Table, load_spec

SNAPSHOT_TIME = datetime(2024, 1, 30, 18, 10, tzinfo=UTC)
TRAFFIC_END = datetime(2024, 1, 31, 6, 10, tzinfo=UTC)

CORE_TABLES = ("sites", "devices", "sensor_data", "device_heartbeats")
SCHEMAS = {
    "sites": schemas.SITES,
    "devices": schemas.DEVICES,
    "sensor_data": schemas.READINGS,
    "device_heartbeats": schemas.HEARTBEATS,
    "sensor_messages": schemas.MESSAGES,
    "reading_arrivals": schemas.READING_ARRIVALS,
    "heartbeat_arrivals": schemas.HEARTBEAT_ARRIVALS,
    "site_requests": schemas.SITE_REQUESTS,
    "device_requests": schemas.DEVICE_REQUESTS,
}


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema from an extract or a store."""
    return read_period(spark, folder, table_name, None, None)


def read_period(
    spark: SparkSession,
    folder: str,
    table_name: str,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Read the rows of a time series table with ``time`` in ``[start, end)``."""
    if spec := load_spec(spark, folder, table_name):
        return Table(spark, folder, spec).read(start, end)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        posixpath.join(folder, f"{table_name}.parquet")
    )
    return df.filter(in_time_range("time", start, end)) if start or end else df


def read_all(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables from the extract, in the given order."""
    return [read(spark, folder, name) for name in table_names]


def scratch_store(spark: SparkSession, folder: str, *table_names: str) -> Store:
    """Create a scratch store seeded with unvalidated copies of the given core tables."""
    store = Store(spark, new_folder(spark, "store"))
    copy_tasks = (
        partial(store.open(name).put, read(spark, folder, name)) for name in table_names
    )
    run_concurrently(spark, *copy_tasks)
    return store


def create_store_with_rollups(
    spark: SparkSession,
    folder: str,
    rollups: Sequence[Rollup],
    until: datetime | None = None,
    copies: Sequence[str] = ("devices", "sensor_data"),
) -> Store:
    """Create a scratch store with copies of core tables and rollup buckets closed by ``until``."""
    store = scratch_store(spark, folder)
    readings = read(spark, folder, "sensor_data")
    run_concurrently(
        spark,
        *(partial(store.open(name).put, read(spark, folder, name)) for name in copies),
        *(partial(build_rollup, store, rollup, readings, until) for rollup in rollups),
    )
    return store
