"""Serving queries: views, range scans, the dashboard and the warehouse export."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from dewline.concurrency import run_concurrently
from dewline.functions.clock import DAY, HOUR, timestamp_literal, in_time_range
from dewline.jobs import export, ingest, serving
from dewline.operators import rollups, views
from dewline.plans.extract import (
    CORE_TABLES,
    SNAPSHOT_TIME,
    TRAFFIC_END,
    read,
    read_all,
    read_period,
    scratch_store,
)
from dewline.sources.scratch import materialize, new_folder


def latest_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each device."""
    return views.latest_sensor_readings(read(spark, folder, "sensor_data"))


def device_health(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each device's latest heartbeat and health status (online, warning or offline)."""
    return views.device_health(read(spark, folder, "device_heartbeats"), as_of)


def recent_hourly_stats(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return hourly statistics for the last 24 hours, including the current hour, newest first."""
    recent_readings = read_period(
        spark, folder, "sensor_data", as_of - views.LOOKBACK, None
    )
    return views.recent_hourly_stats(rollups.sensor_data_hourly(recent_readings), as_of)


def measurements_per_device(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count readings per device over the last 24 hours."""
    recent_readings = read_period(
        spark, folder, "sensor_data", as_of - views.LOOKBACK, None
    )
    return views.measurements_per_device(recent_readings, as_of)


def register_views(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Register the tables and views, then run the fleet overview SQL query."""
    serving.register_views(
        {name: read(spark, folder, name) for name in CORE_TABLES}, as_of
    )
    return spark.sql(serving.FLEET_OVERVIEW_SQL)


def query_live_views(
    spark: SparkSession,
    folder: str,
    poll_times: Sequence[datetime] = (
        SNAPSHOT_TIME,
        SNAPSHOT_TIME + 6 * HOUR,
        TRAFFIC_END,
    ),
) -> DataFrame:
    """Poll device status from a single SQL session, upserting new arrivals before each poll."""
    store = scratch_store(spark, folder, "devices", "sensor_data", "device_heartbeats")
    readings, heartbeats = read_all(
        spark, folder, "reading_arrivals", "heartbeat_arrivals"
    )
    results = []
    session = serving.LiveSql(store, clock=lambda: poll_times[len(results)])
    for previous, as_of in pairwise([None, *poll_times]):
        arrival_filter = in_time_range("reception_time", previous, as_of)
        run_concurrently(
            spark,
            partial(ingest.upsert_readings, store, readings.filter(arrival_filter)),
            partial(ingest.upsert_heartbeats, store, heartbeats.filter(arrival_filter)),
        )
        status = session.sql(serving.DEVICE_STATUS_SQL)
        # Materialize each poll to avoid a single plan that holds every poll's broadcasts at once.
        results.append(
            materialize(status.selectExpr(f"{timestamp_literal(as_of)} AS as_of", "*"))
        )
    return reduce(DataFrame.unionByName, results)


def scan_time_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 1, 26, 9, 30, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 29, 15, tzinfo=UTC),
) -> DataFrame:
    """Return readings in ``[start, end)``, using partition pruning on a day-partitioned store."""
    return scratch_store(spark, folder, "sensor_data").readings.read(start, end)


def device_history(
    spark: SparkSession,
    folder: str,
    mac: str = "02:A7:5E:4B:1D:C3",
    start: datetime = SNAPSHOT_TIME - 14 * DAY,
    end: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return a device's readings and heartbeats within a time range, newest first."""
    readings = read_period(spark, folder, "sensor_data", start, end)
    heartbeats = read_period(spark, folder, "device_heartbeats", start, end)
    return views.device_history(readings, heartbeats, mac, start, end)


def site_heartbeats(
    spark: SparkSession, folder: str, site_ref: str = "LOC-0000001"
) -> DataFrame:
    """Return all heartbeats from a site's devices, newest first."""
    return views.site_heartbeats(
        *read_all(spark, folder, "device_heartbeats", "devices"), site_ref
    )


def messages_to_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Ingest the message log, refresh both rollups, and return the per-device dashboard table."""
    store = scratch_store(spark, folder, "devices", "sensor_data", "device_heartbeats")
    return serving.messages_to_dashboard(
        store, read(spark, folder, "sensor_messages"), as_of
    )


def export_changed_readings(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = tuple(
        datetime(2024, 1, day, tzinfo=UTC) for day in (29, 30, 31)
    ),
) -> DataFrame:
    """Run incremental warehouse exports and return each exported reading with its site and run."""
    readings, devices = read_all(spark, folder, "sensor_data", "devices")
    export_path = new_folder(spark, "export")
    for cutoff in cutoffs:
        export.export_changed_readings(readings, devices, export_path, cutoff)
    return export.exported_readings(spark, export_path)
