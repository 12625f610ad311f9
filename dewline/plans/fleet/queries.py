"""Availability and diagnostic queries for devices and sites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import diagnostics, presence
from dewline.plans.extract import SNAPSHOT_TIME, read, read_all


def silent_devices(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find registered devices that sent no readings or no heartbeats in the last day."""
    tables = read_all(spark, folder, "devices", "sensor_data", "device_heartbeats")
    return presence.silent_devices(*tables, as_of)


def site_health_summary(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count devices by site and health status."""
    tables = read_all(spark, folder, "sites", "devices", "device_heartbeats")
    return presence.site_health_summary(*tables, as_of)


def health_status_timeline(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each device's history of online, warning and offline periods."""
    return presence.health_status_timeline(
        read(spark, folder, "device_heartbeats"), as_of
    )


def device_availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily availability per device."""
    return presence.device_availability_daily(read(spark, folder, "device_heartbeats"))


def site_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which no device at a site sent a heartbeat."""
    return presence.site_outages(
        *read_all(spark, folder, "device_heartbeats", "devices")
    )


def boot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each device's heartbeats into sessions delimited by reboots."""
    return diagnostics.boot_sessions(read(spark, folder, "device_heartbeats"))


def heap_leak_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the free heap trend per boot session and project when a leak would exhaust memory."""
    return diagnostics.heap_leak_trend(read(spark, folder, "device_heartbeats"))


def signal_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize wireless signal strength per site and day."""
    tables = read_all(spark, folder, "device_heartbeats", "devices")
    return diagnostics.signal_quality_daily(*tables)


def clock_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's daily clock offset and drift relative to the server."""
    return diagnostics.clock_drift_daily(read(spark, folder, "device_heartbeats"))


def readings_with_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each reading with its device's last reported state (as-of join)."""
    tables = read_all(spark, folder, "sensor_data", "device_heartbeats")
    return diagnostics.readings_with_heartbeat(*tables)


def shared_power_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group devices that reboot together and therefore likely share a power circuit."""
    return diagnostics.shared_power_groups(
        *read_all(spark, folder, "device_heartbeats", "devices")
    )
