"""Audit queries for incoming messages and stored time series."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import audits
from dewline.operators.messages import identify_messages
from dewline.plans.extract import read, read_all


def overwritten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return decoded readings that overwrite an earlier version, as a correction or a resend."""
    tables = read_all(spark, folder, "sensor_data", "reading_arrivals", "devices")
    return audits.overwritten_readings(*tables)


def unknown_device_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unregistered senders and the registered MAC that each may be a misspelling of."""
    tables = read_all(
        spark, folder, "reading_arrivals", "heartbeat_arrivals", "devices"
    )
    return audits.unknown_device_report(*tables)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payload fields and JSON types observed in the fleet's messages."""
    return audits.payload_field_profile(
        identify_messages(read(spark, folder, "sensor_messages"))
    )


def reading_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values, out-of-range values and clock errors per device and day."""
    return audits.reading_quality_daily(read(spark, folder, "sensor_data"))


def ingestion_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily ingestion lag of readings and heartbeats."""
    return audits.ingestion_lag_daily(
        *read_all(spark, folder, "sensor_data", "device_heartbeats")
    )


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each device's readings, relative to its typical reporting interval."""
    return audits.reading_gaps(read(spark, folder, "sensor_data"))
