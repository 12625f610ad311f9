"""Queries based on sketches or on models trained on historical data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.clock import HOUR, floor_to
from dewline.functions.heartbeats import OFFLINE_AFTER
from dewline.jobs.refresh import summarize_activity
from dewline.models import placement, probes, reliability, rooms
from dewline.operators import sketches
from dewline.plans.extract import SNAPSHOT_TIME, read, read_all, scratch_store

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
LAST_DAY = datetime(2024, 1, 30, tzinfo=UTC)


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active devices per day and over the trailing week."""
    series_dfs = read_all(spark, folder, "sensor_data", "device_heartbeats")
    return sketches.active_devices(
        summarize_activity(scratch_store(spark, folder), *series_dfs).read()
    )


def approx_climate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate temperature and humidity quantiles per site."""
    return sketches.climate_quantiles(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def approx_flooding_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: senders that account for at least 2% of the message log."""
    return sketches.flooding_senders(read(spark, folder, "sensor_messages"))


def calibrate_sensor_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sensor's constant temperature offset relative to its site."""
    return probes.calibrate_sensor_offsets(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def suggest_device_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's registered site and the site predicted from its readings."""
    return placement.suggest_device_sites(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def detect_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each device's history at persistent temperature level shifts."""
    return probes.detect_level_shifts(read(spark, folder, "sensor_data"))


def seasonal_anomaly_scores(
    spark: SparkSession, folder: str, split: datetime = LAST_DAY
) -> DataFrame:
    """Score each new temperature against its device's hour-of-day baseline."""
    return probes.seasonal_anomaly_scores(read(spark, folder, "sensor_data"), split)


def cluster_daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices by the shape of their daily temperature profile."""
    return rooms.cluster_daily_profiles(read(spark, folder, "sensor_data"))


def forecast_hourly_temperature(
    spark: SparkSession,
    folder: str,
    split: datetime = LAST_DAY,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return one-hour-ahead temperature forecasts for the completed hours since ``split``."""
    readings = read(spark, folder, "sensor_data")
    return rooms.forecast_hourly_temperature(readings, split, floor_to(as_of, HOUR))


def impute_missing_humidity(
    spark: SparkSession, folder: str, held_out_hour: int = 13
) -> DataFrame:
    """Predict humidity for readings where it is missing and for one held-out hour of day."""
    return rooms.impute_missing_humidity(
        read(spark, folder, "sensor_data"), held_out_hour
    )


def predict_device_dropout(
    spark: SparkSession,
    folder: str,
    split: datetime = LAST_DAY,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Predict offline risk after each heartbeat since ``split`` that has a known outcome."""
    heartbeats = read(spark, folder, "device_heartbeats")
    return reliability.predict_device_dropout(heartbeats, split, as_of - OFFLINE_AFTER)


def heartbeat_anomaly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices by maintenance priority and report each device's main anomaly."""
    tables = read_all(spark, folder, "device_heartbeats", "devices")
    return reliability.heartbeat_anomaly_ranking(*tables)
