"""Analytical queries over stored temperature and humidity readings."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import climate, episodes, resampling
from dewline.plans.extract import read, read_all


def site_hourly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly temperature and humidity per site, weighting devices equally."""
    return climate.site_hourly_climate(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def condensation_risk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return dew points and the frequency of near-condensation conditions per device and day."""
    return climate.condensation_risk_daily(read(spark, folder, "sensor_data"))


def site_peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's daily deviation from the other sensors at its site."""
    return climate.site_peer_deviation(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def warmest_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three warmest devices per site and day."""
    return climate.warmest_devices_daily(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported identical values."""
    return episodes.stuck_sensors(read(spark, folder, "sensor_data"))


def temperature_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sustained periods in which a device's readings exceeded 28 degrees Celsius."""
    return episodes.temperature_excursions(
        *read_all(spark, folder, "sensor_data", "devices")
    )


def rolling_temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that deviate sharply from the device's mean over the preceding hour."""
    return episodes.rolling_temperature_spikes(read(spark, folder, "sensor_data"))


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each device's temperature to 30-minute intervals, filling short gaps."""
    return resampling.gap_filled_series(read(spark, folder, "sensor_data"))


def time_weighted_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-weighted hourly mean temperatures."""
    return resampling.time_weighted_hourly(read(spark, folder, "sensor_data"))


def downsample_for_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample to at most four readings per device and six-hour bucket, preserving extremes."""
    return resampling.downsample_for_charts(read(spark, folder, "sensor_data"))


def smooth_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each temperature with its exponential moving average (30-minute half-life)."""
    return resampling.smooth_temperature_trend(read(spark, folder, "sensor_data"))
