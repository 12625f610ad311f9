"""Dashboard views: current state, recent activity and history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import schemas
from dewline.functions.clock import as_utc, timestamp_literal, in_time_range
from dewline.functions.expressions import aliased_exprs
from dewline.functions.heartbeats import METRIC_DEFAULTS, health_status
from dewline.operators.joins import materialize_for_lookup
from dewline.operators.registry import at_sites
from dewline.operators.rollups import MEASURES
from dewline.schemas import HEARTBEAT, MAC, READING

LOOKBACK = timedelta(hours=24)

_METRICS = (*METRIC_DEFAULTS, "ntp_sync")


def latest_per_device(df: DataFrame) -> DataFrame:
    """Return each device's latest row by ``time``, which must be unique per device.

    One ``max_by`` per column keeps this a hash aggregation; a window would sort every row.
    """
    value_cols = [name for name in df.columns if name not in (MAC, "time")]
    latest_exprs = {name: f"max_by({name}, time)" for name in value_cols}
    return df.groupBy(MAC).agg(*aliased_exprs(time="max(time)", **latest_exprs))


def latest_sensor_readings(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time (the device clock), ordered by MAC."""
    return latest_per_device(readings.selectExpr(*schemas.READINGS.names)).orderBy(MAC)


def device_health(heartbeats: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each device's latest heartbeat and health status at ``as_of``, ordered by MAC.

    ``as_of`` defaults to now and does not filter rows: a later heartbeat is still included, and
    its device is reported as online.
    """
    reference_time = timestamp_literal(as_of) if as_of else "current_timestamp()"
    return (
        latest_per_device(heartbeats.selectExpr(MAC, "time", *_METRICS))
        .selectExpr(
            MAC,
            "time AS last_heartbeat",
            *_METRICS,
            f"{health_status('time', reference_time)} AS health_status",
        )
        .orderBy(MAC)
    )


def measurements_per_device(
    readings: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count each device's readings after ``as_of - lookback``, including future-dated ones."""
    recent_df = readings.filter(f"time > {timestamp_literal(as_utc(as_of) - lookback)}")
    return recent_df.groupBy(MAC).agg(*aliased_exprs(nb_measurements="count(*)"))


def recent_hourly_stats(
    hourly: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the hourly buckets that start after ``as_of - lookback``, newest first."""
    recent_df = hourly.filter(
        f"bucket_start > {timestamp_literal(as_utc(as_of) - lookback)}"
    )
    return recent_df.orderBy(F.desc("bucket_start"))


def union_readings_and_heartbeats(
    readings: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Union readings and heartbeats, tagged by ``kind``. Columns that do not apply are null."""
    return (
        readings.selectExpr("*", f"'{READING}' AS kind")
        .unionByName(
            heartbeats.selectExpr("*", f"'{HEARTBEAT}' AS kind"),
            allowMissingColumns=True,
        )
        .selectExpr("kind", "time", MAC, *MEASURES, *_METRICS, "reception_time")
    )


def device_history(
    readings: DataFrame, heartbeats: DataFrame, mac: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one device's readings and heartbeats in ``[start, end)``, newest first."""
    return (
        union_readings_and_heartbeats(readings, heartbeats)
        .filter(F.col(MAC) == mac)
        .filter(in_time_range("time", start, end))
        .orderBy(F.desc("time"), "kind")
    )


def site_heartbeats(
    heartbeats: DataFrame, devices: DataFrame, site_ref: str
) -> DataFrame:
    """Return all heartbeats from devices currently assigned to a site, newest first."""
    site_devices_df = materialize_for_lookup(
        devices.filter(F.col("site_ref") == site_ref).selectExpr(MAC, "site_ref")
    )
    return at_sites(heartbeats, site_devices_df, spread_by="time").orderBy(
        F.desc("time")
    )


def dashboard(
    devices: DataFrame,
    readings: DataFrame,
    heartbeats: DataFrame,
    hourly: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per registered device with its latest reading, health and recent statistics.

    The statistics cover the completed hourly buckets of the last 24 hours.
    """
    last_reading_df = latest_per_device(readings.selectExpr(MAC, "time", *MEASURES))
    last_heartbeat_df = heartbeats.groupBy(MAC).agg(
        *aliased_exprs(last_heartbeat="max(time)")
    )
    recent_stats_df = (
        hourly.filter(f"bucket_start > {timestamp_literal(as_utc(as_of) - LOOKBACK)}")
        .filter(f"bucket_end <= {timestamp_literal(as_of)}")
        .groupBy(MAC)
        .agg(
            *aliased_exprs(
                _count="sum(measurement_count)", max_temperature="max(max_temperature)"
            )
        )
    )
    return (
        devices.join(last_reading_df, MAC, "left")
        .join(last_heartbeat_df, MAC, "left")
        .join(recent_stats_df, MAC, "left")
        .selectExpr(
            MAC,
            "site_ref",
            "time AS last_reading",
            *MEASURES,
            "last_heartbeat",
            f"{health_status('last_heartbeat', timestamp_literal(as_of))} AS health_status",
            "coalesce(_count, 0) AS measurement_count",
            "max_temperature",
        )
    )
