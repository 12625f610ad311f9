"""Health status, availability and outages of devices and sites."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dewline.functions.clock import (
    DAY,
    as_utc,
    bucket_number,
    bucket_start,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_day,
)
from dewline.functions.expressions import aliased_exprs, over_clause
from dewline.functions.heartbeats import OFFLINE_AFTER, WARNING_AFTER, health_status
from dewline.operators.registry import at_sites
from dewline.operators.series import find_bursts, find_gaps
from dewline.schemas import MAC


def silent_devices(
    devices: DataFrame,
    readings: DataFrame,
    heartbeats: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Find registered devices with no reading, or no heartbeat, received within ``lookback``.

    Unlike the health view, this uses server reception time and includes devices that never reported.
    """
    cutoff = timestamp_literal(as_utc(as_of) - lookback)
    reading_col = "last_reading_received"
    heartbeat_col = "last_heartbeat_received"

    def get_last_received(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(MAC).agg(*aliased_exprs(**{alias: "max(reception_time)"}))

    silence_expr = f"""CASE
        WHEN {reading_col} > {cutoff} AND {heartbeat_col} > {cutoff} THEN NULL
        WHEN {reading_col} > {cutoff} THEN 'heartbeats'
        WHEN {heartbeat_col} > {cutoff} THEN 'readings'
        ELSE 'both'
    END"""
    return (
        devices.filter(
            f"created_at IS NULL OR created_at <= {timestamp_literal(as_of)}"
        )
        .join(get_last_received(readings, reading_col), MAC, "left")
        .join(get_last_received(heartbeats, heartbeat_col), MAC, "left")
        .selectExpr(
            MAC, "site_ref", reading_col, heartbeat_col, f"{silence_expr} AS silence"
        )
        .filter("silence IS NOT NULL")
    )


def site_health_summary(
    sites: DataFrame, devices: DataFrame, heartbeats: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each site's devices by status. Devices without a known site are grouped under null."""
    count_exprs = {
        "device_count": "count(*)",
        **{
            f"{s}_count": f"count_if(status = '{s}')"
            for s in ("online", "warning", "offline")
        },
        "never_seen_count": "count_if(status IS NULL)",
    }
    status_expr = health_status("max(time)", timestamp_literal(as_of))
    device_statuses = heartbeats.groupBy(MAC).agg(*aliased_exprs(status=status_expr))
    return (
        devices.join(device_statuses, MAC, "left")
        .groupBy("site_ref")
        .agg(*aliased_exprs(**count_exprs))
        .join(
            sites.selectExpr("site_ref", "site_ref AS _known", "site_name"),
            "site_ref",
            "full",
        )
        .groupBy(*aliased_exprs(site_ref="_known"), "site_name")
        .agg(
            *aliased_exprs(
                **{name: f"coalesce(sum({name}), 0)" for name in count_exprs}
            )
        )
    )


def health_status_timeline(heartbeats: DataFrame, as_of: datetime) -> DataFrame:
    """Return each device's maximal online, warning and offline intervals, up to ``as_of``."""
    device_window = over_clause([MAC], "first_time")
    gap = micros_between("last_time", "next_time")
    # A session is a run of heartbeats that kept the device online, represented by its last burst.
    online_sessions = (
        find_bursts(
            heartbeats.filter(f"time < {timestamp_literal(as_of)}"),
            [MAC],
            "time",
            WARNING_AFTER,
        )
        .selectExpr("*", f"first(first_time) {device_window} AS first_ever")
        .filter(f"next_time IS NULL OR {gap} > {to_micros(WARNING_AFTER)}")
        .selectExpr(
            MAC,
            "last_time",
            f"coalesce(lag(next_time) {device_window}, first_ever) AS online_at",
            f"coalesce(next_time, {timestamp_literal(as_of)}) AS ends_at",
        )
    )
    intervals_expr = """stack(
        3,
        online_at, warning_at, 'online',
        warning_at, offline_at, 'warning',
        offline_at, ends_at, 'offline'
    ) AS (status_start, status_end, health_status)"""
    return (
        _with_status_changes(online_sessions, "ends_at")
        .selectExpr(MAC, intervals_expr)
        .filter("status_start < status_end")
    )


def device_availability_daily(heartbeats: DataFrame) -> DataFrame:
    """Compute each device's daily online and warning durations, and their combined share of the day."""

    def sum_day_overlap(start: str, end: str) -> str:
        clipped_end = f"least({end}, {shift_timestamp('midnight', DAY)})"
        return f"sum(greatest({micros_between(f'greatest({start}, midnight)', clipped_end)}, 0))"

    # A burst never crosses midnight, and its trailing online and warning period does so at most once.
    day_starts = (
        f"array({bucket_start('first_time', DAY)}, {bucket_start('offline_at', DAY)})"
    )
    return (
        _with_status_changes(
            find_bursts(heartbeats, [MAC], "time", WARNING_AFTER), "next_time"
        )
        .selectExpr("*", f"explode(array_distinct({day_starts})) AS midnight")
        .groupBy(MAC, "midnight")
        .agg(
            *aliased_exprs(
                heartbeat_count="sum(if(first_time >= midnight, row_count, 0))",
                online=sum_day_overlap("first_time", "warning_at"),
                warning=sum_day_overlap("warning_at", "offline_at"),
            )
        )
        .filter("online + warning > 0")
        .selectExpr(
            MAC,
            f"{utc_day('midnight')} AS day",
            "heartbeat_count",
            "online / 1e6 AS online_seconds",
            "warning / 1e6 AS warning_seconds",
            f"(online + warning) / {to_micros(DAY)} AS availability",
        )
    )


def site_outages(
    heartbeats: DataFrame, devices: DataFrame, max_gap: timedelta = OFFLINE_AFTER
) -> DataFrame:
    """Find periods longer than ``max_gap`` in which no heartbeat was received from a site.

    ``devices_before`` and ``devices_after`` count the devices that reported within ``max_gap`` of
    each end. Higher counts make a site-wide power or network failure more likely.
    """
    device_activity = (
        heartbeats.selectExpr(
            "*", f"{bucket_number('reception_time', max_gap)} AS bucket"
        )
        .filter("bucket IS NOT NULL")
        .groupBy(MAC, "bucket")
        .agg(
            *aliased_exprs(earliest="min(reception_time)", latest="max(reception_time)")
        )
        .transform(at_sites, devices, spread_by="bucket")
    )
    reception_times = device_activity.selectExpr(
        "site_ref", "explode(array(earliest, latest)) AS heard_at"
    )
    outages = find_gaps(reception_times, ["site_ref"], "heard_at", max_gap).filter(
        "next_time IS NOT NULL"
    )

    start_bucket = bucket_number("last_time", max_gap)
    end_bucket = bucket_number("next_time", max_gap)
    boundary_buckets = f"explode(array({start_bucket} - 1, {start_bucket}, {end_bucket}, {end_bucket} + 1)) AS bucket"
    outage_keys = ["site_ref", "last_time", "next_time"]
    return (
        outages.selectExpr("*", boundary_buckets)
        .join(device_activity, ["site_ref", "bucket"])
        .groupBy(*outage_keys, MAC)
        .agg(
            *aliased_exprs(
                before=f"any(latest BETWEEN {shift_timestamp('last_time', -max_gap)} AND last_time)",
                after=f"any(earliest BETWEEN next_time AND {shift_timestamp('next_time', max_gap)})",
            )
        )
        .groupBy(*outage_keys)
        .agg(
            *aliased_exprs(
                silent_seconds=f"{micros_between('last_time', 'next_time')} / 1e6",
                devices_before="count_if(before)",
                devices_after="count_if(after)",
            )
        )
        .withColumnsRenamed({"last_time": "last_heard", "next_time": "next_heard"})
    )


def _with_status_changes(df: DataFrame, until: str) -> DataFrame:
    """Add the warning and offline transition times that follow ``last_time``, capped at ``until``."""
    return df.selectExpr(
        "*",
        f"least({shift_timestamp('last_time', WARNING_AFTER)}, {until}) AS warning_at",
        f"least({shift_timestamp('last_time', OFFLINE_AFTER)}, {until}) AS offline_at",
    )
