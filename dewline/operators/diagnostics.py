"""Device diagnostics from heartbeats: reboots, memory leaks, signal quality and clock drift."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dewline.functions.clock import (
    MINUTE,
    bucket_number,
    micros_between,
    is_plausible_time,
    utc_day,
)
from dewline.functions.expressions import aliased_exprs, over_clause
from dewline.functions.heartbeats import health_status, null_if_default
from dewline.operators import quantiles
from dewline.operators.components import connected_components
from dewline.operators.joins import lookup_join
from dewline.operators.registry import at_sites
from dewline.operators.series import (
    Aggregates,
    join_latest,
    number_rows,
    slice_by_time,
    summarize_runs,
)
from dewline.schemas import MAC
from dewline.sources.scratch import materialize

# RSSI threshold, in dBm, below which the signal is too weak for a reliable link.
WEAK_RSSI = -80

# Free memory that shrinks faster than this, in bytes per hour, indicates a leak rather than noise.
LEAK_RATE = 1000

_BOOT_TIME = "timestamp_micros(unix_micros(time) - uptime * 1000000L)"


def boot_sessions(heartbeats: DataFrame) -> DataFrame:
    """Sessionize heartbeats by reboot, returning one numbered row per device and boot session."""
    sessions = _aggregate_boot_sessions(
        heartbeats,
        {
            "opening": ("min", f"struct(time, {_BOOT_TIME} AS booted_at)"),
            "last_heartbeat": ("max", "time"),
            "heartbeat_count": ("sum", "1"),
            "max_uptime": ("max", "uptime"),
            "lowest_heap": ("min", "if(min_heap > 0, min_heap, NULL)"),
        },
    )
    sliced_sessions = slice_by_time(materialize(sessions), "last_heartbeat")
    return number_rows(
        sliced_sessions, [MAC], "last_heartbeat", "session_no"
    ).selectExpr(
        MAC,
        "session_no",
        "opening.booted_at",
        "opening.time AS first_heartbeat",
        "last_heartbeat",
        "heartbeat_count",
        "max_uptime",
        "lowest_heap",
    )


def heap_leak_trend(
    heartbeats: DataFrame,
    min_heartbeats: int = 12,
    min_span: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Fit a least-squares trend to free heap per boot session and estimate when a leak exhausts it."""
    min_span_seconds = max(min_span.total_seconds(), 1)
    x = "cast(uptime AS decimal(10, 0))"
    y = "cast(free_heap AS decimal(10, 0))"
    sessions = _aggregate_boot_sessions(
        heartbeats.filter("free_heap > 0"),
        {
            "first_heartbeat": ("min", "time"),
            "closing": ("max", "struct(time, free_heap)"),
            "min_uptime": ("min", "uptime"),
            "max_uptime": ("max", "uptime"),
            "n": ("sum", "1"),
            "x": ("sum", x),
            "y": ("sum", y),
            "xx": ("sum", f"{x} * {x}"),
            "xy": ("sum", f"{x} * {y}"),
        },
        having=f"n >= {min_heartbeats} AND max_uptime - min_uptime >= {min_span_seconds}",
    )
    # The decimal sums are exact. Shifting their origin to the session start before casting to
    # double keeps the slope accurate for a device that has been up for years.
    dx = "double(x - min_uptime * cast(n AS decimal(19, 0)))"
    dxx = "double(xx - min_uptime * (2 * x - min_uptime * cast(n AS decimal(19, 0))))"
    dxy = "double(xy - min_uptime * y)"
    slope = f"({dxy} - {dx} * double(y) / n) / ({dxx} - {dx} * {dx} / n)"
    return sessions.selectExpr(
        MAC,
        "first_heartbeat",
        "n AS heartbeat_count",
        f"3600 * {slope} AS bytes_per_hour",
        "closing.free_heap AS last_free_heap",
        f"if(bytes_per_hour < -{LEAK_RATE}, last_free_heap / -bytes_per_hour, NULL) AS hours_left",
    )


def signal_quality_daily(heartbeats: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute signal strength statistics per site and day from heartbeats that report an RSSI."""
    group_keys = ["site_ref", "day"]
    rssi_samples = heartbeats.selectExpr(
        MAC, f"{utc_day('time')} AS day", f"{null_if_default('rssi')} AS rssi"
    )
    device_histogram = at_sites(
        quantiles.histogram(rssi_samples, [MAC, "day"], "rssi"),
        devices,
        spread_by="day",
    )
    site_stats = (
        device_histogram.groupBy(*group_keys, MAC)
        .agg(
            *aliased_exprs(
                sent="sum(frequency)",
                measured="sum(if(rssi IS NULL, 0, frequency))",
                total="sum(rssi * frequency)",
                weakest="min(rssi)",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                heartbeat_count="sum(sent)",
                missing_count="sum(sent - measured)",
                avg_rssi="try_divide(sum(total), sum(measured))",
                min_rssi="min(weakest)",
                weak_devices=f"count_if(weakest < {WEAK_RSSI})",
            )
        )
    )
    site_histogram = device_histogram.groupBy(*group_keys, "rssi").agg(
        *aliased_exprs(frequency="sum(frequency)")
    )
    median_bounds = quantiles.values_at_positions(
        site_histogram, group_keys, "rssi", quantiles.MIDDLE
    )
    return site_stats.join(median_bounds, group_keys, "left").selectExpr(
        *group_keys,
        "heartbeat_count",
        "missing_count",
        "avg_rssi",
        f"{quantiles.MEDIAN} AS median_rssi",
        "min_rssi",
        "weak_devices",
    )


def clock_drift_daily(heartbeats: DataFrame) -> DataFrame:
    """Compute the exact median clock offset per device and reception day, and its day-over-day change."""
    group_keys = [MAC, "day"]
    offset_histogram = (
        heartbeats.filter("reception_time IS NOT NULL")
        .selectExpr(
            "*",
            f"{utc_day('reception_time')} AS day",
            f"{micros_between('reception_time', 'time')} AS ahead",
        )
        .transform(
            quantiles.histogram, group_keys, "ahead", unsynced="count_if(NOT ntp_sync)"
        )
    )
    counts = offset_histogram.groupBy(*group_keys).agg(
        *aliased_exprs(heartbeat_count="sum(frequency)", unsynced_count="sum(unsynced)")
    )
    median_bounds = quantiles.values_at_positions(
        offset_histogram,
        group_keys,
        "ahead",
        quantiles.MIDDLE,
        quantiles.duration_bins("ahead"),
    )
    previous_day_window = over_clause(
        [MAC], "unix_date(day)", "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        counts.join(median_bounds, group_keys)
        .selectExpr(*counts.columns, f"{quantiles.MEDIAN} AS median_offset_us")
        .selectExpr(
            "*",
            f"median_offset_us - max(median_offset_us) {previous_day_window} AS drift_us",
        )
    )


def readings_with_heartbeat(readings: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """As-of join each reading to the latest heartbeat at or before it, and derive the health status."""
    columns = (MAC, "time", "temperature", "humidity")
    heartbeat_metrics = heartbeats.selectExpr(MAC, "time", "rssi", "uptime", "ntp_sync")
    return join_latest(
        readings.selectExpr(*columns), heartbeat_metrics, [MAC]
    ).selectExpr(
        *columns,
        "latest.time AS heartbeat_time",
        "latest.rssi",
        "latest.uptime",
        "latest.ntp_sync",
        f"{health_status('latest.time', 'time')} AS health_status",
    )


def shared_power_groups(heartbeats: DataFrame, devices: DataFrame) -> DataFrame:
    """Group the devices of a site that share a boot minute, directly or transitively.

    Each device gets an edge to the minimum MAC in each of its boot minutes, which yields the
    same connected components as linking all pairs.
    """
    event_keys = ["site_ref", "boot_minute"]
    boot_events = materialize(
        heartbeats.filter("ntp_sync AND uptime > 0")
        .selectExpr(MAC, f"{bucket_number(_BOOT_TIME, MINUTE)} AS boot_minute")
        .distinct()
        .transform(at_sites, devices, spread_by="boot_minute")
    )
    min_macs = boot_events.groupBy(*event_keys).agg(
        *aliased_exprs(parent=f"min({MAC})")
    )
    edges = lookup_join(
        boot_events, min_macs, event_keys, "inner", spread_by=MAC
    ).withColumnRenamed(MAC, "node")
    non_root_devices = connected_components(edges).withColumnRenamed("node", MAC)

    non_root_counts = non_root_devices.groupBy(*aliased_exprs(group_id="parent")).agg(
        *aliased_exprs(_followers="count(*)")
    )
    members = devices.join(non_root_devices, MAC, "left").selectExpr(
        MAC, "site_ref", f"coalesce(parent, {MAC}) AS group_id"
    )
    return lookup_join(
        members, non_root_counts, ["group_id"], "left", spread_by=MAC
    ).selectExpr(*members.columns, "coalesce(_followers, 0) + 1 AS group_size")


def _aggregate_boot_sessions(
    heartbeats: DataFrame, aggregates: Aggregates, having: str = "true"
) -> DataFrame:
    """Aggregate each run of heartbeats with non-decreasing uptime."""
    valid_heartbeats = slice_by_time(
        heartbeats.filter(f"uptime > 0 AND {is_plausible_time('time')}")
    )
    is_reboot = "this.uptime < previous.uptime"
    return summarize_runs(
        valid_heartbeats, [MAC], "time", ["uptime"], is_reboot, aggregates, having
    )
