"""Device and site climate metrics, computed from readings within the sensors' valid range."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dewline import tuning
from dewline.functions.clock import HOUR, bucket_start, utc_day
from dewline.functions.expressions import aliased_exprs, over_clause
from dewline.functions.measures import (
    IS_VALID_HUMIDITY,
    IS_VALID_TEMPERATURE,
    dew_point,
)
from dewline.operators import quantiles
from dewline.operators.joins import lookup_join
from dewline.operators.registry import at_sites
from dewline.schemas import MAC

# Air within this many degrees Celsius of its dew point can condense on any slightly colder surface.
CONDENSATION_MARGIN = 2

# Minimum number of devices needed for the median to identify an outlier.
MIN_PEERS = 3


def mean_temperatures(readings: DataFrame, bucket_width: timedelta = HOUR) -> DataFrame:
    """Compute the ``mean`` temperature per device and ``bucket_start``, excluding error codes."""
    return (
        readings.filter(IS_VALID_TEMPERATURE)
        .groupBy(MAC, *aliased_exprs(bucket_start=bucket_start("time", bucket_width)))
        .agg(*aliased_exprs(mean="avg(temperature)"))
    )


def site_hourly_climate(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate readings per site and hour, weighting devices equally regardless of reporting rate."""
    valid_temperature = f"if({IS_VALID_TEMPERATURE}, temperature, NULL)"
    return (
        readings.groupBy(MAC, *aliased_exprs(bucket_start=bucket_start("time", HOUR)))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                avg_temperature=f"avg({valid_temperature})",
                min_temperature=f"min({valid_temperature})",
                max_temperature=f"max({valid_temperature})",
                avg_humidity=f"avg(if({IS_VALID_HUMIDITY}, humidity, NULL))",
            )
        )
        .transform(at_sites, devices, spread_by="bucket_start")
        .groupBy("site_ref", "bucket_start")
        .agg(
            *aliased_exprs(
                device_count="count(*)",
                measurement_count="sum(row_count)",
                avg_temperature="avg(avg_temperature)",
                min_temperature="min(min_temperature)",
                max_temperature="max(max_temperature)",
                avg_humidity="avg(avg_humidity)",
            )
        )
    )


def condensation_risk_daily(readings: DataFrame) -> DataFrame:
    """Compute dew point statistics and the frequency of condensation risk per device and day."""
    risk_count_expr = f"count_if(temperature - dew_point < {CONDENSATION_MARGIN})"
    return (
        readings.filter(
            f"{IS_VALID_TEMPERATURE} AND {IS_VALID_HUMIDITY} AND humidity > 0"
        )
        .selectExpr("*", f"{dew_point('temperature', 'humidity')} AS dew_point")
        .groupBy(MAC, *aliased_exprs(day=utc_day("time")))
        .agg(
            *aliased_exprs(
                reading_count="count(*)",
                avg_dew_point="avg(dew_point)",
                max_dew_point="max(dew_point)",
                risk_count=risk_count_expr,
                risk_share=f"{risk_count_expr} / count(*)",
            )
        )
    )


def warmest_devices_daily(
    readings: DataFrame, devices: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` devices by peak temperature per site and day. Ties go to the earlier peak."""
    rank_window = over_clause(["site_ref", "day"], f"peak.coldness, peak.time, {MAC}")
    return (
        readings.filter(IS_VALID_TEMPERATURE)
        .groupBy(*aliased_exprs(day=utc_day("time")), MAC)
        .agg(*aliased_exprs(peak="min(struct(-temperature AS coldness, time))"))
        .transform(at_sites, devices, spread_by="day")
        .selectExpr(
            "site_ref",
            "day",
            f"row_number() {rank_window} AS place",
            MAC,
            "-peak.coldness AS peak_temperature",
            "peak.time AS peak_time",
        )
        .filter(f"place <= {top_n}")
    )


def site_peer_deviation(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Summarize, per day, how far each device's hourly mean temperatures are from the site median."""
    hourly_means = mean_temperatures(readings)
    group_keys = ["site_ref", "bucket_start"]
    large_sites = (
        devices.filter("site_ref IS NOT NULL")
        .groupBy("site_ref")
        .count()
        .filter(f"count > {tuning.group_rows(devices.sparkSession)}")
    )

    def with_window_median(site_devices: DataFrame) -> DataFrame:
        return at_sites(
            hourly_means, site_devices, spread_by="bucket_start"
        ).selectExpr(
            "*",
            f"count(*) {over_clause(group_keys)} >= {MIN_PEERS} AS has_peers",
            f"median(mean) {over_clause(group_keys)} AS median",
        )

    def with_histogram_median(site_devices: DataFrame) -> DataFrame:
        means_with_site = at_sites(hourly_means, site_devices, spread_by="bucket_start")
        positions = {**quantiles.MIDDLE, "last_required": str(MIN_PEERS)}
        histogram = quantiles.histogram(means_with_site, group_keys, "mean")
        median_bounds = quantiles.values_at_positions(
            histogram, group_keys, "mean", positions, ["floor(mean * 1000)"]
        )
        return lookup_join(
            means_with_site, median_bounds, group_keys, "inner", spread_by=MAC
        ).selectExpr(
            *means_with_site.columns,
            "last_required IS NOT NULL AS has_peers",
            f"{quantiles.MEDIAN} AS median",
        )

    # A site has at most one row per device and hour, so the registry shows which sites fit in one task.
    if large_sites.isEmpty():
        means_with_median = with_window_median(devices)
    else:
        small_site_devices, large_site_devices = (
            lookup_join(devices, large_sites, ["site_ref"], how, spread_by=MAC)
            for how in ("left_anti", "left_semi")
        )
        means_with_median = with_window_median(small_site_devices).unionByName(
            with_histogram_median(large_site_devices)
        )

    return (
        means_with_median.filter("has_peers")
        .groupBy(MAC, *aliased_exprs(day=utc_day("bucket_start")), "site_ref")
        .agg(
            *aliased_exprs(
                hours_compared="count(*)",
                mean_deviation="avg(mean - median)",
                max_abs_deviation="max(abs(mean - median))",
            )
        )
    )
