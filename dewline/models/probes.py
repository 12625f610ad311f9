"""Sensor models: offset calibration, level shift detection and seasonal anomaly scoring."""

from datetime import datetime

from pyspark.sql import DataFrame

from dewline import tuning
from dewline.functions.clock import (
    HOUR,
    bucket_number,
    hour_of_day,
    to_micros,
    is_plausible_time,
    in_time_range,
)
from dewline.functions.expressions import aliased_exprs
from dewline.functions.measures import IS_VALID_TEMPERATURE
from dewline.models import kernels
from dewline.operators.climate import mean_temperatures
from dewline.operators.joins import lookup_join, materialize_for_lookup
from dewline.operators.registry import at_sites
from dewline.schemas import MAC
from dewline.sources.scratch import materialize


def calibrate_sensor_offsets(
    readings: DataFrame, devices: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each sensor's temperature offset from its site; positive means it reads warmer.

    An hourly mean is modelled as the site's level in that hour plus the device's offset, which
    avoids bias when devices were active in different periods. Levels and offsets are fitted
    alternately, over the hours in which at least two of the site's devices reported.

    Sites are fitted independently. A site small enough for one task runs all iterations there,
    after a single shuffle. Larger sites run the same iterations as joins and aggregations.
    """
    spark = readings.sparkSession
    hourly_means = materialize(
        at_sites(_hourly_means(readings), devices, spread_by="hour")
    )
    large_sites = (
        hourly_means.groupBy("site_ref")
        .count()
        .where(f"count > {tuning.group_rows(spark)}")
    )

    def estimate_offsets_in_pandas(site_means: DataFrame) -> DataFrame:
        return site_means.groupBy("site_ref").applyInPandas(
            lambda pdf: kernels.fit_site_offsets(pdf, iterations),
            f"{MAC} string, site_ref string, hours_used long, temperature_offset double",
        )

    if large_sites.isEmpty():
        return estimate_offsets_in_pandas(hourly_means)
    large_sites = materialize_for_lookup(large_sites)
    small_site_means, large_site_means = (
        lookup_join(hourly_means, large_sites, ["site_ref"], how, spread_by=MAC)
        for how in ("left_anti", "left_semi")
    )
    return estimate_offsets_in_pandas(small_site_means).unionByName(
        _estimate_offsets_with_joins(large_site_means, iterations)
    )


def detect_level_shifts(readings: DataFrame, penalty: float = 100) -> DataFrame:
    """Split each device's history into the best-fitting constant-level segments.

    Readings are aggregated to hourly means first, so group size is bounded by the time span
    regardless of reporting rate. ``penalty`` is the reduction in squared error required to add
    a segment.
    """
    hourly_means = _hourly_means(readings.where(is_plausible_time("time")))
    return (
        hourly_means.repartition(tuning.shuffle_partitions(readings.sparkSession), MAC)
        .groupBy(MAC)
        .applyInPandas(
            lambda pdf: kernels.segment_by_level_shift(pdf, penalty),
            f"{MAC} string, first_hour long, last_hour long, hour_count long,"
            " avg_temperature double",
        )
        .selectExpr(
            MAC,
            f"timestamp_micros(first_hour * {to_micros(HOUR)}) AS first_hour",
            f"timestamp_micros(last_hour * {to_micros(HOUR)}) AS last_hour",
            "hour_count",
            "avg_temperature",
        )
    )


def seasonal_anomaly_scores(
    readings: DataFrame, split: datetime, min_readings: int = 6, min_stddev: float = 0.5
) -> DataFrame:
    """Compute z-scores for readings from ``split`` onwards, per device and hour of day.

    Baselines use the readings before ``split``. ``min_stddev`` prevents noise from producing high
    scores in a very stable room. The score is null if the baseline has fewer than
    ``min_readings`` readings.
    """
    group_keys = [MAC, "hour_of_day"]
    valid_readings = readings.where(IS_VALID_TEMPERATURE).selectExpr(
        MAC, "time", "temperature", f"{hour_of_day('time')} AS hour_of_day"
    )
    baselines = (
        valid_readings.where(in_time_range("time", None, split))
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                n="count(*)",
                expected="avg(temperature)",
                spread="stddev_samp(temperature)",
            )
        )
        .where(f"n >= {min_readings}")
    )
    readings_to_score = valid_readings.where(in_time_range("time", split, None))
    return lookup_join(
        readings_to_score,
        materialize_for_lookup(baselines),
        group_keys,
        "left",
        spread_by="time",
    ).selectExpr(
        MAC,
        "time",
        "temperature",
        "expected AS expected_temperature",
        f"(temperature - expected) / greatest(spread, {min_stddev}D) AS score",
    )


def _hourly_means(readings: DataFrame) -> DataFrame:
    hour_expr = f"{bucket_number('bucket_start', HOUR)} AS hour"
    return mean_temperatures(readings).selectExpr(MAC, hour_expr, "mean")


def _estimate_offsets_with_joins(hourly_means: DataFrame, iterations: int) -> DataFrame:
    site_hour_keys = ["site_ref", "hour"]
    shared_hours = hourly_means.groupBy(*site_hour_keys).count().where("count >= 2")
    overlapping = materialize(
        lookup_join(
            hourly_means, shared_hours, site_hour_keys, "left_semi", spread_by=MAC
        )
    )

    def aggregate_offsets(df: DataFrame, offset_expr: str) -> DataFrame:
        agg_exprs = aliased_exprs(hours_used="count(*)", temperature_offset=offset_expr)
        return materialize(df.groupBy(MAC, "site_ref").agg(*agg_exprs))

    offsets = aggregate_offsets(overlapping, "0D")
    for _ in range(iterations):
        levels = (
            overlapping.join(offsets.selectExpr(MAC, "temperature_offset"), MAC)
            .groupBy(*site_hour_keys)
            .agg(*aliased_exprs(level="avg(mean - temperature_offset)"))
        )
        with_levels = lookup_join(
            overlapping,
            materialize_for_lookup(levels),
            site_hour_keys,
            "inner",
            spread_by=MAC,
        )
        offsets = aggregate_offsets(with_levels, "avg(mean - level)")
    return offsets
