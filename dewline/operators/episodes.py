"""Anomaly detection on readings: stuck sensors, temperature excursions and spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dewline.functions.clock import HOUR, to_micros, micros_between
from dewline.functions.measures import IS_VALID_TEMPERATURE
from dewline.operators.joins import lookup_join
from dewline.operators.series import (
    slice_by_time,
    summarize_runs,
    with_trailing_aggregates,
)
from dewline.schemas import MAC

TEMPERATURE_LIMIT = 28


def stuck_sensors(
    readings: DataFrame, min_readings: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find long runs of unchanged temperature and humidity, skipping incomplete readings."""
    measures = ["temperature", "humidity"]
    duration = micros_between("run_start", "run_end")
    return summarize_runs(
        slice_by_time(readings.dropna(subset=measures)),
        [MAC],
        "time",
        measures,
        "this.temperature != previous.temperature OR this.humidity != previous.humidity",
        {
            "run_start": ("min", "time"),
            "run_end": ("max", "time"),
            "reading_count": ("sum", "1"),
            **{measure: ("min", measure) for measure in measures},
        },
        having=f"reading_count >= {min_readings} AND {duration} >= {to_micros(min_duration)}",
    )


def temperature_excursions(
    readings: DataFrame,
    devices: DataFrame,
    threshold: float = TEMPERATURE_LIMIT,
    max_gap: timedelta = timedelta(minutes=30),
    min_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find sustained runs of readings above ``threshold``, each with its peak and the device's site."""
    gap = micros_between("previous.time", "this.time")
    flagged = readings.filter(IS_VALID_TEMPERATURE).selectExpr(
        "*", f"temperature > {threshold} AS above"
    )
    duration = micros_between("excursion_start", "excursion_end")
    excursions = summarize_runs(
        slice_by_time(flagged),
        [MAC],
        "time",
        ["above"],
        f"this.above != previous.above OR {gap} > {to_micros(max_gap)}",
        {
            "too_warm": ("max", "above"),
            "excursion_start": ("min", "time"),
            "excursion_end": ("max", "time"),
            "reading_count": ("sum", "1"),
            "peak": ("min", "struct(-temperature AS coldness, time)"),
        },
        having=f"too_warm AND {duration} >= {to_micros(min_duration)}",
    )
    device_sites = devices.selectExpr(MAC, "site_ref")
    return lookup_join(
        excursions, device_sites, [MAC], "left", spread_by="excursion_start"
    ).selectExpr(
        MAC,
        "site_ref",
        "excursion_start",
        "excursion_end",
        "reading_count",
        "-peak.coldness AS peak_temperature",
        "peak.time AS peak_time",
    )


def rolling_temperature_spikes(
    readings: DataFrame,
    threshold: float = 5,
    lookback: timedelta = HOUR,
    min_baseline_count: int = 3,
) -> DataFrame:
    """Find readings more than ``threshold`` degrees from their device's trailing ``lookback`` mean."""
    columns = (MAC, "time", "temperature")
    baselines = with_trailing_aggregates(
        readings.filter(IS_VALID_TEMPERATURE).selectExpr(*columns),
        [MAC],
        "time",
        lookback,
        {"baseline_count": ("sum", "1"), "baseline_total": ("sum", "temperature")},
        include_now=False,
    )
    return baselines.selectExpr(
        *columns,
        "baseline_count",
        "baseline_total / baseline_count AS baseline_mean",
        "temperature - baseline_mean AS deviation",
    ).filter(f"baseline_count >= {min_baseline_count} AND abs(deviation) > {threshold}")
