"""Resampling and smoothing of irregular temperature series for charts and models."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dewline.functions.clock import (
    HOUR,
    bucket_number,
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from dewline.functions.expressions import CUMULATIVE_FRAME, aliased_exprs, over_clause
from dewline.functions.measures import IS_VALID_TEMPERATURE
from dewline.operators.climate import mean_temperatures
from dewline.operators.series import (
    SLICE,
    choose_slice_width,
    slice_by_time,
    with_neighbours,
)
from dewline.schemas import MAC

_POINT_COLUMNS = (MAC, "time", "temperature")

# 2 to this power is far below the largest double, and its inverse is far below double precision.
_HALF_LIVES_PER_ERA = 500


def gap_filled_series(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=30),
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Resample to mean temperatures per ``step``, forward-filling and interpolating short gaps."""
    series_window = over_clause([MAC], "bucket_start")
    micros_to_next = micros_between(
        "bucket_start", f"lead(bucket_start) {series_window}"
    )
    return (
        mean_temperatures(readings, step)
        .selectExpr(
            "*",
            f"{micros_to_next} AS distance",
            f"lead(mean) {series_window} - mean AS rise",
        )
        .selectExpr(
            "*", f"if(distance <= {to_micros(max_gap)}, distance - 1, 0) AS reach"
        )
        .selectExpr("*", f"explode(sequence(0L, reach, {to_micros(step)}L)) AS elapsed")
        .selectExpr(
            MAC,
            "timestamp_micros(unix_micros(bucket_start) + elapsed) AS bucket_start",
            "elapsed > 0 AS filled",
            "mean AS carried_temperature",
            "if(elapsed > 0, mean + rise * elapsed / distance, mean) AS interpolated_temperature",
        )
    )


def time_weighted_hourly(
    readings: DataFrame, max_hold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute time-weighted hourly means. A reading holds until the next, up to ``max_hold``."""
    points_df = slice_by_time(
        readings.filter(IS_VALID_TEMPERATURE).selectExpr(*_POINT_COLUMNS)
    )
    hour_buckets = (
        f"sequence({bucket_number('time', HOUR)}, {bucket_number('held_until', HOUR)})"
    )
    overlap_micros = micros_between(
        "greatest(time, bucket_start)",
        f"least(held_until, {shift_timestamp('bucket_start', HOUR)})",
    )
    return (
        with_neighbours(points_df, [MAC], "time", ["time"])
        .selectExpr(
            *_POINT_COLUMNS,
            f"least(next.time, {shift_timestamp('time', max_hold)}) AS held_until",
        )
        .selectExpr("*", f"explode({hour_buckets}) AS hour")
        .selectExpr(
            "*",
            f"timestamp_micros(hour * {to_micros(HOUR)}) AS bucket_start",
            f"{overlap_micros} AS held",
        )
        .filter("held > 0")
        .groupBy(MAC, "bucket_start")
        .agg(
            *aliased_exprs(
                covered_seconds="sum(held) / 1e6",
                weighted_temperature="sum(double(temperature) * held) / sum(held)",
            )
        )
    )


def downsample_for_charts(
    readings: DataFrame, width: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Keep each bucket's first, last, min and max reading (M4), preserving a line chart's shape."""
    point_struct = "struct(time, temperature)"
    agg_exprs = {
        "first": f"min({point_struct})",
        "last": f"max({point_struct})",
        "min": f"min_by({point_struct}, struct(temperature, time))",
        "max": f"min_by({point_struct}, struct(-temperature, time))",
    }
    return (
        readings.dropna(subset=["temperature"])
        .groupBy(*aliased_exprs(bucket=bucket_number("time", width)), MAC)
        .agg(*aliased_exprs(**{f"_{name}": expr for name, expr in agg_exprs.items()}))
        .selectExpr("*", "inline(array_distinct(array(_first, _last, _min, _max)))")
        .selectExpr(
            *_POINT_COLUMNS,
            *(f"time = _{name}.time AS is_{name}" for name in agg_exprs),
        )
    )


def smooth_temperature_trend(
    readings: DataFrame, half_life: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the exponential moving average (EMA) of each device's temperature.

    The result is exact for irregular intervals. The recurrence expands to a weighted sum of
    temperatures in which each term halves every ``half_life``. Rescaling the terms to a common
    reference time makes this a cumulative sum, computed within each slice and then across the
    slices of a device.
    """

    def decay_expr(start: str, end: str) -> str:
        return f"pow(0.5, {micros_between(start, end)} / {to_micros(half_life)})"

    era_width = half_life * _HALF_LIVES_PER_ERA
    width = min(choose_slice_width(readings), era_width)
    slice_window, running_slice_window = (
        over_clause([SLICE, MAC], "time", frame) for frame in ("", CUMULATIVE_FRAME)
    )
    weighted_term = (
        f"coalesce(1 - {decay_expr('previous_time', 'time')}, 0) * temperature"
    )

    # `rest` is the EMA contribution of the readings after the first one in the slice.
    points_df = (
        slice_by_time(
            readings.filter(IS_VALID_TEMPERATURE).selectExpr(*_POINT_COLUMNS),
            width=width,
        )
        .selectExpr(
            "*",
            f"lag(time) {slice_window} AS previous_time",
            f"lead(time) {slice_window} IS NULL AS closes_slice",
            f"first(time) {running_slice_window} AS first_time",
            f"first(temperature) {running_slice_window} AS first_temperature",
        )
        .selectExpr("*", f"{decay_expr('first_time', 'time')} AS decay")
        .selectExpr(
            "*", f"decay * sum({weighted_term} / decay) {running_slice_window} AS rest"
        )
    )

    series_window = over_clause([MAC], SLICE)
    running_era_window = over_clause([MAC, "era"], SLICE, CUMULATIVE_FRAME)
    previous_era_window = over_clause(
        [MAC], "era", "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    # `opening` is the EMA at the first reading of the slice.
    initial_ema_df = (
        points_df.filter("closes_slice")
        .selectExpr(
            MAC,
            SLICE,
            "first_temperature",
            f"{bucket_number('first_time', era_width)} AS era",
            f"{decay_expr(bucket_start('first_time', era_width), 'first_time')} AS decay",
            f"coalesce({decay_expr(f'lag(time) {series_window}', 'first_time')}, 0) AS carried",
            f"coalesce(lag(rest) {series_window}, 0) AS rest_before",
        )
        .selectExpr(
            "*",
            "(carried * rest_before + (1 - carried) * first_temperature) / decay AS added",
        )
        .selectExpr(
            MAC,
            SLICE,
            f"""decay * (
                sum(added) {running_era_window}
                + coalesce(sum(added) {previous_era_window}, 0) * pow(0.5, {_HALF_LIVES_PER_ERA})
            ) AS opening""",
        )
    )
    return points_df.join(initial_ema_df, [SLICE, MAC]).selectExpr(
        *_POINT_COLUMNS, "opening * decay + rest AS smoothed_temperature"
    )
