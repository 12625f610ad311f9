"""Temperature and humidity statistics per device and period."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import (
    HOUR,
    as_utc,
    bucket_start,
    ceil_to,
    floor_to,
    shift_timestamp,
    utc_day,
)
from dewline.functions.expressions import aliased_exprs
from dewline.schemas import MAC

MEASURES = ("temperature", "humidity")

# Non-null counts that weight each mean, so buckets can be merged without the raw readings.
WEIGHTS = tuple(f"{measure}_count" for measure in MEASURES)

# How far back a refresh looks for late and corrected readings.
REFRESH_LOOKBACK = timedelta(days=7)

# How often the rollups are refreshed.
REFRESH_PERIOD = timedelta(minutes=5)

_BUCKET_COLUMNS = (MAC, "bucket_start", "bucket_end")
_STATISTICS = {
    f"{agg_func}_{measure}": f"{agg_func}({measure})"
    for measure in MEASURES
    for agg_func in ("avg", "min", "max")
}


@dataclass(frozen=True)
class Rollup:
    """A rollup definition: bucket width, what ``measurement_count`` counts, and output columns."""

    name: str
    width: timedelta
    counted: str
    columns: tuple[str, ...]


SEMI_HOURLY = Rollup(
    "sensor_data_semi_hourly",
    HOUR / 2,
    "temperature",
    (*_BUCKET_COLUMNS, "measurement_count", *_STATISTICS),
)
HOURLY = Rollup(
    "sensor_data_hourly",
    HOUR,
    "*",
    (*_BUCKET_COLUMNS, *_STATISTICS, "measurement_count"),
)
ROLLUPS = (SEMI_HOURLY, HOURLY)


def get_rollup_by_width(width: timedelta) -> Rollup:
    """Return the rollup with the given bucket width."""
    for rollup in ROLLUPS:
        if rollup.width == width:
            return rollup
    raise ValueError(f"no rollup has buckets of {width}")


def roll_up(readings: DataFrame, rollup: Rollup) -> DataFrame:
    """Aggregate readings into the rollup's non-empty buckets, including the ``WEIGHTS`` columns."""
    weights = {name: f"count({measure})" for name, measure in zip(WEIGHTS, MEASURES)}
    return (
        readings.groupBy(
            MAC, *aliased_exprs(bucket_start=bucket_start("time", rollup.width))
        )
        .agg(
            *aliased_exprs(
                measurement_count=f"count({rollup.counted})", **_STATISTICS, **weights
            )
        )
        .selectExpr(
            "*", f"{shift_timestamp('bucket_start', rollup.width)} AS bucket_end"
        )
        .selectExpr(*rollup.columns, *weights)
    )


def half_hour_sums(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per device and ``half_hour``, for use by both rollups."""
    partial_aggs = {
        f"{agg_func}_{measure}": f"{agg_func}({measure})"
        for measure in MEASURES
        for agg_func in ("count", "sum", "min", "max")
    }
    half_hour = aliased_exprs(half_hour=bucket_start("time", SEMI_HOURLY.width))
    return readings.groupBy(MAC, *half_hour).agg(
        *aliased_exprs(count_rows="count(*)", **partial_aggs)
    )


def roll_up_sums(partials_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Merge the output of :func:`half_hour_sums` into the same result as :func:`roll_up`."""
    agg_exprs = {
        "measurement_count": f"sum(count_{rollup.counted.replace('*', 'rows')})"
    }
    for measure, weight in zip(MEASURES, WEIGHTS):
        agg_exprs[weight] = f"sum(count_{measure})"
        agg_exprs[f"avg_{measure}"] = (
            f"try_divide(sum(sum_{measure}), sum(count_{measure}))"
        )
        agg_exprs |= {
            f"{agg_func}_{measure}": f"{agg_func}({agg_func}_{measure})"
            for agg_func in ("min", "max")
        }
    return (
        partials_df.groupBy(
            MAC, *aliased_exprs(bucket_start=bucket_start("half_hour", rollup.width))
        )
        .agg(*aliased_exprs(**agg_exprs))
        .selectExpr(
            "*", f"{shift_timestamp('bucket_start', rollup.width)} AS bucket_end"
        )
        .selectExpr(*rollup.columns, *WEIGHTS)
    )


def sensor_data_semi_hourly(readings: DataFrame) -> DataFrame:
    """Compute statistics per device and half hour, counting non-null temperatures."""
    return roll_up(readings, SEMI_HOURLY).selectExpr(*SEMI_HOURLY.columns)


def sensor_data_hourly(readings: DataFrame) -> DataFrame:
    """Compute statistics per device and hour, counting all rows."""
    return roll_up(readings, HOURLY).selectExpr(*HOURLY.columns)


def sort_newest_first(buckets: DataFrame) -> DataFrame:
    """Sort buckets for display: newest first, then by device."""
    return buckets.orderBy(F.desc("bucket_start"), MAC)


def refresh_window(
    rollup: Rollup,
    as_of: datetime,
    start_offset: timedelta = REFRESH_LOOKBACK,
    end_offset: timedelta = timedelta(0),
) -> tuple[datetime, datetime]:
    """Return the time range of whole buckets in ``[as_of - start_offset, as_of - end_offset)``."""
    start = ceil_to(as_utc(as_of) - start_offset, rollup.width)
    return start, max(start, floor_to(as_utc(as_of) - end_offset, rollup.width))


def long_term_rollups(hourly: DataFrame) -> DataFrame:
    """Aggregate :func:`roll_up`'s hourly buckets by day, week (starting Monday) and month.

    Means are weighted, so the results match aggregating the period's raw readings directly.
    """
    agg_funcs = {"measurement_count": "sum", "hours_covered": "sum"}
    total_exprs, stat_exprs = [], []
    for measure in MEASURES:
        agg_funcs |= {
            f"{measure}_total": "sum",
            f"{measure}_count": "sum",
            f"min_{measure}": "min",
            f"max_{measure}": "max",
        }
        total_exprs.append(f"avg_{measure} * {measure}_count AS {measure}_total")
        mean_expr = f"try_divide({measure}_total, {measure}_count) AS avg_{measure}"
        stat_exprs += [mean_expr, f"min_{measure}", f"max_{measure}"]
    agg_exprs = aliased_exprs(
        **{name: f"{agg_func}({name})" for name, agg_func in agg_funcs.items()}
    )

    periods_expr = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    return (
        hourly.selectExpr(
            "*", f"{utc_day('bucket_start')} AS day", "1 AS hours_covered", *total_exprs
        )
        .groupBy(MAC, "day")
        .agg(*agg_exprs)
        .selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy(MAC, "grain", "period_start")
        .agg(*agg_exprs)
        .selectExpr(
            MAC,
            "grain",
            "period_start",
            "measurement_count",
            "hours_covered",
            *stat_exprs,
        )
    )
