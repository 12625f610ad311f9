"""Windowed aggregations over a stream of readings, with support for corrections."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.functions.clock import bucket_number, to_micros, shift_timestamp
from dewline.functions.expressions import aliased_exprs
from dewline.functions.measures import IS_VALID_TEMPERATURE
from dewline.jobs.refresh import refresh_rollups
from dewline.operators.joins import lookup_join
from dewline.operators.registry import filter_valid_arrivals, at_sites
from dewline.schemas import MAC
from dewline.sources.scratch import materialize
from dewline.sources.store import Store
from dewline.sources.table import TableSpec
from dewline.streaming.runner import start_job, wall_clock

SLIDE = timedelta(minutes=15)
SLIDES_PER_WINDOW = 4

SITE_WINDOWS = TableSpec(
    "site_windows",
    StructType()
    .add("site_ref", "string")
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("reading_count", "long")
    .add("device_count", "long")
    .add("avg_temperature", "double")
    .add("max_temperature", "float"),
    key=("site_ref", "window_start"),
    day_of="window_start",
)


def track_rollups(
    arrivals: DataFrame,
    store: Store,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Upsert a stream of decoded readings and refresh both rollups after each batch.

    The refresh window is based on ``clock`` rather than event time, so a future-dated reading
    never causes other readings to be treated as late.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.readings.upsert(filter_valid_arrivals(batch_df, store.devices.read()))
        refresh_rollups(store, clock())

    return start_job(arrivals, store, "rollups", process_batch, every)


def track_site_windows(
    arrivals: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert decoded readings and maintain one-hour sliding window temperature stats per site."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        devices = store.devices.read()
        if new_folders := store.readings.upsert(
            filter_valid_arrivals(batch_df, devices)
        ):
            if (
                windows := _recompute_affected_windows(store, devices, new_folders)
            ) is not None:
                store.table(SITE_WINDOWS).put(windows)

    return start_job(arrivals, store, "site_windows", process_batch, every)


def site_windows(store: Store) -> DataFrame:
    """Return the non-empty windows maintained by :func:`track_site_windows`."""
    return store.table(SITE_WINDOWS).read().filter("reading_count > 0")


def _recompute_affected_windows(
    store: Store, devices: DataFrame, new_folders: Sequence[str]
) -> DataFrame | None:
    """Recompute every window that contains a newly written reading, using the stored readings."""
    slide_expr = f"{bucket_number('time', SLIDE)} AS slide"
    max_offset = SLIDES_PER_WINDOW - 1
    windows_expr = f"explode(sequence(slide - {max_offset}, slide)) AS window"
    window_slides_expr = f"explode(sequence(window, window + {max_offset})) AS slide"

    def with_site_and_slide(readings: DataFrame) -> DataFrame:
        return at_sites(readings.selectExpr("*", slide_expr), devices, spread_by="time")

    affected_windows = materialize(
        with_site_and_slide(store.readings.read_folders(new_folders))
        .selectExpr("site_ref", windows_expr)
        .distinct()
    )
    required_slides = affected_windows.selectExpr(
        "site_ref", window_slides_expr
    ).distinct()
    window_starts = affected_windows.selectExpr(
        f"timestamp_micros(window * {to_micros(SLIDE)}) AS window_start"
    )

    def filter_to_affected_windows(df: DataFrame) -> DataFrame:
        keyed = with_site_and_slide(df)
        return lookup_join(
            keyed, required_slides, ["site_ref", "slide"], "left_semi", spread_by="time"
        )

    folders = store.readings.folders()
    window_duration = SLIDE * SLIDES_PER_WINDOW
    readings = store.readings.read_around(
        folders, window_starts, window_duration, filter_to_affected_windows
    )
    if readings is None:
        return None

    # Keep invalid temperatures as nulls so that a window emptied by a correction is still written.
    valid_temp = f"if({IS_VALID_TEMPERATURE}, temperature, NULL)"
    merge_aggs = aliased_exprs(n="sum(n)", total="sum(total)", peak="max(peak)")
    return (
        readings.selectExpr("*", slide_expr)
        .groupBy(MAC, "slide")
        .agg(
            *aliased_exprs(
                n=f"count({valid_temp})",
                total=f"sum({valid_temp})",
                peak=f"max({valid_temp})",
            )
        )
        .transform(at_sites, devices, spread_by="slide")
        .selectExpr("*", windows_expr)
        .groupBy("site_ref", "window", MAC)
        .agg(*merge_aggs)
        .groupBy("site_ref", "window")
        .agg(*merge_aggs, *aliased_exprs(device_count="count_if(n > 0)"))
        .join(affected_windows, ["site_ref", "window"])
        .selectExpr(
            "site_ref",
            f"timestamp_micros(window * {to_micros(SLIDE)}) AS window_start",
            f"{shift_timestamp('window_start', window_duration)} AS window_end",
            "n AS reading_count",
            "device_count",
            "try_divide(total, n) AS avg_temperature",
            "peak AS max_temperature",
        )
    )
