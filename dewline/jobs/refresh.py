"""Keep the stored rollups in sync with the stored readings.

Buckets are always recomputed from the readings rather than updated with deltas, because a
correction may retract an earlier minimum or maximum. A bucket is therefore final once its readings
expire: recomputing it from a late-arriving reading alone would overwrite the full statistics.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from dewline import tuning
from dewline.concurrency import run_concurrently
from dewline.functions.clock import (
    MINUTE,
    bucket_start,
    ceil_to,
    floor_to,
    in_time_range,
)
from dewline.functions.expressions import aliased_exprs
from dewline.jobs.ingest import upsert_readings
from dewline.operators.joins import lookup_join, materialize_for_lookup
from dewline.operators.registry import filter_valid_arrivals
from dewline.operators.rollups import (
    HOURLY,
    REFRESH_LOOKBACK,
    ROLLUPS,
    WEIGHTS,
    Rollup,
    half_hour_sums,
    long_term_rollups,
    refresh_window,
    roll_up,
    roll_up_sums,
    get_rollup_by_width,
)
from dewline.operators.sketches import daily_activity
from dewline.operators.versions import last_write_wins
from dewline.schemas import MAC
from dewline.sources.scratch import materialize
from dewline.sources.store import Store
from dewline.sources.table import (
    Table,
    TableSpec,
    folders_between,
    folders_for_rows,
    last_write_number,
)


def build_rollup(
    store: Store, rollup: Rollup, readings: DataFrame, until: datetime | None = None
) -> None:
    """Write rollup buckets for the full history, or only those that have closed by ``until``."""
    closed_readings = readings.filter(
        in_time_range("time", None, until and floor_to(until, rollup.width))
    )
    store.rollup(rollup).put(roll_up(closed_readings, rollup))


def refresh_rollup(
    store: Store,
    width: timedelta,
    as_of: datetime,
    start_offset: timedelta = REFRESH_LOOKBACK,
    end_offset: timedelta = timedelta(0),
) -> None:
    """Refresh the buckets fully contained in ``[as_of - start_offset, as_of - end_offset)``.

    All other buckets are unchanged. Buckets covered by the previous refresh are recomputed only if
    a reading has since been written to them. Compaction does not count as a write.
    """
    _refresh(store, [get_rollup_by_width(width)], as_of, start_offset, end_offset)


def refresh_rollups(store: Store, as_of: datetime) -> None:
    """Refresh both rollups over the last seven days, in one pass over the readings.

    Intended to run every five minutes.
    """
    _refresh(store, ROLLUPS, as_of)


def backfill_stale_rollups(
    store: Store,
    arrivals: DataFrame,
    as_of: datetime,
    rollups: Sequence[Rollup] = ROLLUPS,
) -> DataFrame:
    """Upsert decoded readings and recompute affected buckets older than the refresh window.

    Returns the recomputed hourly buckets with counts of added and changed readings. Buckets are
    written before the readings so that a retry after an interruption detects the same changes.
    """
    reading_key = [MAC, "time"]
    bucket_key = [MAC, "bucket_start"]
    backfill_range = store.readings.complete_since(), refresh_window(HOURLY, as_of)[0]
    late_arrivals = arrivals.filter(in_time_range("time", *backfill_range))
    late_readings = last_write_wins(
        filter_valid_arrivals(late_arrivals, store.devices.read()), reading_key
    )
    affected_folders = folders_for_rows(store.readings.folders(), late_arrivals, "time")
    existing = store.readings.read_folders(
        affected_folders, ["seq"], keep=_build_affected_filter(late_readings, HOURLY)
    )
    measures = "struct(temperature, humidity)"
    merged = materialize(
        existing.selectExpr(*reading_key, f"{measures} AS old", "seq AS old_seq")
        .join(
            late_readings.selectExpr(*reading_key, f"{measures} AS new", "seq"),
            reading_key,
            "full",
        )
        .selectExpr(
            *reading_key, "old", "if(new IS NULL OR seq < old_seq, old, new) AS final"
        )
        .selectExpr(
            *reading_key, "final.*", "old IS NULL AS added", "old != final AS changed"
        )
    )
    changes = merged.filter("added OR changed")

    def recompute_buckets(rollup: Rollup) -> None:
        store.rollup(rollup).put(
            roll_up(merged.transform(_build_affected_filter(changes, rollup)), rollup)
        )

    run_concurrently(
        store.spark, *(partial(recompute_buckets, rollup) for rollup in rollups)
    )
    upsert_readings(store, arrivals)

    counts = changes.groupBy(
        MAC, *aliased_exprs(bucket_start=bucket_start("time", HOURLY.width))
    ).agg(
        *aliased_exprs(added_rows="count_if(added)", changed_rows="count_if(changed)")
    )
    return counts.join(roll_up(merged, HOURLY), bucket_key).selectExpr(
        *counts.columns, "measurement_count", "avg_temperature", "avg_humidity"
    )


def repair_late_buckets(
    store: Store, received_since: datetime, as_of: datetime
) -> None:
    """Recompute buckets older than the refresh window that contain recently received readings.

    Use this for late-arriving data that ingestion has already written to the store.
    """
    readings = store.readings
    backfill_range = readings.complete_since(), refresh_window(HOURLY, as_of)[0]
    folders = readings.folders(*backfill_range)
    late_readings = materialize(
        readings.scan(folders)
        .filter(
            f"{in_time_range('time', *backfill_range)} AND {in_time_range('reception_time', received_since, None)}"
        )
        .selectExpr(MAC, "time")
    )

    def recompute_buckets(rollup: Rollup) -> None:
        if (
            affected_readings := _read_affected_readings(
                readings, folders, late_readings, rollup
            )
        ) is not None:
            store.rollup(rollup).put(roll_up(affected_readings, rollup))

    run_concurrently(
        store.spark, *(partial(recompute_buckets, rollup) for rollup in ROLLUPS)
    )


def read_rollup_buckets(store: Store) -> DataFrame:
    """Return the union of both stored rollups, distinguished by ``width_minutes``."""
    rollup_dfs = (
        store.rollup(rollup)
        .read()
        .selectExpr(f"{rollup.width // MINUTE} AS width_minutes", "*")
        for rollup in ROLLUPS
    )
    return reduce(DataFrame.unionByName, rollup_dfs)


def rebuild_long_term_rollups(store: Store) -> Table:
    """Rebuild the daily, weekly and monthly statistics from the stored hourly rollup."""
    period_stats = long_term_rollups(store.rollup(HOURLY).read(extra=WEIGHTS))
    key = (MAC, "grain", "period_start")
    table = store.table(TableSpec("long_term_rollups", period_stats.schema, key))
    table.rewrite(table.folders(), lambda _: period_stats)
    return table


def summarize_activity(
    store: Store, readings: DataFrame, heartbeats: DataFrame
) -> Table:
    """Upsert a mergeable summary per day. Inputs must cover full days; other days are unchanged."""
    daily_summaries = daily_activity(readings, heartbeats)
    table = store.table(
        TableSpec("daily_activity", daily_summaries.schema, key=("day",))
    )
    table.put(daily_summaries)
    return table


def _refresh(
    store: Store, rollups: Sequence[Rollup], as_of: datetime, *offsets: timedelta
) -> None:
    """Refresh each rollup, checkpointing its window and the last readings write it processed."""
    readings = store.readings
    coarsest_rollup = max(rollups, key=lambda rollup: rollup.width)
    folders = readings.folders()
    retention_cutoff = readings.complete_since()
    windows, uncovered_ranges, last_processed_write = {}, [], last_write_number(folders)
    for rollup in rollups:
        start, end = refresh_window(rollup, as_of, *offsets)
        windows[rollup] = start, end = max(start, retention_cutoff or start), end
        checkpoint = store.rollup(rollup).version().notes
        covered_from, covered_until = (
            (
                min(max(datetime.fromisoformat(checkpoint[bound]), start), end)
                if checkpoint
                else start
            )
            for bound in ("start", "end")
        )
        uncovered_ranges += [(start, covered_from), (covered_until, end)]
        if covered_from < covered_until:
            last_processed_write = min(last_processed_write, checkpoint.get("seen", 0))

    periods = [
        (floor_to(start, coarsest_rollup.width), ceil_to(end, coarsest_rollup.width))
        for start, end in uncovered_ranges
        if start < end
    ]
    is_uncovered = (
        " OR ".join(in_time_range("time", *period) for period in periods) or "false"
    )
    folders_to_read = sorted(
        {folder for period in periods for folder in folders_between(folders, *period)}
    )
    input_dfs = (
        [readings.read_folders(folders_to_read, where=is_uncovered)]
        if folders_to_read
        else []
    )

    refresh_range = min(start for start, _ in windows.values()), max(
        end for _, end in windows.values()
    )
    if new_folders := [
        f
        for f in folders_between(folders, *refresh_range)
        if last_write_number([f]) > last_processed_write
    ]:
        changes = readings.scan(new_folders).filter(
            f"{in_time_range('time', *refresh_range)} AND NOT ({is_uncovered})"
        )
        if (
            affected_readings := _read_affected_readings(
                readings, folders, changes, coarsest_rollup
            )
        ) is not None:
            input_dfs.append(affected_readings)
    if not input_dfs:
        return

    sums = half_hour_sums(reduce(DataFrame.unionByName, input_dfs))
    sums = materialize(sums) if len(rollups) > 1 else sums

    def update_rollup(rollup: Rollup) -> None:
        start, end = windows[rollup]
        store.rollup(rollup).put(
            roll_up_sums(sums.filter(in_time_range("half_hour", start, end)), rollup),
            notes={
                "start": start.isoformat(),
                "end": end.isoformat(),
                "seen": last_write_number(folders),
            },
        )

    run_concurrently(
        store.spark, *(partial(update_rollup, rollup) for rollup in rollups)
    )


def _read_affected_readings(
    readings: Table, folders: Sequence[str], changes: DataFrame, rollup: Rollup
) -> DataFrame | None:
    """Return the readings that share a device and bucket with a row in ``changes``, if any."""
    bucket_starts = changes.select(
        *aliased_exprs(start=bucket_start("time", rollup.width))
    )
    return readings.read_around(
        folders, bucket_starts, rollup.width, _build_affected_filter(changes, rollup)
    )


def _build_affected_filter(
    changes: DataFrame, rollup: Rollup
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for readings that share a device and bucket with a row in ``changes``."""
    join_keys = [MAC, "_bucket"]
    bucket_expr = f"{bucket_start('time', rollup.width)} AS _bucket"
    affected_buckets = materialize_for_lookup(
        changes.selectExpr(MAC, bucket_expr).distinct()
    )
    can_broadcast = affected_buckets.count() <= tuning.broadcast_rows(
        changes.sparkSession
    )

    def filter_affected(readings: DataFrame) -> DataFrame:
        bucketed = readings.selectExpr("*", bucket_expr)
        return lookup_join(
            bucketed,
            affected_buckets,
            join_keys,
            "left_semi",
            spread_by="time",
            may_broadcast=can_broadcast,
        )

    return filter_affected
