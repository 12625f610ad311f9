"""Queries for materialized rollups, rollup refreshes and raw data retention."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.clock import HOUR, utc_day, in_time_range
from dewline.functions.expressions import aliased_exprs
from dewline.jobs import backup, ingest, maintenance, refresh
from dewline.operators import rollups
from dewline.operators.rollups import HOURLY, ROLLUPS, SEMI_HOURLY, Rollup
from dewline.plans.extract import (
    CORE_TABLES,
    SNAPSHOT_TIME,
    TRAFFIC_END,
    read,
    scratch_store,
    create_store_with_rollups,
)
from dewline.schemas import MAC
from dewline.sources.scratch import new_folder
from dewline.sources.table import Table


def sensor_data_semi_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the 30-minute rollup of all readings, newest bucket first."""
    return _complete_rollup(spark, folder, SEMI_HOURLY)


def sensor_data_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the hourly rollup of all readings, newest bucket first."""
    return _complete_rollup(spark, folder, HOURLY)


def long_term_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily, weekly and monthly statistics per device from the hourly rollup."""
    store = scratch_store(spark, folder)
    refresh.build_rollup(store, HOURLY, read(spark, folder, "sensor_data"))
    return refresh.rebuild_long_term_rollups(store).read()


def refresh_rollup(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run an initial refresh of both rollups and return the past week's closed buckets."""
    store = scratch_store(spark, folder, "sensor_data")
    refresh.refresh_rollups(store, as_of)
    return refresh.read_rollup_buckets(store)


def refresh_hourly_rollup(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Upsert the decoded readings, run one refresh, and return the hourly rollup."""
    store = create_store_with_rollups(spark, folder, [HOURLY], until=SNAPSHOT_TIME)
    ingest.upsert_readings(store, read(spark, folder, "reading_arrivals"))
    refresh.refresh_rollup(store, HOURLY.width, as_of)
    return store.rollup(HOURLY).read()


def refresh_semi_hourly_rollup(
    spark: SparkSession,
    folder: str,
    schedule: Sequence[datetime] = (
        TRAFFIC_END - 8 * HOUR,
        TRAFFIC_END - 4 * HOUR,
        TRAFFIC_END,
    ),
) -> DataFrame:
    """Refresh the 30-minute rollup on a schedule, upserting new arrivals before each run."""
    store = create_store_with_rollups(spark, folder, [SEMI_HOURLY], until=SNAPSHOT_TIME)
    arrivals = read(spark, folder, "reading_arrivals")
    for previous, as_of in pairwise([None, *schedule]):
        ingest.upsert_readings(
            store, arrivals.filter(in_time_range("reception_time", previous, as_of))
        )
        refresh.refresh_rollup(store, SEMI_HOURLY.width, as_of)
    return store.rollup(SEMI_HOURLY).read()


def backfill_stale_rollups(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Backfill and return hourly buckets changed by late readings outside the refresh window."""
    store = create_store_with_rollups(spark, folder, [HOURLY], until=SNAPSHOT_TIME)
    arrivals = read(spark, folder, "reading_arrivals")
    return refresh.backfill_stale_rollups(store, arrivals, as_of, [HOURLY])


def repair_late_buckets(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Repair old buckets made stale by late-arriving messages and return both rollups."""
    store = create_store_with_rollups(spark, folder, ROLLUPS, until=SNAPSHOT_TIME)
    ingest.ingest_messages(store, read(spark, folder, "sensor_messages"))
    refresh.repair_late_buckets(store, received_since=SNAPSHOT_TIME, as_of=as_of)
    return refresh.read_rollup_buckets(store)


def apply_retention(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count rows per time series table and day, before and after dropping expired partitions."""
    table_names = ("sensor_data", "device_heartbeats")
    store = scratch_store(spark, folder, *table_names)
    maintenance.apply_retention(store, as_of)
    tagged_dfs = (
        df.select(
            *aliased_exprs(
                table_name=f"'{name}'", day=utc_day("time"), after=str(after_retention)
            )
        )
        for name in table_names
        for df, after_retention in (
            (read(spark, folder, name), False),
            (store.open(name).read(), True),
        )
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "day")
        .agg(
            *aliased_exprs(
                rows_before="count_if(NOT after)", rows_after="count_if(after)"
            )
        )
    )


def maintenance_cycle(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2025, 1, 27, 12, tzinfo=UTC),
) -> DataFrame:
    """Run one maintenance cycle and return raw row counts and rollup totals per device and day."""
    store = create_store_with_rollups(spark, folder, ROLLUPS, copies=["sensor_data"])
    maintenance.run_maintenance(store, as_of)

    def aggregate_daily(df: DataFrame, time_col: str, **agg_exprs: str) -> DataFrame:
        return df.groupBy(MAC, *aliased_exprs(day=utc_day(time_col))).agg(
            *aliased_exprs(**agg_exprs)
        )

    count_expr = "sum(measurement_count)"
    raw_counts = aggregate_daily(store.readings.read(), "time", raw_rows="count(*)")
    semi_hourly_totals = aggregate_daily(
        store.rollup(SEMI_HOURLY).read(), "bucket_start", semi_hourly_count=count_expr
    )
    hourly_totals = aggregate_daily(
        store.rollup(HOURLY).read(),
        "bucket_start",
        hourly_count=count_expr,
        max_temperature="max(max_temperature)",
    )
    return (
        hourly_totals.join(semi_hourly_totals, [MAC, "day"], "left")
        .join(raw_counts, [MAC, "day"], "left")
        .fillna({"raw_rows": 0})
        .selectExpr(
            MAC,
            "day",
            "raw_rows",
            "hourly_count",
            "semi_hourly_count",
            "max_temperature",
        )
    )


def backup_and_restore(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Back up a store, modify it, then restore the backup and summarize it per table and day."""
    store = create_store_with_rollups(spark, folder, ROLLUPS, copies=CORE_TABLES)
    maintenance.apply_retention(store, as_of)
    backup_path = new_folder(spark, "backup")
    restored_store = scratch_store(spark, folder)
    backup.back_up(store, backup_path)
    ingest.upsert_readings(store, read(spark, folder, "reading_arrivals"))
    backup.restore(restored_store, backup_path)

    def select_summary_columns(table: Table) -> DataFrame:
        column_names = table.spec.schema.names
        time_col = table.spec.day_of
        (freshness_col,) = {"updated_at", "reception_time", "bucket_end"}.intersection(
            column_names
        )
        columns = aliased_exprs(
            table_name=f"'{table.spec.name}'",
            chunk=f"string({utc_day(time_col)})" if time_col else "'all'",
            counted=(
                "measurement_count"
                if "measurement_count" in column_names
                else "bigint(NULL)"
            ),
            stamp=freshness_col,
        )
        return table.read().select(*columns)

    return (
        reduce(
            DataFrame.unionByName, map(select_summary_columns, restored_store.tables())
        )
        .groupBy("table_name", "chunk")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                measurement_count="sum(counted)",
                newest="max(stamp)",
            )
        )
    )


def storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return file, byte and row counts for a store's core tables, per table and day."""
    return maintenance.get_storage_usage(scratch_store(spark, folder, *CORE_TABLES))


def _complete_rollup(spark: SparkSession, folder: str, rollup: Rollup) -> DataFrame:
    store = scratch_store(spark, folder)
    refresh.build_rollup(store, rollup, read(spark, folder, "sensor_data"))
    return rollups.sort_newest_first(store.rollup(rollup).read())
