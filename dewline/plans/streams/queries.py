"""Queries that run the streaming jobs against recorded traffic.

The traffic is replayed in several deliveries, with the job stopped and restarted between them.
Each query returns the job's final output table, which is independent of the number of deliveries.
"""

import threading
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.clock import timestamp_literal, utc_day
from dewline.functions.expressions import aliased_exprs
from dewline.jobs.refresh import read_rollup_buckets
from dewline.operators.rollups import ROLLUPS
from dewline.plans.extract import (
    SNAPSHOT_TIME,
    TRAFFIC_END,
    read,
    read_all,
    scratch_store,
    create_store_with_rollups,
)
from dewline.schemas import MAC
from dewline.sources.scratch import materialize
from dewline.sources.store import Store
from dewline.streaming import (
    alerts,
    current_state,
    ingestor,
    link_quality,
    unattended,
    windows,
)
from dewline.streaming.replay import BY_RECEPTION, Inbox, replay

DELIVERIES = 2

# The end of the traffic, the end of its last hour, and a day on which its heartbeats expire.
_IDLE_TIMES = (
    TRAFFIC_END,
    datetime(2024, 1, 31, 7, tzinfo=UTC),
    datetime(2024, 7, 29, 12, tzinfo=UTC),
)


def stream_latest_readings(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the readings and return the latest one for each device."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(current_state.track_latest_readings, store=store)
    replay([read(spark, folder, "reading_arrivals")], "seq", start_query, deliveries)
    return current_state.latest_readings(store)


def stream_device_health(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    as_of: datetime = TRAFFIC_END,
) -> DataFrame:
    """Return each device's current health, with state initialized from the stored heartbeats."""
    store = scratch_store(spark, folder, "devices")
    arrivals, history = read_all(
        spark, folder, "heartbeat_arrivals", "device_heartbeats"
    )
    start_query = partial(
        current_state.track_device_health, store=store, history=history
    )
    replay([arrivals], "seq", start_query, deliveries)
    return current_state.current_health(store, as_of)


def stream_rollups(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    as_of: datetime = TRAFFIC_END,
) -> DataFrame:
    """Return both rollups built from the readings stream, with the clock fixed at ``as_of``."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(windows.track_rollups, store=store, clock=lambda: as_of)
    replay([read(spark, folder, "reading_arrivals")], "seq", start_query, deliveries)
    return read_rollup_buckets(store)


def stream_site_sliding_stats(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return per-site temperature statistics over a one-hour window sliding every 15 minutes."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(windows.track_site_windows, store=store)
    replay([read(spark, folder, "reading_arrivals")], "seq", start_query, deliveries)
    return windows.site_windows(store)


def stream_offline_alerts(
    spark: SparkSession,
    folder: str,
    deliveries: int = DELIVERIES,
    as_of: datetime = TRAFFIC_END,
) -> DataFrame:
    """Return offline alerts (no heartbeat for 30 minutes) and recoveries up to ``as_of``."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(alerts.track_offline_alerts, store=store, until=as_of)
    input_dfs = read_all(spark, folder, "heartbeat_arrivals")
    replay(input_dfs, BY_RECEPTION, start_query, deliveries, in_order=True)
    alerts.raise_overdue_alerts(store, as_of)
    return store.table(alerts.OFFLINE_ALERTS).read()


def stream_temperature_alerts(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return temperature alerts, which are raised above 28 °C and cleared below 26 °C."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(alerts.track_temperature_alerts, store=store)
    replay(
        [read(spark, folder, "reading_arrivals")],
        "seq",
        start_query,
        deliveries,
        in_order=True,
    )
    return store.table(alerts.TEMPERATURE_ALERTS).read()


def stream_readings_with_signal(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return each streamed reading joined with the heartbeats from the preceding five minutes."""
    store = scratch_store(spark, folder)
    input_dfs = read_all(spark, folder, "reading_arrivals", "heartbeat_arrivals")
    start_query = partial(link_quality.track_readings_with_signal, store=store)
    replay(input_dfs, BY_RECEPTION, start_query, deliveries)
    return store.table(link_quality.READINGS_WITH_SIGNAL).read()


def stream_ingest_metrics(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return accepted and rejected message and byte counts by five-minute window and reason."""
    store = scratch_store(spark, folder, "devices")
    start_query = partial(ingestor.track_ingest_metrics, store=store)
    replay([read(spark, folder, "sensor_messages")], "seq", start_query, deliveries)
    return ingestor.ingest_metrics(store)


def run_unattended(
    spark: SparkSession, folder: str, snapshot_times: Sequence[datetime] = _IDLE_TIMES
) -> DataFrame:
    """Summarize the store at each snapshot time while one ingestor consumes the log, then idles."""
    tables_to_copy = "devices", "sensor_data", "device_heartbeats"
    store = create_store_with_rollups(
        spark, folder, ROLLUPS, SNAPSHOT_TIME, tables_to_copy
    )
    inbox = Inbox(read(spark, folder, "sensor_messages"))
    stop_event = threading.Event()
    snapshots = []
    inbox.deliver("true")

    def clock() -> datetime:
        return snapshot_times[len(snapshots)]

    def take_snapshot() -> None:
        summary_df = _summarize_store_daily(store).selectExpr(
            f"{timestamp_literal(clock())} AS as_of", "*"
        )
        snapshots.append(materialize(summary_df))
        if len(snapshots) == len(snapshot_times):
            stop_event.set()

    unattended.run_unattended(
        inbox.stream(),
        store,
        stop_event,
        every=timedelta(seconds=1),
        clock=clock,
        when_settled=take_snapshot,
    )
    return reduce(DataFrame.unionByName, snapshots)


def _summarize_store_daily(store: Store) -> DataFrame:
    """Aggregate the readings, heartbeats and both rollups by device and day."""
    columns_by_table = {
        store.readings: aliased_exprs(counted="bigint(NULL)", peak="temperature"),
        store.heartbeats: aliased_exprs(counted="bigint(NULL)", peak="float(NULL)"),
    }
    for rollup in ROLLUPS:
        columns_by_table[store.rollup(rollup)] = aliased_exprs(
            counted="measurement_count", peak="max_temperature"
        )
    table_dfs = (
        table.read().select(
            MAC,
            *aliased_exprs(table_name=f"'{table.spec.name}'", time=table.spec.day_of),
            *columns,
        )
        for table, columns in columns_by_table.items()
    )
    agg_exprs = aliased_exprs(
        row_count="count(*)",
        last_time="max(time)",
        measurement_count="sum(counted)",
        max_temperature="max(peak)",
    )
    combined_df = reduce(DataFrame.unionByName, table_dfs)
    return combined_df.groupBy(
        "table_name", MAC, *aliased_exprs(day=utc_day("time"))
    ).agg(*agg_exprs)
