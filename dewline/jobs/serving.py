"""Expose the store to SQL clients and dashboards."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.clock import as_utc
from dewline.jobs.ingest import ingest_messages
from dewline.jobs.refresh import refresh_rollups
from dewline.operators import rollups, views
from dewline.operators.messages import MessageRules
from dewline.sources.store import Store

FLEET_OVERVIEW_SQL = """
    WITH readings AS (
        SELECT device_mac_addr, sum(measurement_count) AS total
        FROM sensor_data_hourly
        GROUP BY device_mac_addr
    ),
    temperatures AS (
        SELECT device_mac_addr, sum(measurement_count) AS total
        FROM sensor_data_semi_hourly
        GROUP BY device_mac_addr
    )
    SELECT
        device_mac_addr,
        site_name,
        latest.time AS last_reading,
        latest.temperature,
        health_status,
        coalesce(readings.total, 0) AS reading_count,
        coalesce(temperatures.total, 0) AS temperature_count
    FROM devices
    LEFT JOIN sites USING (site_ref)
    LEFT JOIN latest_sensor_readings AS latest USING (device_mac_addr)
    LEFT JOIN device_health USING (device_mac_addr)
    LEFT JOIN readings USING (device_mac_addr)
    LEFT JOIN temperatures USING (device_mac_addr)
"""

DEVICE_STATUS_SQL = """
    SELECT
        device_mac_addr,
        latest.time AS last_reading,
        latest.temperature,
        latest.humidity,
        last_heartbeat,
        rssi,
        health_status,
        coalesce(stored.total, 0) AS reading_count
    FROM devices
    LEFT JOIN latest_sensor_readings AS latest USING (device_mac_addr)
    LEFT JOIN device_health USING (device_mac_addr)
    LEFT JOIN (
        SELECT device_mac_addr, count(*) AS total FROM sensor_data GROUP BY device_mac_addr
    ) AS stored USING (device_mac_addr)
"""


class LiveSql:
    """SQL interface to a store's tables and views for long-lived polling clients.

    Each statement reads a snapshot of all writes committed by any process before it was submitted.
    Views are registered in an isolated session. Device health is evaluated using ``clock`` if
    provided, and at query time otherwise.
    """

    def __init__(self, store: Store, clock: Callable[[], datetime] | None = None):
        spark = store.spark
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        self._store = Store(cloned_session, store.root)
        self._clock = clock
        self._registered = None

    def sql(self, statement: str) -> DataFrame:
        """Run a statement, first refreshing the views if a table version or the clock changed."""
        as_of = self._clock and self._clock()
        state = as_of, {
            table.spec.name: table.version().number for table in self._store.tables()
        }
        if state != self._registered:
            register_store_views(self._store, as_of)
            self._registered = state
        return self._store.spark.sql(statement)


def register_views(
    tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> list[str]:
    """Register the tables and the four standard views as temp views, and return their names.

    Rollups missing from ``tables`` are computed from the readings when queried. Without ``as_of``,
    device health is evaluated at query time. Existing views are replaced.
    """
    readings = tables["sensor_data"]
    heartbeats = tables["device_heartbeats"]
    views_by_name = {
        "latest_sensor_readings": views.latest_sensor_readings(readings),
        "device_health": views.device_health(heartbeats, as_of),
        rollups.SEMI_HOURLY.name: rollups.sensor_data_semi_hourly(readings),
        rollups.HOURLY.name: rollups.sensor_data_hourly(readings),
        **tables,
    }
    for name, df in views_by_name.items():
        df.createOrReplaceTempView(name)
    return sorted(views_by_name)


def register_store_views(store: Store, as_of: datetime | None = None) -> list[str]:
    """Register a snapshot of each table as a temp view. Use :class:`LiveSql` to see later writes.

    Partitioned tables also expose a ``day`` column; filtering on it enables partition pruning.
    """
    tables = [
        store.sites,
        store.devices,
        store.readings,
        store.heartbeats,
        *store.tables(),
    ]
    snapshots = {
        table.spec.name: table.read(extra=["day"] if table.spec.day_of else [])
        for table in dict.fromkeys(tables)
    }
    return register_views(snapshots, as_of)


def read_dashboard(store: Store, as_of: datetime) -> DataFrame:
    """Build the per-device dashboard table from the stored time series and hourly rollup."""
    hourly = store.rollup(rollups.HOURLY).read(as_utc(as_of) - views.LOOKBACK, as_of)
    return views.dashboard(
        store.devices.read(),
        store.readings.read(),
        store.heartbeats.read(),
        hourly,
        as_of,
    )


def messages_to_dashboard(
    store: Store,
    messages: DataFrame,
    as_of: datetime,
    rules: MessageRules = MessageRules(),
) -> DataFrame:
    """Run the full pipeline: ingest messages, refresh both rollups and return the dashboard."""
    ingest_messages(store, messages, rules)
    refresh_rollups(store, as_of)
    return read_dashboard(store, as_of)
