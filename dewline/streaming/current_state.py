"""Latest-state tables with one row per device, so dashboards do not have to scan the history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.operators import views
from dewline.operators.registry import filter_valid_arrivals, with_metric_defaults
from dewline.schemas import MAC
from dewline.sources.store import Store
from dewline.sources.table import TableSpec
from dewline.streaming.runner import start_job


def _latest_state_spec(name: str, schema: StructType) -> TableSpec:
    return TableSpec(
        name, schema, key=(MAC,), newest_by=("time", "seq"), hidden=(schemas.SEQ,)
    )


LAST_READINGS = _latest_state_spec("last_readings", schemas.READINGS)
LAST_HEARTBEATS = _latest_state_spec("last_heartbeats", schemas.HEARTBEATS)


def track_latest_readings(
    arrivals: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest reading per device, applying corrections and ignoring older readings."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.table(LAST_READINGS).upsert(
            filter_valid_arrivals(batch_df, store.devices.read())
        )

    return start_job(arrivals, store, "latest_readings", process_batch, every)


def latest_readings(store: Store) -> DataFrame:
    """Return the table maintained by :func:`track_latest_readings`, ordered by MAC address."""
    return views.latest_sensor_readings(store.table(LAST_READINGS).read())


def track_device_health(
    arrivals: DataFrame,
    store: Store,
    every: timedelta | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert the latest heartbeat per device.

    The first run bootstraps the table from ``history``, which defaults to the stored heartbeats.
    """
    table = store.table(LAST_HEARTBEATS)
    if not table.version().number:
        table.put(
            views.latest_per_device(
                store.heartbeats.read() if history is None else history
            )
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            with_metric_defaults(filter_valid_arrivals(batch_df, store.devices.read()))
        )

    return start_job(arrivals, store, "device_health", process_batch, every)


def current_health(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Return each device's health, evaluated at read time so inactive devices become stale."""
    return views.device_health(store.table(LAST_HEARTBEATS).read(), as_of)
