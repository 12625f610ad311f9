"""Streaming alerts for offline devices and high temperatures.

Each job maintains a small state table alongside its alerts table, so a micro-batch never reads
the alert history. Alerts are written first, then the state is committed with the batch ID. This
makes retries idempotent: a replayed batch either repeats the same writes or is skipped.
"""

import threading
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.functions.clock import (
    MICROSECOND,
    MINUTE,
    as_utc,
    from_micros,
    timestamp_literal,
    in_time_range,
)
from dewline.functions.expressions import aliased_exprs
from dewline.operators.alerts import find_offline_periods, temperature_alerts
from dewline.operators.registry import filter_registered
from dewline.schemas import MAC
from dewline.sources.store import Store
from dewline.sources.table import TableSpec
from dewline.streaming.runner import run_until_stopped, start_job, wall_clock

OFFLINE_ALERTS = TableSpec(
    "offline_alerts",
    StructType()
    .add(MAC, "string")
    .add("last_heard", "timestamp")
    .add("offline_at", "timestamp")
    .add("recovered_at", "timestamp"),
    key=(MAC, "last_heard"),
    newest_by=("recovered_at",),
    day_of="last_heard",
)
LAST_HEARD = TableSpec(
    "last_heard",
    StructType().add(MAC, "string").add("heard_at", "timestamp"),
    key=(MAC,),
)

_TEMPERATURE_ALERT = (
    StructType()
    .add("raised_seq", "long")
    .add(MAC, "string")
    .add("raised_at", "timestamp")
    .add("cleared_at", "timestamp")
    .add("peak_temperature", "float")
)
TEMPERATURE_ALERTS = TableSpec(
    "temperature_alerts", _TEMPERATURE_ALERT, key=("raised_seq",), day_of="raised_at"
)
OPEN_TEMPERATURE_ALERTS = TableSpec(
    "open_temperature_alerts", _TEMPERATURE_ALERT, key=(MAC,)
)

# The streaming query and the wall-clock check update the same state from different threads.
_alert_state_lock = threading.Lock()


def track_offline_alerts(
    arrivals: DataFrame,
    store: Store,
    every: timedelta | None = None,
    until: datetime | None = None,
) -> StreamingQuery:
    """Alert when a device sends no heartbeat for 30 minutes, and close the alert on recovery.

    Batches should arrive in reception order. Any heartbeat advances the watermark; when there
    are none, :func:`raise_overdue_alerts` does. Heartbeats received after ``until`` are ignored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.table(LAST_HEARD).version().notes.get("batch") == batch_id:
            return
        (watermark_micros,) = batch_df.selectExpr(
            "max(unix_micros(reception_time))"
        ).first()
        if watermark_micros is not None:
            registered_df = filter_registered(batch_df, store.devices.read())
            heartbeats_df = registered_df.selectExpr(MAC, "reception_time AS heard_at")
            with _alert_state_lock:
                _update_offline_alerts(
                    store,
                    heartbeats_df,
                    from_micros(watermark_micros),
                    {"batch": batch_id},
                )

    in_range_df = arrivals.filter(
        in_time_range("reception_time", None, until and until + MICROSECOND)
    )
    return start_job(in_range_df, store, "offline_alerts", process_batch, every)


def raise_overdue_alerts(store: Store, as_of: datetime) -> None:
    """Raise the alerts due by ``as_of``. Heartbeats received by then must already be processed."""
    empty_df = store.table(LAST_HEARD).read_folders([])
    with _alert_state_lock:
        _update_offline_alerts(store, empty_df, as_utc(as_of) + MICROSECOND, {})


def monitor_offline_devices(
    arrivals: DataFrame,
    store: Store,
    every: timedelta,
    stop_event: threading.Event,
    landing_delay: timedelta = MINUTE,
) -> None:
    """Track offline alerts until ``stop_event`` is set, using the wall clock while input is idle.

    ``landing_delay`` is the maximum latency between receiving a heartbeat and its file landing.
    """
    next_check = wall_clock()

    def check_overdue_alerts() -> None:
        nonlocal next_check
        if (now := wall_clock()) >= next_check:
            raise_overdue_alerts(store, now - every - landing_delay)
            next_check = now + max(every, MINUTE)

    run_until_stopped(
        track_offline_alerts(arrivals, store, every), stop_event, check_overdue_alerts
    )


def track_temperature_alerts(
    arrivals: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Raise and clear over-temperature alerts per device. Batches must arrive in ``seq`` order."""
    state_table = store.table(OPEN_TEMPERATURE_ALERTS)
    alerts_table = store.table(TEMPERATURE_ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_version = state_table.version()
        if state_version.notes.get("batch") == batch_id:
            return
        previously_open_df = state_table.read_folders(state_version.folders)
        new_folders = alerts_table.put(
            temperature_alerts(batch_df, store.devices.read(), previously_open_df)
        )
        open_alerts_df = alerts_table.read_folders(new_folders).filter(
            "cleared_at IS NULL"
        )
        state_table.rewrite(
            state_version.folders, lambda _: open_alerts_df, {"batch": batch_id}
        )

    return start_job(arrivals, store, "temperature_alerts", process_batch, every)


def _update_offline_alerts(
    store: Store, heartbeats_df: DataFrame, clock: datetime, notes: dict
) -> None:
    """Update the offline alerts and per-device state from new heartbeats.

    ``clock`` is the watermark: all heartbeats before it are assumed to have been seen.
    """
    state_table = store.table(LAST_HEARD)
    state_version = state_table.version()
    previous_watermark = (
        datetime.fromisoformat(state_version.notes["clock"])
        if state_version.notes
        else None
    )
    if previous_watermark:
        # Clamp late heartbeats to the previous watermark so they still close alerts already raised.
        heartbeats_df = heartbeats_df.selectExpr(
            MAC,
            f"greatest(heard_at, {timestamp_literal(previous_watermark)}) AS heard_at",
        )
        clock = max(clock, previous_watermark)
    heartbeats_df = heartbeats_df.unionByName(
        state_table.read_folders(state_version.folders)
    )

    is_newly_due = in_time_range("offline_at", previous_watermark, clock)
    changed_alerts_df = find_offline_periods(heartbeats_df).filter(
        f"recovered_at IS NOT NULL OR {is_newly_due}"
    )
    store.table(OFFLINE_ALERTS).put(changed_alerts_df)
    latest_df = heartbeats_df.groupBy(MAC).agg(*aliased_exprs(heard_at="max(heard_at)"))
    state_table.rewrite(
        state_version.folders,
        lambda _: latest_df,
        {**notes, "clock": clock.isoformat()},
    )
