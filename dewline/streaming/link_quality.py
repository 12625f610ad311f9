"""Enrich the readings stream with link quality metrics from the heartbeats stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.concurrency import run_concurrently
from dewline.functions.clock import MICROSECOND, from_micros
from dewline.functions.heartbeats import null_if_default
from dewline.operators.series import with_trailing_aggregates
from dewline.schemas import MAC
from dewline.sources.store import Store
from dewline.sources.table import TableSpec
from dewline.streaming.runner import start_job

SIGNAL_SPAN = timedelta(minutes=5)

# Exclusive upper bound on the delay between a heartbeat and a matching reading.
_SIGNAL_LOOKBACK = SIGNAL_SPAN + MICROSECOND

# A micro-batch spans only minutes, so it needs much narrower time slices than a full history.
_SLICE_WIDTH = timedelta(seconds=10)

_ARRIVAL_SCHEMA = (
    StructType()
    .add("seq", "long")
    .add(MAC, "string")
    .add("reception_time", "timestamp")
)
_READING_COLUMNS = (*_ARRIVAL_SCHEMA.names, "temperature")

RECEIVED_SIGNALS = TableSpec(
    "received_signals",
    StructType([*_ARRIVAL_SCHEMA]).add("rssi", "integer"),
    key=("seq",),
    day_of="reception_time",
)
READINGS_WITH_SIGNAL = TableSpec(
    "readings_with_signal",
    StructType([*_ARRIVAL_SCHEMA])
    .add("temperature", "float")
    .add("heartbeat_count", "long")
    .add("weakest_rssi", "integer"),
    key=("seq",),
    day_of="reception_time",
)


def with_recent_signal(readings: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Add the heartbeat count and minimum RSSI over each reading's trailing window."""
    combined = (
        readings.selectExpr("*", "true AS is_reading")
        .unionByName(
            heartbeats.selectExpr("*", "false AS is_reading"), allowMissingColumns=True
        )
        .distinct()
    )
    enriched = with_trailing_aggregates(
        combined,
        [MAC],
        "reception_time",
        SIGNAL_SPAN,
        {
            "heartbeat_count": ("sum", "if(is_reading, 0, 1)"),
            "weakest_rssi": ("min", null_if_default("rssi")),
        },
        include_now=True,
        slice_width=_SLICE_WIDTH,
    )
    return enriched.filter("is_reading").selectExpr(*READINGS_WITH_SIGNAL.schema.names)


def track_readings_with_signal(
    readings: DataFrame,
    heartbeats: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store each reading with the link quality over the five minutes before it was received.

    Readings are written immediately and updated when late heartbeats arrive, so neither stream
    blocks the other. A stream-stream join would delay the most recent readings and, for a
    high-volume device, produce every combination of its readings and heartbeats.
    """
    signal_table = store.table(RECEIVED_SIGNALS)
    output_table = store.table(READINGS_WITH_SIGNAL)
    combined = readings.selectExpr(*_READING_COLUMNS, "true AS is_reading").unionByName(
        heartbeats.selectExpr(*RECEIVED_SIGNALS.schema.names, "false AS is_reading"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        reception_micros = "unix_micros(reception_time)"
        signal_filter = "FILTER (WHERE NOT is_reading)"
        min_ts, max_ts, min_signal_ts, max_signal_ts = batch_df.selectExpr(
            f"min({reception_micros})",
            f"max({reception_micros})",
            f"min({reception_micros}) {signal_filter}",
            f"max({reception_micros}) {signal_filter}",
        ).first()
        if min_ts is None:
            return

        affected = batch_df.filter("is_reading").selectExpr(*_READING_COLUMNS)
        if min_signal_ts is not None:
            existing = output_table.read(
                from_micros(min_signal_ts),
                from_micros(max_signal_ts) + _SIGNAL_LOOKBACK,
            )
            affected = affected.unionByName(existing.selectExpr(*_READING_COLUMNS))
        new_signals = batch_df.filter("NOT is_reading").selectExpr(
            *RECEIVED_SIGNALS.schema.names
        )
        stored_signals = signal_table.read(
            from_micros(min_ts) - SIGNAL_SPAN, from_micros(max_ts) + _SIGNAL_LOOKBACK
        )
        run_concurrently(
            store.spark,
            partial(
                output_table.put,
                with_recent_signal(affected, new_signals.unionByName(stored_signals)),
            ),
            partial(signal_table.upsert, new_signals),
        )

    return start_job(
        combined.filter(f"{MAC} IS NOT NULL"),
        store,
        "link_quality",
        process_batch,
        every,
    )
