"""Streaming ingestion jobs and their metrics.

The registry is reloaded for every batch, so new devices are accepted without a restart. If the
registry cannot be read, the batch fails and is retried rather than dropping messages.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dewline.functions.clock import bucket_start
from dewline.functions.expressions import aliased_exprs
from dewline.jobs.ingest import ingest_messages, upsert_readings
from dewline.operators.messages import MessageRules, validate_messages
from dewline.sources.store import Store
from dewline.sources.table import TableSpec
from dewline.streaming.runner import start_job

METRICS_WINDOW = timedelta(minutes=5)

# Each batch writes partial aggregates per window, which are summed at read time.
INGEST_METRICS = TableSpec(
    "ingest_metrics",
    StructType()
    .add("window_start", "timestamp")
    .add("outcome", "string")
    .add("batch", "long")
    .add("message_count", "long")
    .add("payload_bytes", "long"),
    key=("window_start", "outcome", "batch"),
    day_of="window_start",
)


def ingest_stream(
    messages: DataFrame,
    store: Store,
    rules: MessageRules = MessageRules(),
    every: timedelta | None = None,
    after_batch: Callable[[], None] = lambda: None,
    lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Validate a message stream, upsert readings and heartbeats, and quarantine rejected messages.

    ``after_batch`` runs after a batch is written but before it is committed to the checkpoint. If
    it fails, the batch and ``after_batch`` are retried on restart. Both run under ``lock``.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with lock:
            ingest_messages(store, batch_df, rules)
            after_batch()

    return start_job(messages, store, "ingestor", process_batch, every)


def ingest_with_live_registry(
    arrivals: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert a stream of decoded readings, accepting each device from its registration time."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_readings(store, batch_df, since_registration=True)

    return start_job(arrivals, store, "live_registry", process_batch, every)


def track_ingest_metrics(
    messages: DataFrame,
    store: Store,
    rules: MessageRules = MessageRules(),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count messages and bytes per five-minute window and outcome. See :func:`ingest_metrics`."""
    table = store.table(INGEST_METRICS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version().notes.get("batch") == batch_id:
            return
        batch_metrics = (
            validate_messages(batch_df, store.devices.read(), rules)
            .groupBy(
                *aliased_exprs(
                    window_start=bucket_start("received_at", METRICS_WINDOW),
                    outcome="coalesce(reject_reason, 'accepted')",
                )
            )
            .agg(
                *aliased_exprs(
                    batch=str(batch_id),
                    message_count="count(*)",
                    payload_bytes="sum(size)",
                )
            )
        )
        table.put(batch_metrics, notes={"batch": batch_id})

    return start_job(messages, store, "ingest_metrics", process_batch, every)


def ingest_metrics(store: Store) -> DataFrame:
    """Return message and byte counts per window and outcome (``accepted`` or the reject reason)."""
    return (
        store.table(INGEST_METRICS)
        .read()
        .groupBy("window_start", "outcome")
        .agg(
            *aliased_exprs(
                message_count="sum(message_count)", payload_bytes="sum(payload_bytes)"
            )
        )
    )
