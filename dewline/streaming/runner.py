"""Start and stop streaming jobs.

The jobs keep their state in tables rather than Spark's state store. A watermark would let one
sensor with a fast clock expire every other sensor's data, a streaming aggregation cannot retract
a corrected value, and per-key state would send all of a hot device's rows in a batch to one task.
"""

import threading
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.sources.scratch import discarding_materialized
from dewline.sources.store import Store

_POLL_SECONDS = 0.5


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def start_job(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint.

    If ``every`` is set, the job triggers at that interval until stopped. Otherwise it processes
    the available data and terminates. Uncommitted batches are replayed, so ``process_batch`` must
    be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_materialized(store.spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every // timedelta(milliseconds=1)} milliseconds"}
        if every is not None
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", store.progress_folder(name))
        .trigger(**trigger)
        .start()
    )


def run_until_stopped(
    query: StreamingQuery,
    stop_event: threading.Event,
    on_idle: Callable[[], None] = lambda: None,
) -> None:
    """Wait for a query to terminate, propagating any failure.

    Once ``stop_event`` is set, the query is stopped after the in-flight batch. ``on_idle`` is
    called repeatedly while the most recent trigger has found no new data.
    """

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress["batchId"]

    try:
        while not stop_event.is_set():
            if query.awaitTermination(_POLL_SECONDS):
                return
            status = query.status
            if query.lastProgress and not (
                status["isTriggerActive"] or status["isDataAvailable"]
            ):
                on_idle()
        completed_id = get_last_batch_id()
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and get_last_batch_id() == completed_id
        ):
            query.awaitTermination(_POLL_SECONDS)
    finally:
        query.stop()
