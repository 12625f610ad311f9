"""Run all of a store's ingestion and maintenance policies in a single process.

Policies run between batches and while the stream is idle, so buckets still close during an outage.
Because this process wrote the files, it also deletes them once they are superseded or expired.
"""

import threading
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dewline.functions.clock import DAY, floor_to
from dewline.jobs.maintenance import RETENTION, apply_retention
from dewline.jobs.refresh import refresh_rollups
from dewline.operators.messages import MessageRules
from dewline.operators.rollups import REFRESH_PERIOD, ROLLUPS
from dewline.sources.scratch import discarding_materialized
from dewline.sources.store import Store
from dewline.streaming.ingestor import ingest_stream
from dewline.streaming.runner import run_until_stopped, wall_clock


def run_unattended(
    messages: DataFrame,
    store: Store,
    stop_event: threading.Event,
    rules: MessageRules = MessageRules(),
    every: timedelta = REFRESH_PERIOD,
    retention: Mapping[str, int] = RETENTION,
    clock: Callable[[], datetime] = wall_clock,
    when_settled: Callable[[], None] = lambda: None,
) -> None:
    """Ingest messages and run table maintenance until ``stop_event`` is set.

    Retention and both rollup refreshes run after each batch, or every five minutes of ``clock``
    time when idle. The first run after a date change also compacts the closed daily partitions.
    ``when_settled`` is called repeatedly while no messages are pending and no policy is due.
    """
    write_lock, last_run = threading.RLock(), None
    output_tables = [
        store.readings,
        store.heartbeats,
        store.quarantine,
        *map(store.rollup, ROLLUPS),
    ]

    def apply_policies() -> None:
        nonlocal last_run
        with write_lock, discarding_materialized(store.spark):
            now = clock()
            apply_retention(store, now, retention)
            refresh_rollups(store, now)
            if last_run and last_run < (today := floor_to(now, DAY)):
                for table in output_tables:
                    table.compact(end=today)
            last_run = now

    def on_idle() -> None:
        if last_run is None or clock() - last_run >= REFRESH_PERIOD:
            apply_policies()
        when_settled()

    query = ingest_stream(messages, store, rules, every, apply_policies, write_lock)
    run_until_stopped(query, stop_event, on_idle)
