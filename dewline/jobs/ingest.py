"""Ingest messages and decoded rows into the store.

For each device and time, the valid row with the highest ``seq`` takes precedence, including over
bulk-loaded rows. Ingestion is therefore idempotent and independent of batch order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from dewline.concurrency import run_concurrently
from dewline.operators.constraints import accepted, refused
from dewline.operators.messages import (
    DEFAULT_NAMESPACE,
    MessageRules,
    validate_messages,
    identify_messages,
    rejected_messages,
    route_messages,
)
from dewline.operators.registry import validate_arrivals, with_metric_defaults
from dewline.schemas import MAC, MESSAGES
from dewline.sources.message_log import read_messages
from dewline.sources.scratch import materialize
from dewline.sources.store import Store
from dewline.sources.table import Table, folders_for_rows


def ingest_messages(
    store: Store, messages: DataFrame, rules: MessageRules = MessageRules()
) -> None:
    """Upsert the valid readings and heartbeats in a batch and quarantine rejected messages."""
    with computed_once(
        validate_messages(messages, store.devices.read(), rules)
    ) as validated:
        readings, heartbeats = route_messages(validated)
        run_concurrently(
            store.spark,
            partial(store.readings.upsert, readings),
            partial(store.heartbeats.upsert, heartbeats),
            partial(store.quarantine.upsert, rejected_messages(validated)),
        )


def ingest_log_files(
    store: Store, input_dir: str, file_format: str, rules: MessageRules = MessageRules()
) -> None:
    """Ingest all message files in a landing directory as a single batch."""
    ingest_messages(store, read_messages(store.spark, input_dir, file_format), rules)


def split_log(
    messages: DataFrame, output_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Partition a log by route using topic, payload and identity checks, and read it back.

    A single pass writes the ``route=data``, ``route=heartbeat`` and ``route=refused`` partitions
    under ``output_dir``, which must not exist yet. Each can be consumed as a standalone message log.
    """
    routed = identify_messages(messages, namespace).selectExpr(
        *MESSAGES.names,
        "if(reject_reason IS NULL, kind, NULL) AS kind",
        f"if(reject_reason IS NULL, {MAC}, NULL) AS {MAC}",
        "reject_reason",
        "if(reject_reason IS NULL, kind, 'refused') AS route",
    )
    routed.write.partitionBy("route").parquet(output_dir)
    return messages.sparkSession.read.schema(routed.schema).parquet(output_dir)


def quarantine_messages(
    store: Store,
    messages: DataFrame,
    devices: DataFrame,
    rules: MessageRules = MessageRules(),
) -> None:
    """Validate messages against ``devices`` and quarantine the failures without ingesting any."""
    store.quarantine.upsert(
        rejected_messages(validate_messages(messages, devices, rules))
    )


def upsert_readings(
    store: Store, arrivals: DataFrame, since_registration: bool = False
) -> None:
    """Upsert decoded readings and quarantine those rejected by :func:`validate_arrivals`."""
    validated = validate_arrivals(arrivals, store.devices.read(), since_registration)
    _upsert_and_quarantine(
        store,
        store.readings,
        accepted(validated),
        "reading_arrivals",
        refused(validated),
    )


def upsert_heartbeats(store: Store, arrivals: DataFrame) -> None:
    """Upsert decoded heartbeats. Metric defaults can overwrite previously stored values."""
    validated = validate_arrivals(arrivals, store.devices.read())
    heartbeats = with_metric_defaults(accepted(validated))
    _upsert_and_quarantine(
        store, store.heartbeats, heartbeats, "heartbeat_arrivals", refused(validated)
    )


def replay_quarantine(store: Store, rules: MessageRules = MessageRules()) -> DataFrame:
    """Reprocess messages rejected as ``unknown_device`` and return the ``outcome`` of each.

    Recovered messages keep their original ``seq`` and reception time. They are removed from
    quarantine only after they are upserted, so a failure between the two steps loses no data.
    """
    quarantine = store.quarantine
    folders = quarantine.folders()
    pending = quarantine.read_folders(folders).filter(
        "reject_reason = 'unknown_device'"
    )
    validated = materialize(validate_messages(pending, store.devices.read(), rules))

    readings, heartbeats = route_messages(validated)
    run_concurrently(
        store.spark,
        partial(store.readings.upsert, readings),
        partial(store.heartbeats.upsert, heartbeats),
    )

    resolved = validated.filter("NOT reject_reason <=> 'unknown_device'")

    def apply_replay_results(existing: DataFrame) -> DataFrame:
        unchanged = existing.join(resolved.select("seq"), "seq", "left_anti")
        return unchanged.unionByName(rejected_messages(resolved))

    if affected_folders := folders_for_rows(folders, resolved, "received_at"):
        quarantine.rewrite(affected_folders, apply_replay_results)
    return validated.selectExpr(
        "seq",
        MAC,
        "kind",
        "coalesce(reject_reason, 'recovered') AS outcome",
        "if(reject_reason IS NULL, time, NULL) AS time",
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame shared by several writes. Blocks are recomputed on executor loss."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _upsert_and_quarantine(
    store: Store, table: Table, rows: DataFrame, source: str, rejected: DataFrame
) -> None:
    run_concurrently(
        store.spark,
        partial(table.upsert, rows),
        partial(store.set_aside, source, rejected, ("seq",), day_of="reception_time"),
    )
