"""Ingestion into a fresh store. Each query returns what the store holds afterwards."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from dewline.concurrency import run_concurrently
from dewline.functions.clock import utc_day, in_time_range
from dewline.functions.expressions import aliased_exprs
from dewline.jobs import bootstrap, ingest, registration
from dewline.operators import versions
from dewline.operators.registry import filter_valid_arrivals
from dewline.operators.views import union_readings_and_heartbeats
from dewline.plans.extract import (
    CORE_TABLES,
    TRAFFIC_END,
    read,
    read_all,
    scratch_store,
)
from dewline.schemas import MAC
from dewline.sources.message_log import write_messages
from dewline.sources.scratch import new_folder
from dewline.sources.store import Store
from dewline.sources.table import Table
from dewline.streaming import ingestor
from dewline.streaming.replay import (
    BY_RECEPTION,
    Inbox,
    between_cuts,
    compute_delivery_boundaries,
    replay,
)


class _PlannedStop(Exception):
    """Ends the first run of the restart drill."""


def initialize_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store, load the four tables, and count loaded and refused rows per day."""
    store = scratch_store(spark, folder)
    bootstrap.initialize_store(store, *read_all(spark, folder, *CORE_TABLES))
    return bootstrap.build_load_report(store)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored readings after the whole log has been ingested."""
    store = scratch_store(spark, folder, "devices", "sensor_data")
    ingest.ingest_messages(store, read(spark, folder, "sensor_messages"))
    return store.readings.read()


def ingest_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored heartbeats after the whole log has been ingested."""
    store = scratch_store(spark, folder, "devices", "device_heartbeats")
    ingest.ingest_messages(store, read(spark, folder, "sensor_messages"))
    return store.heartbeats.read()


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the log: each refused message, with the first check that it fails."""
    store = scratch_store(spark, folder)
    ingest.quarantine_messages(
        store, *read_all(spark, folder, "sensor_messages", "devices")
    )
    return store.quarantine.read().drop("payload")


def ingest_log_files(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Rebuild a store from the log as landed files, and report each table's rows per day."""
    store = scratch_store(spark, folder, "devices")
    log = new_folder(spark, "log")
    write_messages(read(spark, folder, "sensor_messages"), log, file_format)
    ingest.ingest_log_files(store, log, file_format)
    return (
        _stored_messages(store)
        .groupBy(
            "table_name", *aliased_exprs(day=utc_day("coalesce(time, received_at)"))
        )
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                first_received="min(received_at)",
                last_received="max(received_at)",
            )
        )
    )


def ingest_stream(spark: SparkSession, folder: str, deliveries: int = 2) -> DataFrame:
    """Both stored series after the ingestor has consumed the log as a stream."""
    store = scratch_store(spark, folder, "devices", "sensor_data", "device_heartbeats")
    start = partial(ingestor.ingest_stream, store=store)
    replay([read(spark, folder, "sensor_messages")], "seq", start, deliveries)
    return union_readings_and_heartbeats(store.readings.read(), store.heartbeats.read())


def ingest_restart(
    spark: SparkSession,
    folder: str,
    stop_at: datetime = datetime(2024, 1, 31, tzinfo=UTC),
) -> DataFrame:
    """A restart drill: stop the ingestor at the worst moment, resume it, and list what is stored.

    The first run gets the messages received before ``stop_at``, and fails after writing them but
    before recording the batch as done. The second run repeats that batch and takes the rest.
    """
    store = scratch_store(spark, folder, "devices")
    inbox = Inbox(read(spark, folder, "sensor_messages"))

    def stop() -> None:
        raise _PlannedStop

    inbox.deliver(in_time_range("received_at", None, stop_at))
    try:
        ingestor.ingest_stream(
            inbox.stream(), store, after_batch=stop
        ).awaitTermination()
    except StreamingQueryException as error:
        if _PlannedStop.__name__ not in str(error):
            raise

    inbox.deliver(in_time_range("received_at", stop_at, None))
    ingestor.ingest_stream(inbox.stream(), store).awaitTermination()
    return _stored_messages(store)


def ingest_with_live_registry(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Whether each reading is admitted by one running stream, while the registry grows."""
    store = scratch_store(spark, folder)
    arrivals, devices = read_all(spark, folder, "reading_arrivals", "devices")
    inbox = Inbox(arrivals)

    def advance(registered: str, received: str) -> None:
        store.devices.insert_new(devices.filter(registered))
        inbox.deliver(received)

    cuts = compute_delivery_boundaries(arrivals, BY_RECEPTION, deliveries)
    registrations = between_cuts("unix_micros(created_at)", cuts)
    first, *later = zip(registrations, between_cuts(BY_RECEPTION, cuts))
    advance(*first)
    query = ingestor.ingest_with_live_registry(
        inbox.stream(), store, every=timedelta(0)
    )
    try:
        query.processAllAvailable()
        for period in later:
            advance(*period)
            query.processAllAvailable()
    finally:
        query.stop()

    refused = (
        store.refused("reading_arrivals").read().selectExpr("seq", "reject_reason")
    )
    keyed = (
        arrivals.selectExpr("seq", MAC, "time", "reception_time").dropna().distinct()
    )
    return keyed.join(refused, "seq", "left").selectExpr(
        *keyed.columns, "reject_reason IS NULL AS admitted"
    )


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The admitted reading with the greatest ``seq`` for each device and time."""
    arrivals, devices = read_all(spark, folder, "reading_arrivals", "devices")
    winners = versions.last_write_wins(
        filter_valid_arrivals(arrivals, devices), [MAC, "time"]
    )
    return winners.selectExpr(*arrivals.columns)


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored readings after the decoded readings have been merged in."""
    store = scratch_store(spark, folder, "devices", "sensor_data")
    ingest.upsert_readings(store, read(spark, folder, "reading_arrivals"))
    return store.readings.read()


def upsert_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored heartbeats after the decoded heartbeats have been merged in."""
    store = scratch_store(spark, folder, "devices", "device_heartbeats")
    ingest.upsert_heartbeats(store, read(spark, folder, "heartbeat_arrivals"))
    return store.heartbeats.read()


def replay_after_registration(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """What becomes of each message from an unknown device once the requests are registered."""
    store = scratch_store(spark, folder, "sites", "devices")
    log, devices = read_all(spark, folder, "sensor_messages", "devices")

    def register() -> None:
        registration.register_sites(store, read(spark, folder, "site_requests"), as_of)
        registration.register_devices(
            store, read(spark, folder, "device_requests"), as_of
        )

    run_concurrently(
        spark, partial(ingest.quarantine_messages, store, log, devices), register
    )
    return ingest.replay_quarantine(store)


def _stored_messages(store: Store) -> DataFrame:
    """One row per stored reading, heartbeat and refusal, with the message behind it."""

    def labelled(table: Table, *columns: str) -> DataFrame:
        rows = table.read(extra=table.spec.newest_by)
        return rows.selectExpr("seq", f"'{table.spec.name}' AS table_name", *columns)

    stored = (MAC, "time", "reception_time AS received_at")
    series = labelled(store.readings, *stored).unionByName(
        labelled(store.heartbeats, *stored)
    )
    refusals = labelled(store.quarantine, "received_at", "reject_reason")
    return series.unionByName(refusals, allowMissingColumns=True)
