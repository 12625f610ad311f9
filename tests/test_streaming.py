"""Streaming jobs write the same tables regardless of batch boundaries, ordering or restarts."""

import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dewline import schemas
from dewline.functions.clock import DAY, HOUR, MICROSECOND
from dewline.operators.messages import validate_messages
from dewline.operators.rollups import HOURLY
from dewline.plans.catalog import all_queries
from dewline.plans.extract import read_all
from dewline.sources import files
from dewline.sources.message_log import read_records
from dewline.streaming import (
    alerts,
    current_state,
    ingestor,
    link_quality,
    replay,
    runner,
    windows,
)
from dewline.streaming.unattended import run_unattended
from tests.comparison import assert_same_rows, run_statement
from tests.samples import (
    MINUTE,
    STRANGER,
    TEN_AM,
    A,
    B,
    arrivals,
    devices,
    make_df,
    make_heartbeat_message,
    make_messages_df,
    make_reading_message,
    rows_of,
    sorted_rows,
)

ORDER_DEPENDENT_QUERIES = ["stream_offline_alerts", "stream_temperature_alerts"]
ORDER_INDEPENDENT_QUERIES = [
    "ingest_stream",
    "stream_latest_readings",
    "stream_device_health",
    "stream_rollups",
    "stream_site_sliding_stats",
    "stream_readings_with_signal",
    "stream_ingest_metrics",
]


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends rows to the source directory and returns a stream over it."""

    def append_and_stream(df):
        source_dir = str(tmp_path / "inbox")
        df.coalesce(1).write.parquet(source_dir, mode="append")
        return read_records(spark, source_dir, df.schema, streaming=True)

    return append_and_stream


def make_heartbeat_arrivals_df(spark, *heartbeats):
    rows = [
        (seq, None, mac, *[None] * 5, time)
        for seq, (mac, time) in enumerate(heartbeats)
    ]
    return make_df(spark, schemas.HEARTBEAT_ARRIVALS, rows)


@pytest.fixture(scope="module")
def in_three_batches(spark, odd_extract):
    return lambda name: all_queries()[name](spark, odd_extract, deliveries=3).toArrow()


@pytest.fixture(scope="module")
def reversed_runs(side_by_side, in_three_batches):
    original_fn = replay.between_cuts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "between_cuts", lambda *args: original_fn(*args)[::-1])
        return side_by_side(test_batches_may_come_in_reverse, in_three_batches)


@pytest.fixture(scope="module")
def repeating_runs(side_by_side, in_three_batches):
    def start_job_with_replay(stream, store, job, process, every):
        def process_twice(batch_df, batch_id):
            process(batch_df, batch_id)
            process(batch_df, batch_id)

        return runner.start_job(stream, store, job, process_twice, every)

    with pytest.MonkeyPatch.context() as patch:
        for module in (alerts, current_state, ingestor, link_quality, windows):
            patch.setattr(module, "start_job", start_job_with_replay)
        return side_by_side(test_every_batch_may_be_repeated, in_three_batches)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_QUERIES)
def test_batches_may_come_in_reverse(reversed_runs, odd_extract, name):
    assert_same_rows(reversed_runs[name].result(), run_statement(odd_extract, name))


@pytest.mark.parametrize("name", [*ORDER_INDEPENDENT_QUERIES, *ORDER_DEPENDENT_QUERIES])
def test_every_batch_may_be_repeated(repeating_runs, odd_extract, name):
    assert_same_rows(repeating_runs[name].result(), run_statement(odd_extract, name))


@pytest.mark.parametrize("leader", [0, 1])
def test_stream_join_is_independent_of_arrival_order(spark, store, odd_extract, leader):
    source_dfs = read_all(spark, odd_extract, "reading_arrivals", "heartbeat_arrivals")
    inboxes = [replay.Inbox(df) for df in source_dfs]
    inboxes[1 - leader].deliver("false")
    for index in (leader, 1 - leader):
        inboxes[index].deliver("true")
        streams = [inbox.stream() for inbox in inboxes]
        link_quality.track_readings_with_signal(*streams, store).awaitTermination()
    joined_df = store.table(link_quality.READINGS_WITH_SIGNAL).read()
    assert_same_rows(
        joined_df.toArrow(), run_statement(odd_extract, "stream_readings_with_signal")
    )


def test_partially_written_batch_completes_on_restart(spark, store, feed, monkeypatch):
    stream = feed(
        make_messages_df(
            spark,
            make_reading_message(),
            make_heartbeat_message(),
            make_reading_message(STRANGER),
        )
    )
    original_publish = files.publish_text

    def fail_heartbeat_writes(session, path, text):
        if path.startswith(store.heartbeats.path):
            raise OSError("storage is down")
        return original_publish(session, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_text", fail_heartbeat_writes)
        with pytest.raises(StreamingQueryException, match="storage is down"):
            ingestor.ingest_stream(stream, store).awaitTermination()
    tables = (store.readings, store.heartbeats, store.quarantine)
    assert [table.read().count() for table in tables] == [1, 0, 1]

    ingestor.ingest_stream(stream, store).awaitTermination()
    assert [table.read().count() for table in tables] == [1, 1, 1]

    committed_version = store.readings.version()
    ingestor.ingest_stream(stream, store).awaitTermination()
    assert store.readings.version() == committed_version


def test_running_ingestor_detects_new_device_and_stops_on_request(spark, store, feed):
    stop_event = threading.Event()
    stream = feed(
        make_messages_df(spark, make_reading_message(STRANGER, temperature=1))
    )
    query = ingestor.ingest_stream(
        stream, store, every=timedelta(0), after_batch=stop_event.set
    )
    query.processAllAvailable()
    stop_event.clear()

    store.devices.insert_new(devices(spark, [(STRANGER, None)]))
    feed(
        make_messages_df(
            spark, make_reading_message(STRANGER, temperature=2), first_seq=1
        )
    )
    runner.run_until_stopped(query, stop_event)

    assert not query.isActive and query.exception() is None
    assert query.lastProgress["batchId"] == 1
    assert rows_of(store.readings.read(), "temperature") == [(2,)]
    assert rows_of(store.quarantine.read(), "seq") == [(0,)]


def test_stream_validation_is_independent_of_registry_size(spark, crowded, tmp_path):
    log_df = make_messages_df(
        spark, make_reading_message(), make_reading_message(STRANGER)
    )
    log_df.write.parquet(str(tmp_path / "log"))
    for name, session in (("small_registry", spark), ("large_registry", crowded)):
        stream = read_records(
            session, str(tmp_path / "log"), log_df.schema, streaming=True
        )
        writer = validate_messages(stream, devices(session)).writeStream.trigger(
            availableNow=True
        )
        options = {"queryName": name, "checkpointLocation": str(tmp_path / name)}
        writer.start(format="memory", **options).awaitTermination()
        reject_reasons = sorted_rows(session.table(name), "seq", "reject_reason")
        assert reject_reasons == [(0, None), (1, "unknown_device")]


def test_backlog_is_fully_ingested_in_size_limited_batches(spark, store, tmp_path):
    for seq, mac in enumerate([A, STRANGER, B]):
        arrivals(spark, (seq, mac, TEN_AM, 1.0)).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
    schema = schemas.READING_ARRIVALS
    stream = read_records(
        spark, str(tmp_path / "in"), schema, streaming=True, bytes_per_batch=1
    )
    query = ingestor.ingest_with_live_registry(stream, store)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert sorted_rows(store.readings.read(), "device_mac_addr") == [(A,), (B,)]


def test_unattended_ingestor_closes_buckets_and_expires_partitions_when_idle(
    spark, store, feed
):
    times = [TEN_AM + MINUTE, TEN_AM + HOUR, TEN_AM + 400 * DAY]
    states = []
    stop_event = threading.Event()

    def record_state():
        partition_count = len(list(Path(store.readings.path).glob("*/day=*")))
        states.append((partition_count, store.rollup(HOURLY).read().count()))
        if len(states) == len(times):
            stop_event.set()

    stream = feed(make_messages_df(spark, make_reading_message()))
    interval = timedelta(seconds=1)
    run_unattended(
        stream,
        store,
        stop_event,
        every=interval,
        clock=lambda: times[len(states)],
        when_settled=record_state,
    )
    assert states == [(1, 0), (1, 1), (0, 1)]


def test_bucket_is_written_on_close_even_without_new_rows(spark, store, feed):
    def run_batch(batch_df, now):
        windows.track_rollups(
            feed(batch_df), store, clock=lambda: now
        ).awaitTermination()
        return rows_of(
            store.rollup(HOURLY).read(), "device_mac_addr", "max_temperature"
        )

    assert run_batch(arrivals(spark, (1, A, TEN_AM, 30.0)), TEN_AM + MINUTE) == []
    assert run_batch(
        arrivals(spark, (2, B, TEN_AM + HOUR, 9.0)), TEN_AM + HOUR + MINUTE
    ) == [(A, 30)]
    assert run_batch(
        arrivals(spark, (3, A, TEN_AM, 20.0)), TEN_AM + HOUR + 2 * MINUTE
    ) == [(A, 20)]


def test_offline_alert_opens_on_heartbeat_timeout_and_closes_on_recovery(
    spark, store, feed
):
    deadline = TEN_AM + 30 * MINUTE

    def read_alerts():
        table = store.table(alerts.OFFLINE_ALERTS)
        return sorted_rows(table.read(), "device_mac_addr", "recovered_at")

    def run_batch(*heartbeats):
        alerts.track_offline_alerts(
            feed(make_heartbeat_arrivals_df(spark, *heartbeats)), store
        ).awaitTermination()
        return read_alerts()

    assert run_batch((A, TEN_AM), (B, TEN_AM), (STRANGER, deadline)) == []
    assert run_batch((B, deadline), (STRANGER, deadline + MICROSECOND)) == [(A, None)]

    alerts.raise_overdue_alerts(store, TEN_AM + HOUR)
    assert read_alerts() == [(A, None), (B, None)]

    late_heartbeat = (B, deadline + MINUTE)
    assert run_batch((A, TEN_AM + 70 * MINUTE), late_heartbeat) == [
        (A, TEN_AM + 70 * MINUTE),
        (B, TEN_AM + HOUR + MICROSECOND),
    ]


def test_wall_clock_triggers_offline_alerts_when_no_heartbeats_arrive(
    spark, store, feed, monkeypatch
):
    stop_event = threading.Event()
    original_raise_alerts = alerts.raise_overdue_alerts

    def raise_alerts_and_stop(*args):
        original_raise_alerts(*args)
        stop_event.set()

    monkeypatch.setattr(alerts, "raise_overdue_alerts", raise_alerts_and_stop)
    now = runner.wall_clock()
    stream = feed(
        make_heartbeat_arrivals_df(
            spark, (A, now - 40 * MINUTE), (B, now - 20 * MINUTE)
        )
    )
    timeout_timer = threading.Timer(120, stop_event.set)
    timeout_timer.start()
    alerts.monitor_offline_devices(stream, store, timedelta(seconds=1), stop_event)
    timeout_timer.cancel()
    assert rows_of(store.table(alerts.OFFLINE_ALERTS).read(), "device_mac_addr") == [
        (A,)
    ]


def test_temperature_alert_stays_open_across_restarts_without_flapping(
    spark, store, feed
):
    def run_batch(first_seq, *temperatures):
        rows = [
            (n, A, TEN_AM + n * MINUTE, t)
            for n, t in enumerate(temperatures, first_seq)
        ]
        alerts.track_temperature_alerts(
            feed(arrivals(spark, *rows)), store
        ).awaitTermination()
        return rows_of(store.table(alerts.TEMPERATURE_ALERTS).read())

    assert run_batch(0, 28.0, 29.0, 27.0, 31.0) == [(1, A, TEN_AM + MINUTE, None, 31)]
    assert run_batch(4, 26.0, 85.0) == [(1, A, TEN_AM + MINUTE, None, 31)]
    assert run_batch(6, 30.0, 25.5, 28.0) == [
        (1, A, TEN_AM + MINUTE, TEN_AM + 7 * MINUTE, 31)
    ]
