"""Tests for batch ingestion, bulk loading and registration. Corrupted payloads are synthetic."""

import pytest

from dewline import schemas
from dewline.jobs import bootstrap, ingest, registration
from dewline.plans.extract import read, read_all
from dewline.plans.ingestion import queries as ingestion_queries
from dewline.plans.registry import queries as registry_queries
from dewline.sources.message_log import FILE_FORMATS, write_messages, read_messages
from dewline.sources.store import Store
from tests.comparison import assert_same_rows, run_statement
from tests.samples import (
    RECEIVED_AT,
    SITE,
    STRANGER,
    TEN_AM,
    A,
    B,
    arrivals,
    make_df,
    make_heartbeat_message,
    make_messages_df,
    make_reading_message,
    rows_of,
    sorted_rows,
)

MESSAGE_LOG = (
    make_reading_message(temperature=20),
    make_reading_message(temperature=25),
    make_reading_message(temperature="hot"),
    make_heartbeat_message(rssi=-60),
    make_heartbeat_message(),
    ("météo", b"\xff\x00\n"),
    (f"telemetry/sensor/{A}/data", None),
    (f"telemetry/sensor/{A}/data", b""),
)


def test_ingest_keeps_latest_valid_message_and_is_idempotent(spark, store):
    for messages in (MESSAGE_LOG, MESSAGE_LOG, MESSAGE_LOG[:1]):
        ingest.ingest_messages(store, make_messages_df(spark, *messages))
    assert rows_of(store.readings.read()) == [(TEN_AM, A, 25, 40, RECEIVED_AT)]
    assert rows_of(store.heartbeats.read(), "rssi") == [(-999,)]
    assert sorted_rows(store.quarantine.read(), "seq", "payload", "reject_reason") == [
        (2, MESSAGE_LOG[2][1], "bad_number"),
        (5, b"\xff\x00\n", "bad_topic"),
        (6, None, "bad_payload"),
        (7, b"", "bad_payload"),
    ]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_message_log_round_trips(spark, tmp_path, file_format):
    messages_df = make_messages_df(spark, *MESSAGE_LOG)
    write_messages(messages_df.repartition(3), str(tmp_path), file_format)
    assert sorted_rows(read_messages(spark, str(tmp_path), file_format)) == sorted_rows(
        messages_df
    )


def test_split_log_partitions_by_route(spark, tmp_path):
    messages_df = make_messages_df(spark, *MESSAGE_LOG)
    ingest.split_log(messages_df, str(tmp_path / "routes"))
    all_rows = sorted_rows(messages_df)
    rows_by_route = {
        "data": all_rows[:3],
        "heartbeat": all_rows[3:5],
        "refused": all_rows[5:],
    }
    for route, expected in rows_by_route.items():
        assert (
            sorted_rows(read_messages(spark, f"{tmp_path}/routes/route={route}"))
            == expected
        )


@pytest.mark.parametrize(
    ("folder", "file_format"), [("", "json"), ("somewhere", "csv")]
)
def test_read_messages_rejects_invalid_path_or_format(spark, folder, file_format):
    with pytest.raises(ValueError):
        read_messages(spark, folder, file_format)


def test_rejected_readings_are_recorded_without_duplicates(spark, store):
    batch_df = arrivals(
        spark,
        (1, A, TEN_AM, 1.0),
        (2, A, None, 1.0),
        (3, None, TEN_AM, 1.0),
        *[(4, STRANGER, TEN_AM, 1.0)] * 2,
    )
    for _ in range(2):
        ingest.upsert_readings(store, batch_df)
    assert store.readings.read().count() == 1
    assert sorted_rows(
        store.refused("reading_arrivals").read(), "seq", "reject_reason"
    ) == [
        (2, "missing_field"),
        (3, "missing_field"),
        (4, "unknown_device"),
    ]


def test_replay_moves_recovered_messages_out_of_quarantine(spark, store):
    messages_df = make_messages_df(
        spark,
        make_reading_message(STRANGER),
        make_heartbeat_message(STRANGER),
        make_heartbeat_message(STRANGER, rssi="weak"),
        make_reading_message("never registered"),
        make_reading_message(STRANGER, temperature="hot"),
    )
    ingest.ingest_messages(store, messages_df)
    requests_df = make_df(spark, schemas.DEVICE_REQUESTS, [(1, STRANGER, None)])
    registration.register_devices(store, requests_df, TEN_AM)

    assert sorted_rows(ingest.replay_quarantine(store), "seq", "outcome", "time") == [
        (0, "recovered", TEN_AM),
        (1, "recovered", RECEIVED_AT),
        (2, "bad_column_value", None),
        (3, "unknown_device", None),
    ]
    assert rows_of(store.readings.read()) == [(TEN_AM, STRANGER, 21.5, 40, RECEIVED_AT)]
    assert store.heartbeats.read().count() == 1
    assert sorted_rows(
        store.quarantine.read(), "seq", "reject_reason", "payload IS NULL"
    ) == [
        (2, "bad_column_value", False),
        (3, "unknown_device", False),
        (4, "bad_number", False),
    ]


def test_bulk_load_is_idempotent(spark, tmp_path, odd_extract):
    store = Store(spark, str(tmp_path))
    source_dfs = read_all(
        spark, odd_extract, "sites", "devices", "sensor_data", "device_heartbeats"
    )
    bootstrap.initialize_store(store, *source_dfs)
    initial_dirs = store.readings.folders()
    bootstrap.initialize_store(store, *source_dfs)
    assert store.readings.folders() == initial_dirs
    expected = run_statement(odd_extract, "initialize_store")
    assert_same_rows(bootstrap.build_load_report(store).toArrow(), expected)


@pytest.mark.parametrize("registry", ["sites", "devices"])
@pytest.mark.parametrize("odd", [False, True])
def test_registration_preserves_existing_rows_and_assigns_sequential_ids(
    spark, crowded, sample_fleet, odd_extract, registry, odd
):
    session, data_dir = (crowded, odd_extract) if odd else (spark, sample_fleet())
    actual = getattr(registry_queries, f"register_{registry}")(session, data_dir)
    assert_same_rows(
        actual.drop("id").toArrow(), run_statement(data_dir, f"registered_{registry}")
    )

    before = sorted_rows(read(session, data_dir, registry))
    after = sorted_rows(actual)
    assert after[: len(before)] == before
    new_ids = [row[0] for row in after[len(before) :]]
    assert new_ids and new_ids == [
        before[-1][0] + n for n in range(1, len(new_ids) + 1)
    ]


def test_registration_rejects_invalid_requests_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    site_requests = [
        (1, "attic", "n" * 256, None),
        (3, "attic", "Late", None),
        (2, "attic", "Attic", None),
    ]
    device_requests = [
        (1, A, "nowhere"),
        (2, A, "attic"),
        (3, None, None),
        (4, "m" * 18, None),
    ]
    for as_of in (TEN_AM, RECEIVED_AT):
        registration.register_sites(
            store, make_df(spark, schemas.SITE_REQUESTS, site_requests), as_of
        )
        requests_df = make_df(spark, schemas.DEVICE_REQUESTS, device_requests)
        registration.register_devices(store, requests_df, as_of)

    assert rows_of(store.sites.read()) == [(1, "attic", "Attic", None, TEN_AM, TEN_AM)]
    assert rows_of(store.devices.read()) == [(1, A, "attic", TEN_AM, TEN_AM)]
    assert rows_of(store.refused("site_requests").read(), "request_id") == [(1,)]
    assert sorted_rows(
        store.refused("device_requests").read(), "request_id", "reject_reason"
    ) == [
        (1, "unknown_site"),
        (3, "bad_column_value"),
        (4, "bad_column_value"),
    ]


@pytest.mark.parametrize("name", ["ingest_readings", "ingest_heartbeats"])
def test_ingest_queries_quarantine_unsupported_message_types(
    spark, store, tmp_path, monkeypatch, name
):
    messages_df = make_messages_df(spark, (f"telemetry/sensor/{A}/status", b"{}"))
    messages_df.write.parquet(str(tmp_path / "sensor_messages.parquet"))
    monkeypatch.setattr(ingestion_queries, "scratch_store", lambda *_: store)
    getattr(ingestion_queries, name)(spark, str(tmp_path))
    assert rows_of(store.quarantine.read(), "reject_reason") == [("unsupported_type",)]


def test_updates_preserve_ids_and_reject_invalid_requests(spark, store):
    store.sites.put(
        make_df(spark, schemas.SITES, [(7, SITE, "old", "text", TEN_AM, None)])
    )
    site_updates = [
        (1, SITE, "new", None),
        (2, SITE, "n" * 256, None),
        (3, "nowhere", None, None),
    ]
    device_updates = [
        (1, B, SITE),
        (2, B, "nowhere"),
        (3, STRANGER, SITE),
        (4, A, None),
        (5, A, SITE),
    ]
    for as_of in (RECEIVED_AT, TEN_AM):
        registration.update_sites(
            store, make_df(spark, schemas.SITE_REQUESTS, site_updates), as_of
        )
        registration.update_devices(
            store, make_df(spark, schemas.DEVICE_REQUESTS, device_updates), as_of
        )
        assert rows_of(store.sites.read()) == [
            (7, SITE, "new", None, TEN_AM, RECEIVED_AT)
        ]
        device_rows = sorted_rows(store.devices.read())
        assert device_rows == [
            (1, A, SITE, None, None),
            (2, B, SITE, None, RECEIVED_AT),
        ]

    def get_reject_reasons(source):
        return sorted_rows(store.refused(source).read(), "request_id", "reject_reason")

    assert get_reject_reasons("site_updates") == [
        (2, "bad_column_value"),
        (3, "unknown_site"),
    ]
    assert get_reject_reasons("device_updates") == [
        (2, "unknown_site"),
        (3, "unknown_device"),
    ]
