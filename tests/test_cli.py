"""End-to-end CLI tests, from store initialization to query results."""

import pytest

from dewline import schemas
from dewline.cli import main
from dewline.operators.rollups import HOURLY
from dewline.sources.message_log import write_messages
from dewline.sources.store import Store
from tests.samples import (
    MINUTE,
    SITE,
    TEN_AM,
    A,
    arrivals,
    devices,
    make_df,
    make_messages_df,
    make_reading_message,
    rows_of,
)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["ingestor", "--store", "somewhere"],
        ["ingestor", "--source", "somewhere"],
        ["ingestor", "--store", " ", "--source", "somewhere"],
        ["ingestor", "--store", "here", "--source", "there", "--namespace", ""],
        ["refresh", "--store", "here", "--minutes", "45"],
        ["retention", "--store", "here", "--as-of", "yesterday"],
        ["query", "no_such_query", "--store", "here"],
    ],
)
def test_rejects_missing_and_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def run(store, capsys):
    """Provide a helper that runs a CLI command against the store and returns its stdout."""

    def run_command(*args):
        main([*map(str, args), "--store", store.root])
        return capsys.readouterr().out

    original_timezone = store.spark.conf.get("spark.sql.session.timeZone")
    yield run_command
    store.spark.conf.set("spark.sql.session.timeZone", original_timezone)


@pytest.fixture
def landed(tmp_path):
    """Provide a helper that writes a DataFrame to Parquet and returns its ``--source`` args."""

    def write_source(name, df):
        df.write.parquet(str(tmp_path / name))
        return "--source", tmp_path / name

    return write_source


def test_rejects_uninitialized_store(run, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("ingest", "--source", tmp_path)
    assert not list(tmp_path.iterdir())


def test_pipeline_from_registration_to_retention(spark, store, run, landed, tmp_path):
    run("init")
    run(
        "register-sites",
        *landed("s", make_df(spark, schemas.SITE_REQUESTS, [(1, SITE, None, None)]))
    )
    run(
        "register-devices",
        *landed("d", make_df(spark, schemas.DEVICE_REQUESTS, [(1, A, SITE)]))
    )

    topic, payload = make_reading_message()
    messages_df = make_messages_df(spark, (topic.replace("telemetry", "farm"), payload))
    write_messages(messages_df, str(tmp_path / "log"), "json")
    run(
        "ingestor",
        "--source",
        tmp_path / "log",
        "--format",
        "json",
        "--namespace",
        "farm",
    )
    run("refresh", "--as-of", "2024-01-15T11:00")
    assert "21.5" in run("sql", "SELECT avg_temperature FROM sensor_data_hourly")

    run(
        "track",
        "latest-readings",
        *landed("decoded", arrivals(spark, (1, A, TEN_AM, 7.5)))
    )
    assert "7.5" in run("sql", "SELECT temperature FROM last_readings")

    period_args = ("--set", "start", "2024-01-15", "--set", "end", "2024-01-16")
    run(
        "query",
        "device_history",
        "--set",
        "mac",
        A,
        *period_args,
        "--output",
        tmp_path / "history"
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "history")), "time") == [(TEN_AM,)]

    export_path = run(
        "export", "--target", tmp_path / "warehouse", "--limit", "2024-01-16"
    )
    assert rows_of(spark.read.parquet(export_path.strip()), "site_ref") == [(SITE,)]

    run("retention", "--as-of", "2025-02-01", "--keep", "sensor_data=24")
    assert "sensor_data " in run("usage")
    run("maintain", "--as-of", "2025-02-01")
    assert (store.readings.read().count(), store.rollup(HOURLY).read().count()) == (
        0,
        1,
    )


def test_quarantine_replay_and_rollup_repair(spark, store, run, landed):
    def get_max_temperatures():
        return rows_of(store.rollup(HOURLY).read(), "max_temperature")

    run("init")
    log_args = landed("log", make_messages_df(spark, make_reading_message()))
    run("ingest", *log_args)
    store.devices.put(devices(spark))
    assert "recovered" in run("replay-quarantine")
    assert "21.5" in run("dashboard", *log_args, "--as-of", "2024-01-15T11:00")

    run("backfill", *landed("late", arrivals(spark, (1, A, TEN_AM, 8.0))))
    assert get_max_temperatures() == [(8,)]
    run("upsert-readings", *landed("later", arrivals(spark, (2, A, TEN_AM, 9.0))))
    run("repair", "--received-since", "2024-01-15")
    assert get_max_temperatures() == [(9,)]

    run("long-term-rollups")
    assert store.open("long_term_rollups").read().count() == 3
    assert run("unused") == ""


def test_heartbeat_and_metrics_commands(spark, store, run, landed):
    store.devices.put(devices(spark))
    rows = [
        (n, TEN_AM, A, -60, *[None] * 4, TEN_AM + 45 * n * MINUTE) for n in range(2)
    ]
    heartbeat_args = landed(
        "heartbeats", make_df(spark, schemas.HEARTBEAT_ARRIVALS, rows)
    )

    run("upsert-heartbeats", *heartbeat_args)
    assert rows_of(store.heartbeats.read(), "rssi", "uptime") == [(-60, 0)]
    run("offline-alerts", *heartbeat_args)
    assert rows_of(store.open("offline_alerts").read(), "last_heard") == [(TEN_AM,)]

    reading_args = landed("readings", arrivals(spark, (1, A, TEN_AM, 8.0)))
    run("link-quality", *reading_args, "--heartbeats", heartbeat_args[1])
    assert rows_of(store.open("readings_with_signal").read(), "weakest_rssi") == [
        (-60,)
    ]

    run("metrics", *landed("log", make_messages_df(spark, make_reading_message())))
    assert rows_of(store.open("ingest_metrics").read(), "outcome") == [("accepted",)]


def test_device_reassignment_and_backup_restore(spark, store, run, landed, tmp_path):
    store.devices.put(devices(spark, [(A, SITE)]))
    run(
        "update-sites",
        *landed("s", make_df(spark, schemas.SITE_REQUESTS, [(1, SITE, None, None)]))
    )
    run(
        "update-devices",
        *landed("d", make_df(spark, schemas.DEVICE_REQUESTS, [(1, A, None)]))
    )
    run("backup", "--target", tmp_path / "backup")
    restored = Store(spark, str(tmp_path / "restored"))
    main(["restore", "--store", restored.root, "--source", str(tmp_path / "backup")])
    assert rows_of(restored.devices.read(), "site_ref") == [(None,)]
    assert rows_of(restored.refused("site_updates").read(), "reject_reason") == [
        ("unknown_site",)
    ]
