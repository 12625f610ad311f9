"""Tests for views, their sort order, SQL access and the incremental warehouse export."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from dewline import schemas
from dewline.functions.clock import DAY, HOUR
from dewline.jobs import export, refresh, serving
from dewline.operators import views
from dewline.plans.catalog import all_queries
from dewline.sources.store import Store
from tests.samples import (
    SITE,
    TEN_AM,
    A,
    B,
    devices,
    make_df,
    readings,
    rows_of,
    sorted_rows,
)


def test_health_changes_at_exactly_5_and_30_minutes(spark):
    status_by_age = {
        -60: "online",
        299: "online",
        300: "warning",
        1799: "warning",
        1800: "offline",
    }
    rows = [
        (TEN_AM - timedelta(seconds=age), str(age), *[None] * 6)
        for age in status_by_age
    ]
    health_df = views.device_health(make_df(spark, schemas.HEARTBEATS, rows), TEN_AM)
    assert (
        dict(rows_of(health_df, "int(device_mac_addr)", "health_status"))
        == status_by_age
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("latest_sensor_readings", [("device_mac_addr", "ascending")]),
        ("device_health", [("device_mac_addr", "ascending")]),
        (
            "sensor_data_hourly",
            [("bucket_start", "descending"), ("device_mac_addr", "ascending")],
        ),
        (
            "sensor_data_semi_hourly",
            [("bucket_start", "descending"), ("device_mac_addr", "ascending")],
        ),
        ("recent_hourly_stats", [("bucket_start", "descending")]),
        ("device_history", [("time", "descending"), ("kind", "ascending")]),
        ("site_heartbeats", [("time", "descending")]),
    ],
)
def test_results_follow_documented_sort_order(spark, odd_extract, name, order):
    actual = (
        all_queries()[name](spark, odd_extract)
        .toArrow()
        .select([column for column, _ in order])
    )
    assert actual.equals(actual.sort_by(order))


def test_reregistering_views_exposes_new_writes(spark, store):
    assert serving.register_store_views(store) == [
        "device_health",
        "device_heartbeats",
        "devices",
        "latest_sensor_readings",
        "sensor_data",
        "sensor_data_hourly",
        "sensor_data_semi_hourly",
        "sites",
    ]
    assert spark.sql("SELECT * FROM latest_sensor_readings").count() == 0

    store.readings.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + HOUR, 2.0)))
    refresh.refresh_rollup(store, HOUR, TEN_AM + HOUR)
    serving.register_store_views(store)
    assert rows_of(spark.sql("SELECT temperature FROM latest_sensor_readings")) == [
        (2.0,)
    ]
    assert rows_of(spark.sql("SELECT bucket_start FROM sensor_data_hourly")) == [
        (TEN_AM,)
    ]


def test_live_sql_reads_latest_committed_snapshot_at_query_time(spark, store):
    now = [TEN_AM]
    session = serving.LiveSql(store, clock=lambda: now[0])
    writer = Store(spark, store.root)
    query = "SELECT temperature FROM latest_sensor_readings"
    results = [session.sql(query)]
    for temperature in (1.0, 2.0):
        writer.readings.put(readings(spark, (A, TEN_AM, temperature)))
        results.append(session.sql(query))
    assert list(map(rows_of, results)) == [[], [(1.0,)], [(2.0,)]]

    writer.heartbeats.put(
        make_df(spark, schemas.HEARTBEATS, [(TEN_AM, A, *[None] * 6)])
    )
    for now[0], status in ((TEN_AM, "online"), (TEN_AM + HOUR, "offline")):
        assert rows_of(session.sql("SELECT health_status FROM device_health")) == [
            (status,)
        ]


def test_queries_accept_store_as_source(spark, store):
    store.readings.put(readings(spark, (A, TEN_AM - 2 * DAY, 1.0), (A, TEN_AM, 2.0)))
    counts_df = all_queries()["measurements_per_device"](
        spark, store.root, as_of=TEN_AM
    )
    assert rows_of(counts_df) == [(A, 1)]
    assert len(counts_df.inputFiles()) == 1


def test_export_watermark_advances_only_after_successful_write(spark, tmp_path):
    target, devices_df = str(tmp_path), devices(spark)
    readings_df = readings(
        spark, (A, TEN_AM, 1.0), (B, TEN_AM + HOUR, 2.0), (A, TEN_AM + DAY, 3.0)
    )

    first_path = export.export_changed_readings(
        readings_df, devices_df, target, TEN_AM + HOUR
    )
    assert (
        export.export_changed_readings(readings_df, devices_df, target, TEN_AM + HOUR)
        is None
    )

    failing_df = readings_df.filter("assert_true(temperature != 2) IS NULL")
    with pytest.raises(PySparkException):
        export.export_changed_readings(failing_df, devices_df, target, TEN_AM + DAY)
    second_path = export.export_changed_readings(
        readings_df, devices_df, target, TEN_AM + DAY
    )

    columns = ("export_run", "temperature", "site_ref")
    assert rows_of(spark.read.parquet(first_path), *columns) == [(1, 1.0, SITE)]
    assert rows_of(spark.read.parquet(second_path), *columns) == [(2, 2.0, None)]
    assert sorted_rows(export.exported_readings(spark, target), "export_run") == [
        (1,),
        (2,),
    ]
