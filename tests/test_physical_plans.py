"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from dewline.functions.clock import DAY, HOUR
from dewline.jobs.backup import back_up, restore
from dewline.jobs.refresh import refresh_rollup
from dewline.jobs.serving import register_store_views
from dewline.operators.constraints import flag_orphans, refused
from dewline.operators.joins import fits_broadcast, lookup_join
from dewline.operators.messages import validate_messages
from dewline.plans.catalog import all_queries
from dewline.plans.extract import read_all
from dewline.schemas import MAC
from dewline.sources.store import READINGS, Store
from dewline.sources.table import Table
from dewline.streaming.windows import _recompute_affected_windows
from tests.samples import MINUTE, TEN_AM, A, arrivals, readings, sorted_rows


def get_physical_plan(df) -> str:
    """Return the current physical plan, which is final once the DataFrame has been executed."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def count_operators(df, pattern: str) -> int:
    tree = get_physical_plan(df).partition("\n\n")[0].partition("== Initial Plan ==")[0]
    return len(re.findall(rf"\b{pattern}\b", tree))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_filtering_rejected_messages_parses_each_payload_once(
    request, sample_fleet, session
):
    tables = read_all(
        request.getfixturevalue(session), sample_fleet(), "sensor_messages", "devices"
    )
    plan = get_physical_plan(refused(validate_messages(*tables)))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_registry_is_broadcast_only_when_small(spark, crowded, sample_fleet):
    for session, expected_shuffle_joins in ((spark, 0), (crowded, 1)):
        readings_df, devices_df = read_all(
            session, sample_fleet(), "sensor_data", "devices"
        )
        joined_df = lookup_join(
            readings_df, devices_df, [MAC], "left", spread_by="time"
        )
        assert count_operators(joined_df, "SortMergeJoin") == expected_shuffle_joins


def test_orphan_check_avoids_shuffle_with_large_registry(spark):
    df = spark.range(1000).selectExpr("id AS seq", "nullif(id % 100, 50) AS key")
    registry_df = spark.range(2, 3_000_000).toDF("key")
    assert not fits_broadcast(registry_df)
    flagged_df = flag_orphans(df, registry_df, "key", spread_by="seq")
    assert count_operators(flagged_df, "Exchange") == 0
    assert (
        sorted(row.key for row in flagged_df.collect() if row.is_orphan)
        == [0] * 10 + [1] * 10
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_shuffle_lookup_join_distributes_skewed_key_across_tasks(crowded, hot_key):
    session = crowded.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.dewline.groupRows", "100")
    df = session.range(30_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    joined_df = lookup_join(
        df, session.range(30_000).toDF("key"), ["key"], "left", spread_by="id"
    )
    task_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 30_000 / 5


def test_device_and_time_filters_are_pushed_down(spark, sample_fleet):
    plan = get_physical_plan(all_queries()["device_history"](spark, sample_fleet()))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 2
    assert all(
        f"EqualTo({MAC}" in line and "LessThan(time" in line for line in pushed_filters
    )


def test_scans_prune_unused_columns(spark, sample_fleet):
    plan = get_physical_plan(
        all_queries()["device_availability_daily"](spark, sample_fleet())
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        f"struct<time:timestamp,{MAC}:string>"
    ]


@pytest.mark.parametrize("name", ["latest_sensor_readings", "device_health"])
def test_latest_state_uses_partial_aggregation_without_sorting(
    spark, sample_fleet, name
):
    df = all_queries()[name](spark, sample_fleet())
    assert count_operators(df, "HashAggregate") == 2
    assert count_operators(df, "SortAggregate|Window") == 0


@pytest.mark.parametrize(
    "name",
    [
        "time_weighted_hourly",
        "smooth_temperature_trend",
        "stuck_sensors",
        "rolling_temperature_spikes",
        "health_status_timeline",
    ],
)
def test_time_series_queries_scan_input_once(spark, sample_fleet, name):
    df = all_queries()[name](spark, sample_fleet())
    df.collect()
    assert count_operators(df, "Scan parquet") == 1


def test_day_filter_prunes_partitions_in_sql(spark, store):
    store.readings.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + DAY, 1.0)))
    store.readings.upsert(arrivals(spark, (1, A, TEN_AM, 2.0)))
    register_store_views(store)
    day_df = spark.sql("SELECT temperature FROM sensor_data WHERE day = '2024-01-15'")
    partition_filters = re.findall(
        r"PartitionFilters: .*2024-01-15", get_physical_plan(day_df)
    )
    assert len(partition_filters) == count_operators(day_df, "Scan parquet")
    assert day_df.collect() == [(2.0,)]


def test_only_days_with_unmerged_upserts_are_shuffled(spark, store):
    store.readings.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + DAY, 1.0)))
    store.readings.upsert(arrivals(spark, (1, A, TEN_AM, 2.0)))
    assert count_operators(store.readings.read(TEN_AM + DAY), "Exchange") == 0
    assert count_operators(store.readings.read(), "Exchange") == 1
    store.readings.compact()
    assert count_operators(store.readings.read(), "Exchange") == 0


def test_read_after_late_upsert_shuffles_only_affected_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = Table(session, str(tmp_path), READINGS)
    table.put(readings(session, *((A, TEN_AM + n * MINUTE, 1.0) for n in range(500))))
    table.upsert(arrivals(session, (1, A, TEN_AM, 2.0)))
    current_df = table.read()
    assert len(current_df.collect()) == 500

    stack = [current_df._jdf.queryExecution().executedPlan()]
    shuffle_record_counts = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_record_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    assert shuffle_record_counts == [2]


def test_incremental_jobs_scan_only_changed_time_ranges(spark, store, monkeypatch):
    store.readings.put(
        readings(spark, *((A, TEN_AM + n * DAY, 1.0) for n in (-1, 0, 1)))
    )
    refresh_rollup(store, HOUR, TEN_AM + 2 * DAY)
    written = store.readings.upsert(arrivals(spark, (1, A, TEN_AM, 2.0)))

    results = [_recompute_affected_windows(store, store.devices.read(), written)]
    monkeypatch.setattr(Table, "put", lambda _, df, notes: results.append(df))
    refresh_rollup(store, HOUR, TEN_AM + 2 * DAY)
    for df in results:
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(time", get_physical_plan(df)
        )
        assert set(re.findall(r"day=([\d-]+)", str(df.inputFiles()))) == {"2024-01-15"}
    assert len(results) == 2


def test_backup_and_restore_copy_merged_days_without_a_shuffle(
    spark, store, tmp_path, monkeypatch
):
    store.readings.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + DAY, 2.0)))
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        shuffle_counts.append(count_operators(writer._df, "Exchange"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    restored = Store(spark, str(tmp_path / "restored"))
    back_up(store, str(tmp_path / "backup"))
    restore(restored, str(tmp_path / "backup"))
    assert shuffle_counts == [0] * 4
    assert len(restored.readings.folders()) == 2
    assert sorted_rows(restored.readings.read()) == sorted_rows(store.readings.read())


def test_completed_polls_retain_no_broadcast_exchange(spark, odd_extract):
    result_df = all_queries()["query_live_views"](spark, odd_extract)
    assert count_operators(result_df, "BroadcastExchange") == 0
    assert result_df.select("as_of").distinct().count() == 3
