"""Table storage: upserts, partition pruning, write failures, concurrency and file cleanup."""

import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dewline.concurrency import run_concurrently
from dewline.functions.clock import DAY
from dewline.sources import files
from dewline.sources import table as table_module
from dewline.sources.store import READINGS, Store
from dewline.sources.table import Table
from tests.samples import MINUTE, TEN_AM, A, B, arrivals, readings, sorted_rows, utc


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), READINGS)


def read_temperatures(table, *time_range):
    return sorted_rows(
        table.read(*time_range), "device_mac_addr", "time", "temperature"
    )


def test_unwritten_table_reads_as_empty_with_expected_schema(table):
    assert table.read().count() == 0
    assert table.read().schema.simpleString() == READINGS.schema.simpleString()


def test_upsert_keeps_highest_seq_regardless_of_order_or_compaction(spark, table):
    table.put(
        readings(spark, (A, TEN_AM, 1.0), (B, TEN_AM, 2.0), (A, TEN_AM + DAY, 3.0))
    )
    table.upsert(
        arrivals(spark, (9, A, TEN_AM, None), (8, A, TEN_AM, 8.0), (9, A, TEN_AM, None))
    )
    table.upsert(arrivals(spark, (5, A, TEN_AM, 5.0), (-4, B, TEN_AM, 4.0)))
    expected = [(A, TEN_AM, None), (A, TEN_AM + DAY, 3.0), (B, TEN_AM, 4.0)]
    assert read_temperatures(table) == expected

    table.compact()
    assert len(table.folders()) == 2
    table.upsert(arrivals(spark, (5, A, TEN_AM, 5.0)))
    assert read_temperatures(table) == expected


def test_upsert_does_not_rewrite_existing_files(spark, table):
    table.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + DAY, 2.0)))
    files_before = set(table.read().inputFiles())
    table.upsert(arrivals(spark, (1, A, TEN_AM, 5.0)))
    (added_file,) = set(table.read().inputFiles()) ^ files_before
    assert "day=2024-01-15" in added_file


def test_range_read_is_half_open_and_prunes_partitions(spark, table):
    midnight = utc("2024-01-16")
    times = [TEN_AM - DAY, TEN_AM - MINUTE, TEN_AM, midnight - MINUTE, midnight]
    table.put(readings(spark, *((A, time, 1.0) for time in times)))
    assert [time for _, time, _ in read_temperatures(table, TEN_AM, midnight)] == times[
        2:4
    ]
    (scanned_file,) = table.read(TEN_AM, midnight).inputFiles()
    assert "day=2024-01-15" in scanned_file


def test_range_read_handles_extreme_years(spark, table):
    years_expr = "explode(array(-1, 0, 1500, 1969, 9999, 10000)) AS year"
    df = (
        spark.range(1)
        .selectExpr(years_expr)
        .selectExpr(
            "make_timestamp(year, 6, 1, 0, 0, 0, 'UTC') AS time",
            "'any' AS device_mac_addr",
            "year AS temperature",
            "NULL AS humidity",
            "NULL AS reception_time",
        )
    )
    table.put(df)
    assert sorted_rows(table.read(end=TEN_AM), "temperature") == [
        (-1,),
        (0,),
        (1500,),
        (1969,),
    ]
    assert sorted_rows(table.read(start=TEN_AM), "temperature") == [(9999,), (10000,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.put(readings(spark, (A, TEN_AM, 1.0), (A, TEN_AM + DAY, 2.0)))
    version_before = table.version()
    with pytest.raises(PySparkException):
        table.rewrite(
            version_before.folders,
            lambda df: df.filter("assert_true(temperature < 2) IS NULL"),
        )
    assert table.version() == version_before
    assert read_temperatures(table) == [(A, TEN_AM, 1.0), (A, TEN_AM + DAY, 2.0)]


def test_uncommitted_rows_are_not_visible(spark, table, monkeypatch):
    table.put(readings(spark, (A, TEN_AM, 1.0)))

    def fail_publish(*_):
        raise OSError("storage is down")

    monkeypatch.setattr(files, "publish_text", fail_publish)
    with pytest.raises(OSError, match="storage is down"):
        table.upsert(arrivals(spark, (1, A, TEN_AM, 5.0)))
    assert read_temperatures(table) == [(A, TEN_AM, 1.0)]
    assert table.unused_paths() == []
    assert len(table.unused_paths(grace=timedelta(0))) == 1


def test_small_folders_are_compacted_once_and_rows_are_written_at_most_three_times(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MERGE_AFTER", 3)
    (first_folder,) = table.put(readings(spark, (B, TEN_AM, 0.0)))
    for seq in (2, 3, 1):
        table.upsert(arrivals(spark, (seq, A, TEN_AM, float(seq))))
    later_rows = [(A, TEN_AM + n * MINUTE, 1.0) for n in range(1, 8)]
    for row in later_rows:
        table.put(readings(spark, row))
    assert first_folder in table.folders() and len(table.folders()) == 5
    assert read_temperatures(table) == [(A, TEN_AM, 3.0), *later_rows, (B, TEN_AM, 0.0)]

    table.compact()
    written_df = spark.read.parquet(*map(str, Path(table.path).rglob("*.parquet")))
    assert (
        written_df.groupBy(written_df.columns).count().agg({"count": "max"}).first()[0]
        == 3
    )


def test_write_does_not_change_session_config(spark, table):
    conf_before = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table.put(readings(spark, (A, TEN_AM, 1.0)))
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == conf_before
        == "INT96"
    )


def test_concurrent_upserts_are_all_committed(spark, table):
    batches = [arrivals(spark, (n, A, TEN_AM + n * MINUTE, 1.0)) for n in range(4)]
    run_concurrently(spark, *(partial(table.upsert, batch_df) for batch_df in batches))
    assert table.read().count() == 4


def test_write_committed_during_compaction_takes_precedence(spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(READINGS, newest_by=()))
    table.put(readings(spark, (A, TEN_AM, 1.0)))
    table.put(readings(spark, (A, TEN_AM, 2.0)))

    def simulate_concurrent_write(df):
        table.put(readings(spark, (A, TEN_AM, 3.0)))
        return df

    table.rewrite(table.folders(), simulate_concurrent_write)
    assert read_temperatures(table) == [(A, TEN_AM, 3.0)]


def test_replaced_files_are_reported_unused_only_after_grace_period(spark, table):
    def backdate_files():
        for path in Path(table.path).rglob("*"):
            os.utime(path, (0, 0))

    (first_folder,) = table.put(readings(spark, (A, TEN_AM, 1.0)))
    backdate_files()
    table.rewrite([first_folder], lambda df: df)
    assert table.unused_paths() == []

    backdate_files()
    replaced_dir = Path(table.path, first_folder).parent
    assert table.unused_paths() == [
        str(replaced_dir),
        f"{table.path}/_versions/0000000001.json",
    ]


def test_only_paths_created_by_this_process_can_be_removed(spark, tmp_path):
    unowned_dir = tmp_path / "foreign"
    owned_dir = Path(files.new_path(str(tmp_path), "own-"))
    for folder in (unowned_dir, owned_dir):
        folder.mkdir()
    for path in (tmp_path, unowned_dir, f"{owned_dir}/..", f"{owned_dir}/../foreign"):
        assert not files.remove_own(spark, str(path))
    assert files.remove_own(spark, str(owned_dir))
    assert list(tmp_path.iterdir()) == [unowned_dir]


def test_table_specs_persist_across_store_instances(spark, store):
    spec = replace(READINGS, name="copy")
    store.table(spec).put(readings(spark, (A, TEN_AM, 1.0)))
    reopened_store = Store(spark, store.root)
    assert reopened_store.open("copy").spec == spec
    assert [table.spec.name for table in reopened_store.tables()] == ["copy", "devices"]
    with pytest.raises(LookupError):
        reopened_store.open("nothing")


@pytest.mark.parametrize("write", [Table.put, Table.upsert])
def test_large_day_partition_write_is_split_across_tasks(spark, tmp_path, write):
    session = spark.newSession()
    source_path = str(tmp_path / "source")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Use long synthetic MAC addresses to reach a 50 MB day partition with relatively few rows.
    session.range(0, 400_000, numPartitions=8).selectExpr(
        "id AS seq",
        "timestamp_micros(id) AS time",
        "sha2(string(id), 512) AS device_mac_addr",
        "1 AS temperature",
        "1 AS humidity",
        "timestamp_micros(id) AS reception_time",
    ).write.parquet(source_path)
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    conf_before = list(map(session.conf.get, conf_keys))

    table = Table(session, str(tmp_path), READINGS)
    folders = write(table, session.read.parquet(source_path))
    rows_per_file = dict(
        table.scan(folders).groupBy("_metadata.file_path").count().collect()
    )
    assert sum(rows_per_file.values()) == 400_000
    assert max(rows_per_file.values()) <= 300_000
    assert list(map(session.conf.get, conf_keys)) == conf_before


def test_merge_on_read_of_large_day_partition_is_split_across_tasks(spark, tmp_path):
    times = [TEN_AM + timedelta(seconds=n) for n in range(4000)]
    table = Table(spark, str(tmp_path), READINGS)
    table.put(readings(spark, *((A, time, 1.0) for time in times)))
    table.upsert(
        arrivals(spark, *((seq, A, time, 2.0) for seq, time in enumerate(times)))
    )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    merged_df = Table(session, str(tmp_path), READINGS).read()
    task_counts_df = (
        merged_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < len(times) / 4
    assert sorted_rows(merged_df, "time", "temperature") == [
        (time, 2.0) for time in times
    ]
