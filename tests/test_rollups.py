"""Tests for rollups, refresh windows and retention."""

import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dewline import schemas
from dewline.functions.clock import DAY, HOUR, MICROSECOND, subtract_months
from dewline.jobs import maintenance, refresh
from dewline.operators import rollups
from dewline.operators.rollups import HOURLY, ROLLUPS, SEMI_HOURLY
from dewline.sources.store import Store
from tests.samples import (
    MINUTE,
    TEN_AM,
    A,
    B,
    arrivals,
    make_df,
    readings,
    rows_of,
    sorted_rows,
    utc,
)

AS_OF = utc("2024-01-30 12:10")


def get_max_temperatures(store, rollup=HOURLY):
    return dict(rows_of(store.rollup(rollup).read(), "bucket_start", "max_temperature"))


def test_semi_hourly_counts_non_null_temperatures_and_hourly_counts_rows(spark):
    half_past = TEN_AM + 30 * MINUTE
    eleven = TEN_AM + HOUR
    rows = [
        (TEN_AM, A, 20.0, 40.0, None),
        (half_past - MICROSECOND, A, 22.0, 50.0, None),
        (half_past, A, None, 60.0, None),
        (TEN_AM + MINUTE, B, 0.0, None, None),
    ]
    readings_df = make_df(spark, schemas.READINGS, rows)
    assert rows_of(
        rollups.sort_newest_first(rollups.sensor_data_semi_hourly(readings_df))
    ) == [
        (A, half_past, eleven, 0, None, None, None, 60, 60, 60),
        (A, TEN_AM, half_past, 2, 21, 20, 22, 45, 40, 50),
        (B, TEN_AM, half_past, 1, 0, 0, 0, None, None, None),
    ]
    assert rows_of(
        rollups.sort_newest_first(rollups.sensor_data_hourly(readings_df))
    ) == [
        (A, TEN_AM, eleven, 21, 20, 22, 50, 40, 60, 3),
        (B, TEN_AM, eleven, 0, 0, 0, None, None, None, 1),
    ]


def test_refresh_window_contains_only_complete_buckets():
    assert rollups.refresh_window(HOURLY, AS_OF) == (
        utc("2024-01-23 13:00"),
        utc("2024-01-30 12:00"),
    )
    assert rollups.refresh_window(SEMI_HOURLY, TEN_AM) == (TEN_AM - 7 * DAY, TEN_AM)
    with pytest.raises(ValueError):
        rollups.get_rollup_by_width(DAY)


def test_refresh_changes_only_buckets_inside_its_window(spark, store):
    times = [
        utc(f"2024-01-{t}") for t in ("23 12:00", "23 13:00", "30 11:00", "30 12:00")
    ]
    too_old, first, last, still_open = times
    history_df = readings(spark, (A, too_old, 30.0), (A, first, 30.0))
    store.readings.put(history_df)
    refresh.build_rollup(store, HOURLY, history_df)

    store.readings.upsert(arrivals(spark, *((1, A, time, 20.0) for time in times)))
    refresh.refresh_rollup(store, HOUR, AS_OF)
    assert get_max_temperatures(store) == {too_old: 30, first: 20, last: 20}

    refresh.refresh_rollup(store, HOUR, AS_OF + HOUR)
    assert get_max_temperatures(store) == {
        too_old: 30,
        first: 20,
        last: 20,
        still_open: 20,
    }


def test_refresh_recomputes_only_buckets_with_new_readings(spark, store):
    unchanged = utc("2024-01-28 07:00")
    updated = utc("2024-01-28 08:00")
    store.readings.put(
        readings(
            spark, (A, unchanged, 1.0), (A, updated, 1.0), (A, updated + MINUTE, 9.0)
        )
    )
    table = store.rollup(HOURLY)
    refresh.refresh_rollup(store, HOUR, AS_OF)
    version_before = table.version()
    refresh.refresh_rollup(store, HOUR, AS_OF + 5 * MINUTE)
    assert table.version() == version_before

    store.readings.upsert(arrivals(spark, (1, A, updated + MINUTE, 2.0)))
    refresh.refresh_rollup(store, HOUR, AS_OF)
    rewritten_df = table.scan(
        sorted(set(table.folders()) - set(version_before.folders))
    )
    assert rows_of(rewritten_df, "bucket_start", "measurement_count") == [(updated, 2)]
    assert get_max_temperatures(store) == {unchanged: 1, updated: 2}


def test_maintenance_without_new_readings_recomputes_no_bucket(spark, store):
    time = utc("2024-01-28 07:00")
    store.readings.put(readings(spark, (A, time, 1.0)))
    store.readings.upsert(arrivals(spark, (1, B, time, 2.0)))
    refresh.refresh_rollups(store, AS_OF)
    versions_before = [store.rollup(rollup).version() for rollup in ROLLUPS]
    for _ in range(2):
        maintenance.run_maintenance(store, AS_OF)
    assert len(store.readings.folders()) == 1
    assert [store.rollup(rollup).version() for rollup in ROLLUPS] == versions_before


def test_combined_refresh_catches_up_rollups_last_refreshed_at_different_times(
    spark, store
):
    times = [utc(f"2024-01-30 {time}") for time in ("11:00", "11:30", "12:00", "12:30")]
    store.readings.put(
        readings(spark, *((A, time, 9.0 - n) for n, time in enumerate(times)))
    )
    refresh.refresh_rollup(store, HOUR, AS_OF)
    refresh.refresh_rollup(store, HOUR / 2, times[1])
    refresh.refresh_rollups(store, times[3])
    assert get_max_temperatures(store) == {times[0]: 9}
    assert get_max_temperatures(store, SEMI_HOURLY) == dict(zip(times, [9, 8, 7]))


def test_repair_updates_only_stale_buckets_in_both_rollups(spark, store):
    half_past = TEN_AM + 30 * MINUTE
    unchanged = TEN_AM + HOUR
    history_df = readings(
        spark, (A, TEN_AM, 30.0), (A, half_past, 9.0), (A, unchanged, 5.0)
    )
    store.readings.put(history_df.filter("temperature != 5"))
    for rollup in ROLLUPS:
        refresh.build_rollup(store, rollup, history_df)

    store.readings.upsert(
        make_df(spark, schemas.READING_ARRIVALS, [(1, TEN_AM, A, 2.0, 50.0, AS_OF)])
    )
    refresh.repair_late_buckets(store, received_since=AS_OF, as_of=AS_OF)
    assert get_max_temperatures(store) == {TEN_AM: 9, unchanged: 5}
    assert get_max_temperatures(store, SEMI_HOURLY) == {
        TEN_AM: 2,
        half_past: 9,
        unchanged: 5,
    }


def test_wider_refresh_applies_changes_skipped_by_narrower_refresh(spark, store):
    old = utc("2024-01-25 08:00")
    new = utc("2024-01-30 08:00")
    store.readings.put(readings(spark, (A, old, 1.0), (A, new, 1.0)))
    refresh.refresh_rollup(store, HOUR, AS_OF)
    store.readings.upsert(arrivals(spark, (1, A, old, 2.0), (2, A, new, 2.0)))
    refresh.refresh_rollup(store, HOUR, AS_OF, start_offset=DAY)
    assert get_max_temperatures(store) == {old: 1, new: 2}

    store.readings.compact()
    refresh.refresh_rollup(store, HOUR, AS_OF)
    assert get_max_temperatures(store) == {old: 2, new: 2}


def test_backfill_repairs_only_old_buckets_in_both_rollups(spark, store):
    resent = TEN_AM + 2 * HOUR
    recent = utc("2024-01-30 08:00")
    history_df = readings(
        spark, (A, TEN_AM, 30.0), (A, TEN_AM + 30 * MINUTE, 9.0), (A, resent, 5.0)
    )
    store.readings.put(history_df)
    for rollup in ROLLUPS:
        refresh.build_rollup(store, rollup, history_df)

    late_rows = [
        (1, A, TEN_AM, 20.0),
        (2, A, TEN_AM + MINUTE, 1.0),
        (3, A, resent, 5.0),
        (4, A, recent, 7.0),
    ]
    report_df = refresh.backfill_stale_rollups(
        store, arrivals(spark, *late_rows), AS_OF
    )
    assert rows_of(report_df) == [(A, TEN_AM, 1, 1, 3, 10, 50)]
    assert get_max_temperatures(store) == {TEN_AM: 20, resent: 5}
    assert get_max_temperatures(store, SEMI_HOURLY) == {
        TEN_AM: 20,
        TEN_AM + 30 * MINUTE: 9,
        resent: 5,
    }
    assert store.readings.read().count() == 5


def test_backfill_ignores_record_older_than_stored_version(spark, store):
    store.readings.upsert(arrivals(spark, (9, A, TEN_AM, 20.0)))
    refresh.build_rollup(store, HOURLY, store.readings.read())
    report_df = refresh.backfill_stale_rollups(
        store, arrivals(spark, (1, A, TEN_AM, 30.0)), AS_OF, [HOURLY]
    )
    assert report_df.count() == 0
    assert get_max_temperatures(store) == {TEN_AM: 20}


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        ("2024-08-31", 6, "2024-02-29"),
        ("2024-02-29", 12, "2023-02-28"),
        ("2024-01-30", 6, "2023-07-30"),
    ],
)
def test_subtract_months_uses_calendar_months(moment, months, expected):
    assert subtract_months(utc(moment), months) == utc(expected)


@pytest.fixture
def year_old_store(spark, store):
    times = (
        "1970-01-01 01:00",
        "2024-01-14 23:59",
        "2024-01-15 00:01",
        "2036-02-07 07:00",
    )
    store.readings.put(readings(spark, *((A, utc(time), 1.0) for time in times)))
    return store


def list_day_partitions(store):
    return sorted(path.name for path in Path(store.readings.path).glob("*/day=*"))


def test_retention_deletes_fully_expired_partitions(year_old_store):
    store = year_old_store
    as_of = utc("2025-01-15 12:00")
    retained_files = set(store.readings.read(start=utc("2024-01-15")).inputFiles())
    assert maintenance.apply_retention(store, as_of) == []
    assert list_day_partitions(store) == ["day=2024-01-15", "day=2036-02-07"]
    assert set(store.readings.read().inputFiles()) == retained_files

    version_before = store.readings.version()
    maintenance.apply_retention(store, as_of)
    assert store.readings.version() == version_before


def test_retention_includes_versions_superseded_by_compaction(
    spark, year_old_store, tmp_path
):
    store = year_old_store
    as_of = utc("2025-01-15 12:00")
    store.readings.upsert(arrivals(spark, (1, A, utc("2024-01-14 23:59"), 2.0)))
    store.readings.compact()
    copied_store = Store(
        spark, str(shutil.copytree(store.root, tmp_path / "inherited"))
    )

    assert maintenance.apply_retention(store, as_of) == []
    assert list_day_partitions(store) == ["day=2024-01-15", "day=2036-02-07"]
    for _ in range(2):
        reported = sorted(
            Path(path).name for path in maintenance.apply_retention(copied_store, as_of)
        )
        assert reported == ["day=1970-01-01", *["day=2024-01-14"] * 3]


def test_retention_reports_expired_partitions_written_by_another_run(
    spark, year_old_store, tmp_path
):
    copied_store = Store(
        spark, str(shutil.copytree(year_old_store.root, tmp_path / "inherited"))
    )
    undeleted_paths = maintenance.apply_retention(copied_store, utc("2025-01-15 12:00"))
    assert [Path(path).name for path in undeleted_paths] == [
        "day=1970-01-01",
        "day=2024-01-14",
    ]
    first_version = f"{copied_store.readings.path}/_versions/0000000001.json"
    assert copied_store.readings.unused_paths(grace=0 * DAY) == [
        *undeleted_paths,
        first_version,
    ]
    assert copied_store.readings.read().count() == 2


@pytest.mark.parametrize("wrong", [{"devices": 12}, {"device_heartbeats": 0}])
def test_invalid_retention_policy_expires_nothing(year_old_store, wrong):
    version_before = year_old_store.readings.version()
    with pytest.raises(ValueError, match="cannot expire"):
        maintenance.apply_retention(
            year_old_store, utc("2030-01-01"), {"sensor_data": 1, **wrong}
        )
    assert year_old_store.readings.version() == version_before


def test_storage_usage_matches_files_on_disk(year_old_store):
    root = Path(year_old_store.root)
    file_stats = defaultdict(list)
    for path in root.rglob("*.parquet"):
        table = path.relative_to(root).parts[0]
        day = path.parent.name.partition("day=")[2]
        file_stats[table, day or None].append(
            (1, path.stat().st_size, pq.read_metadata(path).num_rows)
        )

    usage_df = maintenance.get_storage_usage(year_old_store)
    actual = rows_of(
        usage_df, "table_name", "string(day)", "file_count", "total_bytes", "row_count"
    )
    assert set(actual) == {
        (*key, *map(sum, zip(*files))) for key, files in file_stats.items()
    }
    assert len(actual) == 5


def test_repeated_maintenance_preserves_rollups_of_expired_readings(year_old_store):
    store = year_old_store
    refresh.build_rollup(store, HOURLY, store.readings.read())
    buckets = sorted_rows(store.rollup(HOURLY).read())
    for _ in range(2):
        maintenance.run_maintenance(store, utc("2025-06-01"))
    assert store.readings.read().count() == 1
    assert sorted_rows(store.rollup(HOURLY).read()) == buckets


def test_wide_refresh_and_backfill_preserve_buckets_of_expired_days(
    spark, year_old_store
):
    store = year_old_store
    as_of = utc("2025-01-15 12:00")
    refresh.build_rollup(store, HOURLY, store.readings.read())
    buckets = get_max_temperatures(store)
    maintenance.apply_retention(store, as_of)

    late_df = arrivals(spark, (1, A, utc("2024-01-14 23:30"), -5.0))
    refresh.backfill_stale_rollups(store, late_df, as_of, [HOURLY])
    refresh.refresh_rollup(store, HOUR, as_of, start_offset=500 * DAY)
    assert get_max_temperatures(store) == buckets
