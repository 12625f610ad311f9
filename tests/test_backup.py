"""Test backup and restore, including rejection of incomplete backups and non-empty targets."""

from pathlib import Path

import pytest

from dewline.functions.clock import DAY, HOUR
from dewline.jobs import backup, maintenance, refresh
from dewline.operators.rollups import HOURLY
from dewline.sources.store import Store
from tests.samples import RECEIVED_AT, TEN_AM, A, B, arrivals, readings, sorted_rows


@pytest.fixture
def location(spark, store, tmp_path):
    """Back up a store with an upserted reading and a rollup bucket whose readings have expired."""
    store.readings.put(
        readings(spark, (A, TEN_AM - 400 * DAY, 1.0), (A, RECEIVED_AT, 2.0))
    )
    store.readings.upsert(arrivals(spark, (9, A, RECEIVED_AT, 3.0)))
    refresh.build_rollup(store, HOURLY, store.readings.read())
    maintenance.apply_retention(store, TEN_AM)
    backup.back_up(store, str(tmp_path / "backup"))
    return tmp_path / "backup"


def test_restored_store_matches_original_and_accepts_updates(
    spark, store, location, tmp_path
):
    expected = {table.spec: sorted_rows(table.read()) for table in store.tables()}
    retention_cutoff = store.readings.complete_since()
    Path(store.root).rename(tmp_path / "out of reach")

    restored = Store(spark, str(tmp_path / "restored"))
    backup.restore(restored, str(location))
    assert {
        table.spec: sorted_rows(table.read()) for table in restored.tables()
    } == expected
    assert restored.readings.complete_since() == retention_cutoff

    restored.readings.upsert(
        arrivals(spark, (5, A, RECEIVED_AT, 8.0), (6, B, TEN_AM, 4.0))
    )
    refresh.refresh_rollup(restored, HOUR, TEN_AM + HOUR)
    assert sorted_rows(restored.rollup(HOURLY).read(), "max_temperature") == [
        (1,),
        (3,),
        (4,),
    ]
    with pytest.raises(ValueError, match="not empty"):
        backup.restore(restored, str(location))


def test_restore_rejects_incomplete_backup_before_writing(spark, location, tmp_path):
    for pattern in (
        "*/manifest.json",
        "devices",
        "sensor_data/*/day=*",
        "devices/*/*.parquet",
    ):
        original_path = max(
            location.glob(pattern), key=lambda path: path.stat().st_size
        )
        moved_path = original_path.rename(tmp_path / "aside")
        with pytest.raises(backup.IncompleteBackupError):
            backup.restore(Store(spark, str(tmp_path / "restored")), str(location))
        moved_path.rename(original_path)
    assert not (tmp_path / "restored").exists()
