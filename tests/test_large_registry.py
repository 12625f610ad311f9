"""The number of broadcast MAC addresses stays bounded regardless of how many devices send data."""

import pytest
from pyspark.sql import DataFrameWriter

from dewline import schemas, tuning
from dewline.jobs.ingest import upsert_heartbeats
from dewline.schemas import MAC
from dewline.sources.store import Store
from tests.samples import TEN_AM, devices, make_df, sorted_rows
from tests.test_physical_plans import count_operators

MAX_KEYS = 10

# Synthetic MAC addresses.
MACS = [f"02:00:00:00:01:{number:02X}" for number in range(40)]


@pytest.mark.parametrize(
    ("registered", "unknown", "shuffled_joins"),
    [(MAX_KEYS, 20, [0, 0]), (20, MAX_KEYS, [1, 0, 0]), (20, 20, [1, 1, 1])],
)
def test_large_device_lists_use_shuffle_join_despite_small_file_size(
    spark, tmp_path, monkeypatch, registered, unknown, shuffled_joins
):
    session = spark.newSession()
    session.conf.set(tuning.BROADCAST_ROWS, MAX_KEYS)
    known_macs = MACS[:registered]
    unknown_macs = MACS[-unknown:]
    store = Store(session, str(tmp_path))
    store.devices.put(devices(session, [(mac, None) for mac in known_macs]))
    heartbeat_rows = [
        (seq, TEN_AM, mac, -50, 1, 1, 1, True, TEN_AM)
        for seq, mac in enumerate(known_macs + unknown_macs)
    ]
    joins_per_write = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        joins_per_write.append(count_operators(writer._df, "SortMergeJoin"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    upsert_heartbeats(
        store, make_df(session, schemas.HEARTBEAT_ARRIVALS, heartbeat_rows)
    )

    assert joins_per_write == shuffled_joins
    assert sorted_rows(store.heartbeats.read(), MAC) == [(mac,) for mac in known_macs]
    rejected_rows = sorted_rows(
        store.refused("heartbeat_arrivals").read(), MAC, "reject_reason"
    )
    assert rejected_rows == [(mac, "unknown_device") for mac in unknown_macs]
