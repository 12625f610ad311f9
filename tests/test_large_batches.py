"""The number of broadcast keys stays bounded regardless of batch size."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dewline import tuning
from dewline.functions.clock import DAY
from dewline.plans.catalog import all_queries
from dewline.sources.store import READINGS
from dewline.sources.table import Table
from tests.comparison import assert_same_rows, run_statement
from tests.samples import MINUTE, TEN_AM, A, arrivals, readings, sorted_rows

MAX_KEYS = 10
CASE = "spark.dewline.test.case"

UPSERT_QUERIES = [
    "ingest_heartbeats",
    "ingest_restart",
    "messages_to_dashboard",
    "query_live_views",
    "refresh_hourly_rollup",
    "refresh_semi_hourly_rollup",
    "run_unattended",
    "upsert_heartbeats",
    "ingest_stream",
    "ingest_readings",
    "upsert_readings",
]


def make_session(spark, case, conf_key, conf_value):
    session = spark.newSession()
    session.conf.set(CASE, case)
    session.conf.set(conf_key, conf_value)
    return session


@pytest.fixture(scope="module")
def broadcast_keys():
    """Record the row count of each broadcast of changed keys, buckets or senders, by test case."""
    row_counts = defaultdict(list)
    original_broadcast = F.broadcast

    def broadcast_spy(df):
        if {"day", "_bucket", "_listed"}.intersection(df.columns):
            row_counts[df.sparkSession.conf.get(CASE)].append(df.count())
        return original_broadcast(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(F, "broadcast", broadcast_spy)
        yield row_counts


@pytest.fixture(scope="module")
def results(side_by_side, spark, odd_extract, broadcast_keys):
    def run_query(name):
        session = make_session(spark, name, tuning.BROADCAST_ROWS, MAX_KEYS)
        return all_queries()[name](session, odd_extract).toArrow()

    return side_by_side(test_queries_broadcast_few_keys_and_keep_every_row, run_query)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("spark.sql.autoBroadcastJoinThreshold", "5k"), (tuning.BROADCAST_ROWS, MAX_KEYS)],
)
def test_upsert_with_late_row_does_not_broadcast_keys_of_large_partition(
    spark, tmp_path, broadcast_keys, setting, limit
):
    session = make_session(spark, setting, setting, limit)
    times = [TEN_AM - DAY, *(TEN_AM + n * MINUTE for n in range(800))]
    table = Table(session, str(tmp_path), READINGS)
    table.put(readings(session, *((A, time, 1.0) for time in times)))
    table.upsert(
        arrivals(session, *((seq, A, time, 2.0) for seq, time in enumerate(times[:-1])))
    )

    expected = [*((time, 2.0) for time in times[:-1]), (times[-1], 1.0)]
    assert sorted_rows(table.read(), "time", "temperature") == expected
    assert broadcast_keys[setting] == [1]


@pytest.mark.parametrize("name", UPSERT_QUERIES)
def test_queries_broadcast_few_keys_and_keep_every_row(
    results, broadcast_keys, odd_extract, name
):
    assert_same_rows(results[name].result(), run_statement(odd_extract, name))
    assert max(broadcast_keys[name], default=0) <= MAX_KEYS
