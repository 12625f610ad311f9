"""Skew-handling operators match naive reference implementations over the full series."""

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from dewline.functions.clock import DAY, EPOCH, HOUR
from dewline.operators import joins, quantiles, series
from dewline.operators.components import connected_components
from dewline.schemas import MAC
from tests.samples import MINUTE, make_df, sorted_rows

BUCKET_WIDTHS = [timedelta(seconds=1), 7 * MINUTE, HOUR, 400 * DAY]
POINT_SCHEMA = "key string, time timestamp, value int"


def make_series(seed: int) -> dict[str, list[tuple]]:
    """Generate dense, sparse and single-row series around the epoch, including null values."""
    rng = random.Random(seed)
    specs = {"dense": (150, 120), "single": (1, 5), "sparse": (12, 3000)}
    return {
        key: [
            (key, EPOCH + minute * MINUTE, rng.choice([None, 1, 1, 1, 2, 5]))
            for minute in sorted(rng.sample(range(-max_offset, max_offset), count))
        ]
        for key, (count, max_offset) in specs.items()
    }


SERIES = make_series(1)
POINTS = [point for points in SERIES.values() for point in points]


@pytest.fixture(params=BUCKET_WIDTHS, ids=str)
def sliced(spark, request):
    return series.slice_by_time(
        make_df(spark, POINT_SCHEMA, POINTS[::-1]), width=request.param
    )


def test_with_neighbours_adds_previous_and_next_rows(sliced):
    expected = []
    for key, points in SERIES.items():
        times = [None, *(time for _, time, _ in points), None]
        expected += [
            (key, current, before, after)
            for before, current, after in zip(times, times[1:], times[2:])
        ]
    actual = series.with_neighbours(sliced, ["key"], "time", ["time", "value"])
    assert (
        sorted_rows(actual, "key", "time", "previous.time AS a", "next.time AS b")
        == expected
    )


def test_summarize_runs_groups_consecutive_equal_values(sliced):
    runs = [list(run) for _, run in groupby(POINTS, lambda point: (point[0], point[2]))]
    actual = series.summarize_runs(
        sliced,
        ["key"],
        "time",
        ["value"],
        "NOT this.value <=> previous.value",
        {"opens": ("min", "time"), "closes": ("max", "time"), "length": ("sum", "1")},
    )
    assert sorted_rows(actual) == [
        (run[0][0], run[0][1], run[-1][1], len(run)) for run in runs
    ]


def test_row_numbers_are_sequential_per_key(sliced):
    expected = [
        (*p, number) for points in SERIES.values() for number, p in enumerate(points, 1)
    ]
    assert (
        sorted_rows(series.number_rows(sliced, ["key"], "time", "number")) == expected
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
@pytest.mark.parametrize("include_now", [False, True])
def test_trailing_window_handles_duplicate_timestamps(spark, width, include_now):
    points = POINTS + POINTS[::5]
    expected = []
    for key, now, _ in points:
        window_values = [
            value
            for other_key, time, value in points
            if other_key == key
            and value
            and now - HOUR <= time <= now
            and (include_now or time < now)
        ]
        expected.append(
            (key, now, sum(window_values) or None, max(window_values, default=None))
        )

    aggregates = {"total": ("sum", "value"), "most": ("max", "value")}
    df = make_df(spark, POINT_SCHEMA, points)
    actual = series.with_trailing_aggregates(
        df, ["key"], "time", HOUR, aggregates, include_now, width
    )
    assert sorted_rows(actual.drop("value")) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_adaptive_slicing_bounds_group_size_without_changing_results(spark):
    session = spark.newSession()
    session.conf.set("spark.dewline.groupRows", "100")
    # Skewed input: a third of the rows fall in one device-hour, and half of those in one second.
    time_expr = "CASE id % 6 WHEN 0 THEN id * 100 WHEN 3 THEN id * 500000 ELSE id * 60000000 END"
    df = session.range(6000).selectExpr(
        "string(id % 3) AS device_mac_addr", f"timestamp_micros({time_expr}) AS time"
    )
    adaptive_df = series.slice_by_time(df)
    hourly_df = series.slice_by_time(df, width=HOUR)
    sizes_df = adaptive_df.groupBy(MAC, series.SLICE).count()
    assert 10 < sizes_df.agg({"count": "max"}).first()[0] <= 100
    neighbour_dfs = (
        series.with_neighbours(sliced_df, [MAC], "time", ["time"])
        for sliced_df in (adaptive_df, hourly_df)
    )
    adaptive_rows, hourly_rows = (
        sorted_rows(df, MAC, "time", "next.time AS b") for df in neighbour_dfs
    )
    assert adaptive_rows == hourly_rows


def test_as_of_join(crowded):
    states = [
        point for key in ("dense", "sparse") for point in make_series(2)[key][::3]
    ]
    expected = []
    for key, now, _ in POINTS:
        prior_states = [
            (time, value)
            for other_key, time, value in states
            if other_key == key and time <= now
        ]
        expected.append(
            (key, now, *(prior_states[-1] if prior_states else (None, None)))
        )
    actual = series.join_latest(
        make_df(crowded, POINT_SCHEMA, POINTS),
        make_df(crowded, POINT_SCHEMA, states),
        ["key"],
    )
    assert (
        sorted_rows(actual, "key", "time", "latest.time AS since", "latest.value")
        == expected
    )


def test_find_gaps(spark):
    expected = [
        (key, time, next_time)
        for key, points in SERIES.items()
        for time, next_time in pairwise([*(time for _, time, _ in points), None])
        if next_time is None or next_time - time > 3 * MINUTE
    ]
    actual = series.find_gaps(
        make_df(spark, POINT_SCHEMA, POINTS * 2), ["key"], "time", 3 * MINUTE
    )
    assert sorted_rows(actual) == expected


@pytest.mark.parametrize(
    "bins", [[], ["floor(value / 7)"], quantiles.duration_bins("value")]
)
def test_exact_quantiles(crowded, bins):
    rng = random.Random(3)
    groups = {
        "copies": [5] * 40,
        "one": [-3],
        "spread": [
            rng.randrange(-(2**scale), 2**scale) for scale in range(1, 51) for _ in "ab"
        ],
        "two": [2**45, -1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    positions = {**quantiles.MIDDLE, "p99": quantiles.percentile_position(99)}
    df = make_df(crowded, "key string, value long", [*rows, ("empty", None)])
    histogram_df = quantiles.histogram(df, ["key"], "value")

    expected = []
    for key, group in groups.items():
        ranks = (
            (len(group) - 1) // 2,
            len(group) // 2,
            math.ceil(0.99 * len(group)) - 1,
        )
        expected.append((key, *(sorted(group)[rank] for rank in ranks)))
    assert (
        sorted_rows(
            quantiles.values_at_positions(
                histogram_df, ["key"], "value", positions, bins
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_when_hot_key_limit_is_exceeded(
    crowded, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    keys = (
        ["hot"] * 60
        + ["orphan"] * 30
        + [None] * 20
        + ["warm"] * 10
        + ["cold", "lone orphan"]
    )
    df = make_df(crowded, "number int, key string", list(enumerate(keys)))
    lookup_df = make_df(
        crowded,
        "key string, label int",
        [("hot", 1), ("warm", 2), ("cold", None), ("unused", 4)],
    )
    actual = joins.lookup_join(df, lookup_df, ["key"], how, spread_by="number")
    assert sorted_rows(actual) == sorted_rows(df.join(lookup_df, "key", how))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"{number:03}" for number in range(130)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:40]
    ordered_chain = sorted(nodes[40:60])
    star = nodes[60:125]
    ring = nodes[125:]
    edges = [
        *pairwise(chain),
        *pairwise(ordered_chain),
        *((max(star), leaf) for leaf in star * 2),
        *pairwise([*ring, ring[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, ordered_chain, star, ring)
        for node in sorted(component)[1:]
    ]
    actual = connected_components(make_df(spark, "node string, parent string", edges))
    assert sorted_rows(actual) == sorted(expected)
