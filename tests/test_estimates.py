"""Validate results with no SQL equivalent using brute force, error bounds and held-out data."""

import itertools
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline import schemas
from dewline.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    hour_of_day,
    timestamp_literal,
)
from dewline.models import kernels, placement, probes, reliability, rooms
from dewline.operators import resampling, sketches
from dewline.plans.climate.queries import smooth_temperature_trend
from dewline.plans.estimates import queries
from dewline.plans.estimates.queries import LAST_DAY
from dewline.plans.extract import read
from dewline.schemas import MAC
from tests.comparison import assert_same_rows, run_sql, run_statement
from tests.samples import (
    MINUTE,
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


def compute_expected_smoothing(points):
    """Yield the exponential moving average per device for sorted ``(mac, time, temperature)``."""
    for _, series in itertools.groupby(points, lambda point: point[0]):
        prev_time = level = None
        for _, time, temperature in series:
            decay = 0.5 ** ((time - prev_time) / (30 * MINUTE)) if prev_time else 0
            prev_time = time
            level = decay * (level or 0) + (1 - decay) * temperature
            yield level


def test_smoothing_matches_recurrence_on_edge_cases(crowded, odd_extract):
    actual = sorted_rows(smooth_temperature_trend(crowded, odd_extract))
    points = sorted(
        tuple(r.values())
        for r in run_statement(odd_extract, "good_temperatures").to_pylist()
    )
    assert [row[:3] for row in actual] == points
    assert [row[3] for row in actual] == pytest.approx(
        list(compute_expected_smoothing(points)), abs=1e-9
    )


def test_smoothing_is_numerically_stable_over_long_continuous_series(spark):
    rng = random.Random(1)
    steps = [
        rng.choice([MICROSECOND, MINUTE, 20 * MINUTE, 70 * MINUTE]) for _ in range(4000)
    ]
    points = [
        (A, TEN_AM + elapsed, rng.randrange(-40, 80))
        for elapsed in itertools.accumulate(steps)
    ]
    actual = sorted_rows(resampling.smooth_temperature_trend(readings(spark, *points)))
    assert [row[3] for row in actual] == pytest.approx(
        list(compute_expected_smoothing(points)), abs=1e-9
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_calibration_matches_ten_reference_iterations(request, odd_extract, session):
    means_by_site_hour = defaultdict(dict)
    for row in run_statement(odd_extract, "hourly_means_at_sites").to_pylist():
        means_by_site_hour[row["site_ref"], row["bucket_start"]][
            row[MAC], row["site_ref"]
        ] = row["mean"]
    multi_device_hours = [
        means for means in means_by_site_hour.values() if len(means) >= 2
    ]
    offsets = defaultdict(float)
    for _ in range(10):
        residuals = defaultdict(list)
        for means in multi_device_hours:
            site_mean = fmean(mean - offsets[device] for device, mean in means.items())
            for device, mean in means.items():
                residuals[device].append(mean - site_mean)
        offsets = {device: fmean(values) for device, values in residuals.items()}

    actual = sorted_rows(
        queries.calibrate_sensor_offsets(request.getfixturevalue(session), odd_extract)
    )
    assert [row[:3] for row in actual] == sorted(
        (*d, len(v)) for d, v in residuals.items()
    )
    assert [row[3] for row in actual] == pytest.approx(
        [offsets[row[:2]] for row in actual], abs=1e-9
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([-10, 0, 0, 5, 10, 20]), min_size=1, max_size=9))
def test_changepoints_match_brute_force_including_tie_breaks(values):
    def sort_key(starts):
        segments = np.split(np.array(values), starts[1:])
        cost = sum(100 + segment.var() * len(segment) for segment in segments)
        return np.round(cost, 6), len(starts), starts

    segmentations = [
        [0, *changepoints]
        for count in range(len(values))
        for changepoints in itertools.combinations(range(1, len(values)), count)
    ]
    assert kernels.find_optimal_changepoints(np.array(values, float), 100) == min(
        segmentations, key=sort_key
    )


def test_detects_level_shift_despite_daily_seasonality(spark):
    shifted_rows = [
        (A, TEN_AM + h * HOUR, 15.0 * (h % 24 < 12) + 6 * (h >= 96)) for h in range(240)
    ]
    invalid_rows = [
        (A, TEN_AM + MINUTE, 999.0),
        (A, TEN_AM - 20_000 * DAY, 1.0),
        (A, TEN_AM + 2 * MINUTE, None),
    ]
    actual = probes.detect_level_shifts(
        readings(spark, *shifted_rows, *invalid_rows, (B, TEN_AM, 3.0))
    )
    assert sorted_rows(actual) == [
        (A, TEN_AM, TEN_AM + 95 * HOUR, 96, 7.5),
        (A, TEN_AM + 96 * HOUR, TEN_AM + 239 * HOUR, 144, 13.5),
        (B, TEN_AM, TEN_AM, 1, 3.0),
    ]


@pytest.mark.parametrize("odd", [False, True])
def test_level_shifts_match_unpruned_search(spark, sample_fleet, odd_extract, odd):
    data_dir = odd_extract if odd else sample_fleet("sf0.01")
    expected = []
    for device in run_statement(data_dir, "hourly_residuals").to_pylist():
        residuals = device["residuals"]
        prefix_sums = [0, *itertools.accumulate(residuals)]
        prefix_squares = [0, *itertools.accumulate(value**2 for value in residuals)]
        best = [(0.0, [])]
        for end in range(1, len(residuals) + 1):
            costs = [
                prefix_cost
                + 100
                + prefix_squares[end]
                - prefix_squares[i]
                - (prefix_sums[end] - prefix_sums[i]) ** 2 / (end - i)
                for i, (prefix_cost, _) in enumerate(best)
            ]
            start = costs.index(min(costs))
            segment = (
                device[MAC],
                device["hours"][start],
                device["hours"][end - 1],
                end - start,
            )
            best.append((costs[start], [*best[start][1], segment]))
        expected += best[-1][1]

    actual = queries.detect_level_shifts(spark, data_dir).drop("avg_temperature")
    assert sorted_rows(actual) == sorted(expected)


def test_approx_active_devices_matches_exact_counts_on_edge_cases(spark, odd_extract):
    actual = queries.approx_active_devices(spark, odd_extract).toArrow()
    assert_same_rows(actual, run_statement(odd_extract, "exact_active_devices"))


def test_approx_active_devices_is_within_five_percent_for_large_fleet(spark):
    df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id % 8 * 86400) AS time",
        f"string(id DIV 8 + id % 8 * 10000) AS {MAC}",
    )
    actual = sorted_rows(sketches.active_devices(sketches.daily_activity(df, df)))
    assert len(actual) == 8
    for day_index, (_, row_count, daily, weekly) in enumerate(actual):
        assert row_count == 100_000
        assert (daily, weekly) == pytest.approx(
            (50_000, 50_000 + 10_000 * min(day_index, 6)), rel=0.05
        )


@pytest.mark.parametrize("odd", [False, True])
def test_climate_quantile_rank_error_is_within_one_percent(
    spark, sample_fleet, odd_extract, odd
):
    data_dir = odd_extract if odd else sample_fleet("sf0.01")
    exact = run_statement(data_dir, "sorted_measures_per_site").to_pylist()
    sorted_values = {
        (row["site_ref"], row["measure"]): row["ascending"] for row in exact
    }
    actual = sorted_rows(queries.approx_climate_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(v)) for key, v in sorted_values.items()
    )
    for site, measure, n, *estimates in actual:
        for percentile, estimate in zip((5, 50, 95), estimates):
            min_rank = (percentile - 1) * n // 100
            max_rank = -(-(percentile + 1) * n // 100)
            assert (
                estimate
                in sorted_values[site, measure][max(min_rank - 1, 0) : max_rank]
            )


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample_fleet):
    data_dir = sample_fleet("sf0.01")
    points = (
        run_statement(data_dir, "good_temperatures")
        .to_pandas()
        .astype({"temperature": float})
    )
    means = points.pivot_table("temperature", MAC, points["time"].dt.hour).dropna()
    profiles = means.sub(means.mean(axis=1), axis=0)

    actual = (
        queries.cluster_daily_profiles(spark, data_dir)
        .toPandas()
        .set_index(MAC)
        .sort_index()
    )
    assert actual.index.equals(profiles.index) and set(actual["cluster_id"]) <= set(
        range(5)
    )
    centroids = profiles.groupby(actual["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual["daily_swing"], np.ptp(profiles.to_numpy(), axis=1)
    )
    np.testing.assert_allclose(actual["distance"], distances.min(axis=1), atol=1e-9)
    assert (actual["distance"] ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_clustering_handles_few_and_identical_profiles(spark, count):
    points = [
        (str(n), TEN_AM + h * HOUR, n + h) for n in range(count) for h in range(24)
    ]
    actual = rooms.cluster_daily_profiles(readings(spark, *points, (A, TEN_AM, 1.0)))
    assert sorted_rows(actual) == [(str(n), 23, 0, 0) for n in range(count)]


@pytest.mark.parametrize(
    ("query", "estimate", "statement"),
    [
        (
            queries.forecast_hourly_temperature,
            "predicted_temperature",
            "hours_to_forecast",
        ),
        (queries.impute_missing_humidity, "predicted_humidity", "humidities_to_impute"),
        (queries.predict_device_dropout, "risk", "heartbeats_to_score"),
    ],
)
def test_models_score_exactly_the_requested_rows(
    crowded, odd_extract, query, estimate, statement
):
    actual = query(crowded, odd_extract).toArrow()
    assert_same_rows(
        actual.drop_columns(estimate), run_statement(odd_extract, statement)
    )
    assert np.isfinite(actual[estimate].to_numpy()).all()


def test_forecast_outperforms_previous_hour_baseline(spark, sample_fleet):
    predictions = queries.forecast_hourly_temperature(spark, sample_fleet("sf0.01"))
    hour_count, mae, baseline_mae = predictions.selectExpr(
        "count(*)",
        "avg(abs(predicted_temperature - actual_temperature))",
        "avg(abs(previous_temperature - actual_temperature))",
    ).first()
    assert hour_count >= 500 and mae <= 0.75 * baseline_mae


def test_imputation_outperforms_device_mean_baseline(spark, sample_fleet):
    data_dir = sample_fleet("sf0.01")
    baseline = run_sql(
        data_dir,
        """SELECT device_mac_addr, avg(humidity) AS usual FROM sensor_data
        WHERE humidity BETWEEN 0 AND 100 AND hour(time) != 13 GROUP BY ALL""",
    )
    predictions = queries.impute_missing_humidity(spark, data_dir).toArrow().to_pandas()
    assert predictions["predicted_humidity"].between(0, 100).all()
    held_out = predictions.dropna().merge(baseline.to_pandas())
    errors = held_out[["predicted_humidity", "usual"]].sub(
        held_out["held_out_humidity"], axis=0
    )
    assert len(held_out) >= 500
    assert (
        errors["predicted_humidity"].abs().mean() <= 0.4 * errors["usual"].abs().mean()
    )


def test_dropout_risk_meets_minimum_auc(spark, sample_fleet):
    predictions = (
        queries.predict_device_dropout(spark, sample_fleet("sf0.1"))
        .toArrow()
        .to_pandas()
    )
    positives = predictions["went_offline"].sum()
    rank_sum = predictions["risk"].rank()[predictions["went_offline"]].sum()
    auc = (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(predictions) - positives)
    )
    assert positives >= 200 and predictions["risk"].between(0, 1).all()
    assert auc >= 0.65


def test_models_have_no_data_leakage(spark, odd_extract):
    cutoff, end = LAST_DAY + 2 * HOUR, LAST_DAY + DAY
    readings_df, heartbeats_df = (
        read(spark, odd_extract, name) for name in ("sensor_data", "device_heartbeats")
    )

    def assert_same_predictions(predict, original_df, modified_df):
        assert_same_rows(predict(modified_df).toArrow(), predict(original_df).toArrow())

    def predict_temperature(df):
        predictions = rooms.forecast_hourly_temperature(df, LAST_DAY, end)
        return predictions.where(f"bucket_start <= {timestamp_literal(cutoff)}").drop(
            "actual_temperature"
        )

    def predict_dropout(df):
        predictions = reliability.predict_device_dropout(df, LAST_DAY, end)
        return predictions.where(
            f"time <= {timestamp_literal(cutoff + 20 * MINUTE)}"
        ).drop("went_offline")

    def predict_humidity(df):
        return rooms.impute_missing_humidity(df, held_out_hour=23).drop(
            "held_out_humidity"
        )

    temperature_expr = f"if(time < {timestamp_literal(cutoff)}, temperature, temperature / 2) AS temperature"
    assert_same_predictions(
        predict_temperature,
        readings_df,
        readings_df.where("temperature <= 80").selectExpr(
            MAC, "time", temperature_expr
        ),
    )
    assert_same_predictions(
        predict_dropout,
        heartbeats_df,
        heartbeats_df.where(f"time <= {timestamp_literal(cutoff + 20 * MINUTE)}"),
    )
    humidity_expr = (
        f"if({hour_of_day('time')} = 23, humidity / 2, humidity) AS humidity"
    )
    assert_same_predictions(
        predict_humidity,
        readings_df,
        readings_df.selectExpr(MAC, "time", "temperature", humidity_expr),
    )


def test_models_fall_back_without_training_data(spark):
    readings_df = readings(spark, (A, TEN_AM, 20.0), (A, TEN_AM + HOUR, 22.0))
    forecast_df = rooms.forecast_hourly_temperature(readings_df, TEN_AM, TEN_AM + DAY)
    assert rows_of(forecast_df, "predicted_temperature") == [(20,)]

    null_humidity_df = make_df(spark, schemas.READINGS, [(TEN_AM, A, 20.0, None, None)])
    assert rows_of(
        rooms.impute_missing_humidity(null_humidity_df), "predicted_humidity"
    ) == [(50,)]

    heartbeats_df = make_df(spark, schemas.HEARTBEATS, [(TEN_AM, A, *[None] * 6)])
    assert rows_of(
        reliability.predict_device_dropout(heartbeats_df, TEN_AM, TEN_AM + DAY)
    ) == [(A, TEN_AM, True, 0.5)]


@pytest.mark.parametrize("start", [TEN_AM, TEN_AM.replace(year=2030)], ids=str)
def test_injected_faults_have_highest_anomaly_scores(spark, start):
    rng = random.Random(2)
    faults = {
        "weak_signal": lambda n: {"rssi": -95},
        "memory_leak": lambda n: {"free_heap": 200_000 - 1000 * n},
        "reboots": lambda n: {"uptime": 600 * (n % 5 + 1)},
        "unsynced_clock": lambda n: {"ntp_sync": False},
        "missing_metrics": lambda n: {"rssi": -999, "free_heap": None},
        "low_memory": lambda n: {"min_heap": 20_000},
        "clock_offset": lambda n: {"time": EPOCH + n * MINUTE},
        "clock_offset at times": lambda n: (
            {"time": EPOCH + n * MINUTE} if n % 2 else {}
        ),
    }
    macs = [*faults, *(f"healthy {number}" for number in range(20))]
    rows = []
    for mac, n in itertools.product([*macs, "unregistered"], range(100)):
        time = start + 10 * n * MINUTE
        metrics = {
            "time": time,
            MAC: mac,
            "rssi": rng.randrange(-65, -55),
            "free_heap": rng.randrange(199_000, 201_000),
            "uptime": 600 * (n + 1),
            "min_heap": 190_000,
            "ntp_sync": True,
            **(faults[mac](n) if mac in faults else {}),
        }
        rows.append((*metrics.values(), time))

    devices_df = devices(spark, [(mac, None) for mac in [*macs, "mute"]])
    ranking_df = reliability.heartbeat_anomaly_ranking(
        make_df(spark, schemas.HEARTBEATS, rows), devices_df
    )
    actual = pd.DataFrame(rows_of(ranking_df), columns=ranking_df.columns)
    assert actual["rank"].tolist() == list(range(1, len(macs) + 1))
    assert actual["anomaly_score"].is_monotonic_decreasing
    top_ranked = actual.head(len(faults))
    expected_symptoms = {fault: fault.split()[0] for fault in faults}
    assert dict(zip(top_ranked[MAC], top_ranked["main_symptom"])) == expected_symptoms


def test_site_suggestions_are_accurate_and_independent_of_registered_site(
    spark, sample_fleet
):
    readings_df, devices_df = (
        read(spark, sample_fleet("sf0.1"), t) for t in ("sensor_data", "devices")
    )
    suggestions = (
        placement.suggest_device_sites(readings_df, devices_df)
        .toPandas()
        .set_index(MAC)
    )
    with_history = suggestions[suggestions.hours_used >= 24].dropna(subset="site_ref")
    with_peers = with_history[with_history.site_ref.duplicated(keep=False)]
    assert len(with_peers) > 100
    assert (with_peers.suggested_site_ref == with_peers.site_ref).mean() > 0.85

    mac = with_peers.index.min()
    reassigned_df = devices_df.selectExpr(
        MAC, f"if({MAC} = '{mac}', 'elsewhere', site_ref) AS site_ref"
    )
    recomputed_df = placement.suggest_device_sites(readings_df, reassigned_df).where(
        f"{MAC} = '{mac}'"
    )
    assert rows_of(recomputed_df, "suggested_site_ref") == [
        (suggestions.suggested_site_ref[mac],)
    ]


def test_device_is_excluded_from_its_own_site_baseline(crowded):
    readings_df = readings(
        crowded, (A, TEN_AM, 20.0), (B, TEN_AM, 20.0), (B, TEN_AM + HOUR, 85.0)
    )
    suggestions = placement.suggest_device_sites(readings_df, devices(crowded))
    assert sorted_rows(suggestions) == [(A, SITE, 1, None), (B, None, 1, SITE)]
