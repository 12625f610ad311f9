"""Tests comparing site suggestions with a brute-force all-pairs search on synthetic fleets."""

import math
import random
from collections import Counter, defaultdict

import pytest

from dewline import schemas, tuning
from dewline.functions.clock import HOUR
from dewline.models import placement
from dewline.schemas import MAC
from tests.samples import TEN_AM, devices, make_df, rows_of


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session that splits a few hundred devices across many tasks, without broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(tuning.GROUP_ROWS, "100")
    return session


def tables(spark, fleet):
    """Build a day of readings and the registry from each device's site and six climate features."""
    rows = []
    for device_id, (_, features) in enumerate(fleet):
        for hour in range(0, 24, 6):
            x = math.cos(hour * math.pi / 12)
            y = math.sin(hour * math.pi / 12)
            temperature = (
                20 + 0.2 * (features[0] * x + features[1] * y) + 2 * features[2]
            )
            humidity = 50 + 0.7 * (features[3] * x + features[4] * y) + features[5]
            rows.append(
                (TEN_AM + hour * HOUR, str(device_id), temperature, humidity, None)
            )
    sites = [(str(device_id), site) for device_id, (site, _) in enumerate(fleet)]
    return make_df(spark, schemas.READINGS, rows), devices(spark, sites)


def get_suggested_sites(readings_df, devices_df):
    suggestions_df = placement.suggest_device_sites(readings_df, devices_df)
    return dict(rows_of(suggestions_df, MAC, "suggested_site_ref"))


def brute_force_suggestions(readings_df, devices_df):
    features_by_mac = dict(
        rows_of(placement._fit_climate_features(readings_df), MAC, "climate")
    )
    assigned = rows_of(devices_df.filter("site_ref IS NOT NULL"), MAC, "site_ref")
    expected = {}
    for mac, features in features_by_mac.items():
        exact_matches, max_similarity = Counter(), defaultdict(float)
        for other_mac, site in assigned:
            if features_by_mac[other_mac] != features:
                similarity = 1.0
                for x, y in zip(features, features_by_mac[other_mac]):
                    similarity /= 1 + (x - y) * (x - y)
                max_similarity[site] = max(max_similarity[site], similarity)
            elif other_mac != mac:
                exact_matches[site] += 1
        sites = sorted({*exact_matches, *max_similarity})
        expected[mac] = max(
            sites,
            key=lambda site: exact_matches[site] + max_similarity[site],
            default=None,
        )
    return expected


def make_dense_fleet():
    rng = random.Random(5)

    def sample_features(mean, stddev):
        return [rng.gauss(mean, stddev) for _ in range(6)]

    assigned = [(f"site {n % 60}", sample_features(0, 2)) for n in range(300)]
    unassigned = [(None, sample_features(0, 2)) for _ in range(100)]
    new_room = [
        ("new room", sample_features(8, 0.5)),
        *((None, sample_features(8, 0.1)) for _ in range(150)),
    ]
    duplicates = [
        (site, features)
        for _, features in assigned[:20]
        for site in ("site 58", "site 59", None)
    ]
    return [
        *assigned,
        *unassigned,
        *new_room,
        *duplicates,
        (None, [90, -90, 12, 5, 5, -40]),
    ]


@pytest.mark.parametrize("session", ["spark", "spread"])
def test_dense_fleet_with_many_unassigned_devices_matches_brute_force(request, session):
    readings_df, devices_df = tables(
        request.getfixturevalue(session), make_dense_fleet()
    )
    actual = get_suggested_sites(readings_df, devices_df)
    expected = brute_force_suggestions(readings_df, devices_df)
    assert actual.keys() == expected.keys()
    mismatches = [mac for mac in expected if actual[mac] != expected[mac]]
    assert not mismatches, f"{len(mismatches)} of {len(expected)} differ"


@pytest.mark.parametrize("site", ["far away", "", None])
def test_single_neighbour_is_used_regardless_of_distance(spark, site):
    fleet = [(site, [0, 0, -25, 0, 0, -45]), (None, [40, 40, 20, 0, 0, 45])]
    assert get_suggested_sites(*tables(spark, fleet)) == {"0": None, "1": site}


def test_empty_fleet_returns_no_suggestions(spark):
    assert get_suggested_sites(*tables(spark, [])) == {}


def make_single_room_fleet(spark):
    """Build 1,000 unassigned feature vectors in one Z-order cell and one distant assigned vector."""
    return spark.range(1001).selectExpr(
        "'fleet' AS scope",
        "array_repeat(if(id = 0, 100D, id / 1e6), 6) AS climate",
        "if(id = 0, 'far away', NULL) AS site",
        "id > 0 AS seeks",
    )


def test_similar_feature_vectors_are_partitioned_into_bounded_ranges(spread):
    sizes_df = (
        placement._project_onto_z_order_curves(make_single_room_fleet(spread))
        .groupBy("scope", "curve", "range")
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) <= 2 * tuning.group_rows(
        spread
    )


def test_assigned_neighbour_propagates_across_unassigned_ranges(spread):
    bounds = rows_of(
        placement._similarity_lower_bounds(make_single_room_fleet(spread)),
        "100 - climate[0]",
        "bound",
    )
    assert len(bounds) == 1000
    assert all(
        math.isclose(bound, (1 + delta * delta) ** -6) for delta, bound in bounds
    )
