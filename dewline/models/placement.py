"""Infer each device's site from its temperature and humidity readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import tuning
from dewline.functions.clock import HOUR, bucket_number
from dewline.functions.expressions import aliased_exprs, over_clause
from dewline.functions.measures import IS_VALID_HUMIDITY, IS_VALID_TEMPERATURE
from dewline.operators.joins import lookup_join
from dewline.operators.versions import first_per_key
from dewline.schemas import MAC
from dewline.sources.scratch import materialize

# Typical difference between two sensors in the same room, in degrees Celsius and % humidity, for
# the cosine coefficient, sine coefficient and intercept of the daily cycle.
_TOLERANCES = {"temperature": (0.2, 0.2, 2.0), "humidity": (0.7, 0.7, 1.0)}
_PARTS = range(sum(map(len, _TOLERANCES.values())))

# The Z-order curves only prune the search, so these settings do not affect results.
_NUM_CURVES = 6
_CURVE_BITS = 9
_STEPS_PER_TOLERANCE = 16
_NEIGHBOURS_PER_SIDE = 3

_CURVE_KEY = ("scope", "curve")


def suggest_device_sites(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Suggest for each device the site whose other devices measured the most similar climate.

    ``climate`` is a feature vector of the level and daily cycle of temperature and humidity.
    A site scores one vote per other device with an identical vector, plus the similarity
    (below 1) of its nearest non-identical one. Ties are broken by site name. The nearest-neighbour
    search is exact: neighbours on space-filling curves bound the distance to the best match, and
    all candidates within that radius are compared.
    """
    device_features = materialize(
        _fit_climate_features(readings).join(devices.select(MAC, "site_ref"), MAC)
    )
    site_votes = (
        device_features.filter("site_ref IS NOT NULL")
        .groupBy("climate", *aliased_exprs(site="site_ref"))
        .agg(*aliased_exprs(identical="count(*)"))
    )
    points = materialize(_distinct_climate_points(device_features, site_votes))
    nearest_neighbours = _find_nearest_neighbours(
        points, materialize(_similarity_lower_bounds(points))
    )
    rank_window = over_clause(["climate"], "identical + similar DESC, site")
    # Excluding a device's own vote lowers only one site's score, so the top two sites are enough.
    top_sites = materialize(
        site_votes.unionByName(nearest_neighbours, allowMissingColumns=True)
        .groupBy("climate", "site")
        .agg(
            *aliased_exprs(
                identical="coalesce(max(identical), 0)",
                similar="coalesce(max(similar), 0)",
            )
        )
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .filter("place <= 2")
    )
    scored = lookup_join(
        device_features, top_sites, ["climate"], "left", spread_by=MAC
    ).selectExpr("*", "identical - int(site <=> site_ref) + similar AS support")
    return first_per_key(scored, [MAC], "support DESC, site").selectExpr(
        MAC,
        "site_ref",
        "hours_used",
        "if(support > 0, site, NULL) AS suggested_site_ref",
    )


def _fit_climate_features(readings: DataFrame) -> DataFrame:
    """Fit an intercept and a daily harmonic to each device's hourly means, scaled by tolerance."""
    angle = f"{2 * math.pi / 24}D * pmod(hour, 24)"
    hourly_means = (
        readings.filter(f"{IS_VALID_TEMPERATURE} AND {IS_VALID_HUMIDITY}")
        .groupBy(MAC, *aliased_exprs(hour=bucket_number("time", HOUR)))
        .agg(*aliased_exprs(**{measure: f"avg({measure})" for measure in _TOLERANCES}))
        .selectExpr("*", f"cos({angle}) AS x", f"sin({angle}) AS y")
    )
    # Light ridge regularization keeps the coefficients defined and small when hours are few.
    xx, yy = (f"(var_pop({axis}) + 0.1 / count(*))" for axis in "xy")
    xy, feature_exprs = "covar_pop(x, y)", []
    for measure, tolerances in _TOLERANCES.items():
        cov_x, cov_y = (f"covar_pop({axis}, {measure})" for axis in "xy")
        cos_coef = f"({cov_x} * {yy} - {cov_y} * {xy}) / ({xx} * {yy} - {xy} * {xy})"
        sin_coef = f"({cov_y} * {xx} - {cov_x} * {xy}) / ({xx} * {yy} - {xy} * {xy})"
        intercept = f"avg({measure}) - {cos_coef} * avg(x) - {sin_coef} * avg(y)"
        coef_tolerances = zip((cos_coef, sin_coef, intercept), tolerances)
        feature_exprs += [
            f"round(({coef}) / {tolerance}D, 6)" for coef, tolerance in coef_tolerances
        ]
    climate_expr = f"array({', '.join(feature_exprs)})"
    return hourly_means.groupBy(MAC).agg(
        *aliased_exprs(hours_used="count(*)", climate=climate_expr)
    )


def _similarity_expr(other: str) -> str:
    """Return SQL for the similarity of ``climate`` to ``other``: 1 if equal, lower with distance."""
    diffs = (f"(climate[{dim}] - {other}[{dim}])" for dim in _PARTS)
    return " / ".join(["1D", *(f"(1 + {diff} * {diff})" for diff in diffs)])


def _distinct_climate_points(
    device_features: DataFrame, site_votes: DataFrame
) -> DataFrame:
    """Return the distinct climate vectors in each search ``scope``.

    ``seeks`` flags the query points, which are matched against points that have a site.
    One scope covers the whole fleet. Sites that share a vector can tie on votes, and the tie is
    broken by each site's next nearest device, so each of those sites also gets its own scope.
    """
    fleet_points = device_features.groupBy("climate").agg(
        *aliased_exprs(site="min(site_ref)", shared="min(site_ref) != max(site_ref)")
    )
    site_points = site_votes.join(fleet_points.drop("site"), "climate")
    overlapping_sites = site_points.filter("shared").select("site").distinct()
    return fleet_points.selectExpr(
        "'fleet' AS scope", "climate", "site", "true AS seeks"
    ).unionByName(
        site_points.join(overlapping_sites, "site", "left_semi").selectExpr(
            "concat('site ', site) AS scope", "climate", "site", "shared AS seeks"
        )
    )


def _project_onto_z_order_curves(points: DataFrame) -> DataFrame:
    """Return each point's position (``place``) and partition (``range``) on shifted Z-order curves.

    Range partitioning splits at sampled quantiles of the position, so partitions stay small even
    for tightly clustered vectors. The result is materialized so that all consumers see the same
    partition boundaries.
    """
    shift = f"curve * {(1 << _CURVE_BITS) // _NUM_CURVES + 1}"
    quantized_coords = {
        f"step_{dim}": f"floor(climate[{dim}] * {_STEPS_PER_TOLERANCE}) + {shift}"
        for dim in _PARTS
    }
    cell_coords = ", ".join(
        f"shiftright({coord}, {_CURVE_BITS})" for coord in quantized_coords
    )
    morton_code = " + ".join(
        f"shiftleft(bigint(getbit({coord}, {bit})), {bit * len(quantized_coords) + dim})"
        for bit in range(_CURVE_BITS)
        for dim, coord in enumerate(quantized_coords)
    )
    position_expr = f"struct(array({cell_coords}) AS cell, {morton_code} AS in_cell, climate) AS place"
    spark = points.sparkSession
    num_partitions = math.ceil(points.count() * _NUM_CURVES / tuning.group_rows(spark))
    return materialize(
        points.selectExpr("*", f"explode(sequence(0, {_NUM_CURVES - 1})) AS curve")
        .select("*", *aliased_exprs(**quantized_coords))
        .selectExpr(
            "scope", "curve", position_expr, "site IS NOT NULL AS placed", "seeks"
        )
        .repartitionByRange(
            max(num_partitions, tuning.shuffle_partitions(spark)), *_CURVE_KEY, "place"
        )
        .withColumn("range", F.spark_partition_id())
    )


def _with_range_boundary_points(curve_points: DataFrame) -> DataFrame:
    """Copy into each range partition the nearest preceding and following points that have a site."""
    range_window = over_clause(_CURVE_KEY, "range")
    boundaries = f"array(lag(highest) IGNORE NULLS {range_window}, lead(lowest) IGNORE NULLS {range_window})"
    return curve_points.unionByName(
        curve_points.groupBy(*_CURVE_KEY, "range")
        .agg(
            *aliased_exprs(
                lowest="min(if(placed, place, NULL))",
                highest="max(if(placed, place, NULL))",
            )
        )
        .select(*_CURVE_KEY, "range", *aliased_exprs(edges=boundaries))
        .select(
            *_CURVE_KEY,
            "range",
            *aliased_exprs(place="explode(edges)", placed="true", seeks="false"),
        )
        .filter("place IS NOT NULL")
    )


def _similarity_lower_bounds(points: DataFrame) -> DataFrame:
    """Return a lower bound on each query point's best similarity, and a matching grid ``width``.

    ``bound`` is computed from the query point's neighbours on the curves that have a site.
    """
    curve_points = _with_range_boundary_points(
        _project_onto_z_order_curves(points)
    ).select("*", "place.climate")
    curve_window = over_clause([*_CURVE_KEY, "range"], "place")
    neighbour_exprs = {
        f"{func}_{offset}": f"{func}(if(placed, climate, NULL), {offset}) IGNORE NULLS {curve_window}"
        for func in ("lag", "lead")
        for offset in range(1, _NEIGHBOURS_PER_SIDE + 1)
    }
    # Null only if no other point in the scope has a site, in which case there is no match.
    bound_expr = f"max(greatest({', '.join(map(_similarity_expr, neighbour_exprs))}))"
    # A larger difference in any dimension puts the similarity below the bound, even after rounding.
    radius = "sqrt((1 + 1e-12D) / bound - 1)"
    return (
        curve_points.select(
            "scope", "climate", "seeks", *aliased_exprs(**neighbour_exprs)
        )
        .filter("seeks")
        .groupBy("scope", "climate")
        .agg(*aliased_exprs(bound=bound_expr))
        .filter("bound IS NOT NULL")
        .selectExpr("*", f"pow(2, ceil(log2({radius}))) AS width")
    )


def _find_nearest_neighbours(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the site and similarity of each query point's nearest other point that has a site.

    That neighbour lies in the query point's grid cell or an adjacent one. A cell is pruned only
    if its maximum possible similarity is below the bound.
    """
    candidate_cells = bounds.selectExpr("*", "1D AS at_best")
    cell_coords = [f"floor(climate[{dim}] / width)" for dim in _PARTS]
    for dim, coord in enumerate(cell_coords):
        value, index = f"climate[{dim}]", f"index_{dim}"
        distance = (
            f"greatest({index} * width - {value}, {value} - ({index} + 1) * width, 0D)"
        )
        candidate_cells = (
            candidate_cells.selectExpr(
                "*", f"explode(array({coord} - 1, {coord}, {coord} + 1)) AS {index}"
            )
            .withColumn("at_best", F.expr(f"at_best / (1 + {distance} * {distance})"))
            .filter("at_best >= bound")
        )
    # Hash collisions between cells are harmless: they only add comparisons.
    cell_hash = (
        f"xxhash64(width, {', '.join(f'index_{dim}' for dim in _PARTS)}) AS cell"
    )
    query_cells = materialize(
        candidate_cells.selectExpr("scope", "climate", "bound", cell_hash)
    )

    # Widths are powers of two, so there are few to collect regardless of fleet size.
    widths = [row.width for row in bounds.select("width").distinct().collect()]
    reference_points = (
        points.filter("site IS NOT NULL")
        .repartition(tuning.shuffle_partitions(points.sparkSession), "scope", "climate")
        .withColumn("width", F.explode(F.lit(widths).cast("array<double>")))
        .selectExpr(
            "scope",
            "site",
            "climate AS other",
            f"xxhash64(width, {', '.join(cell_coords)}) AS cell",
        )
    )
    matches = (
        lookup_join(
            reference_points, query_cells, ["cell", "scope"], "inner", spread_by="other"
        )
        .selectExpr("*", f"{_similarity_expr('other')} AS similar")
        .filter("similar >= bound AND other != climate")
        .select("scope", "climate", "site", "similar")
    )
    return first_per_key(matches, ["scope", "climate"], "similar DESC, site").drop(
        "scope"
    )
