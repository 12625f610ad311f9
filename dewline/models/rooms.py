"""Room models: daily profile clustering, temperature forecasting and humidity imputation."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from dewline.functions.clock import HOUR, bucket_number, hour_of_day, in_time_range
from dewline.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    aliased_exprs,
    over_clause,
)
from dewline.functions.measures import (
    IS_VALID_HUMIDITY,
    IS_VALID_TEMPERATURE,
    HUMIDITY_RANGE,
)
from dewline.operators.climate import mean_temperatures
from dewline.operators.joins import lookup_join, materialize_for_lookup
from dewline.schemas import MAC
from dewline.sources.scratch import materialize

_HOURS = range(24)

# Hourly changes are clipped to this many degrees. Larger ones indicate a spike or a relocated
# device rather than the daily cycle.
_TYPICAL_CHANGE = 2

# Shrinkage towards the fleet's humidity slope. A device's own slope dominates once its sum of
# squared temperature deviations exceeds this value.
_SLOPE_PRIOR_WEIGHT = 20


def cluster_daily_profiles(
    readings: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster devices by daily temperature profile using k-means.

    A profile is the device's mean for each hour of day, centred on zero. Devices missing any
    hour are excluded. ``distance`` is the Euclidean distance to the device's cluster centroid.
    """
    pivot_exprs = ", ".join(f"max(if(hour = {hour}, mean, NULL))" for hour in _HOURS)
    profiles = materialize(
        readings.filter(IS_VALID_TEMPERATURE)
        .groupBy(MAC, *aliased_exprs(hour=hour_of_day("time")))
        .agg(*aliased_exprs(mean="avg(temperature)"))
        .groupBy(MAC)
        .agg(
            *aliased_exprs(
                hours="count(*)", level="avg(mean)", means=f"array({pivot_exprs})"
            )
        )
        .filter(f"hours = {len(_HOURS)}")
        .selectExpr(MAC, "transform(means, mean -> mean - level) AS profile")
    )
    if profiles.limit(2).count() < 2:
        clustered = profiles.selectExpr("*", "0 AS cluster_id")
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            predictionCol="cluster_id",
            k=num_clusters,
            maxIter=100,
            seed=seed,
            solver="row",
        )
        clustered = k_means.fit(points).transform(points)

    centroid_expr = f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    centroids = materialize_for_lookup(
        clustered.groupBy("cluster_id").agg(*aliased_exprs(centre=centroid_expr))
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return lookup_join(
        clustered, centroids, ["cluster_id"], "inner", spread_by=MAC
    ).selectExpr(
        MAC,
        "array_max(profile) - array_min(profile) AS daily_swing",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )


def forecast_hourly_temperature(
    readings: DataFrame, split: datetime, end: datetime
) -> DataFrame:
    """Forecast each hourly mean temperature in ``[split, end)``, one hour ahead.

    A single fleet-wide linear model, fitted on the hours before ``split``, predicts the change
    from the previous hour. Its features are the device's typical change at that hour of day and
    its most recent change, all computed from earlier hours only.
    """
    prev_hour_window = over_clause(
        [MAC], "hour", "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    seasonal_window = over_clause([MAC, "pmod(hour, 24)"], "hour", PRECEDING_ROWS_FRAME)
    features = {
        "usual": "usual",
        "usual_before": f"max(usual) {prev_hour_window}",
        "momentum": f"max(change) {prev_hour_window}",
        "overshoot": f"max(mean - previous - change) {prev_hour_window}",
    }
    clipped_change = (
        f"sign(mean - previous) * least(abs(mean - previous), {_TYPICAL_CHANGE})"
    )
    examples = materialize(
        mean_temperatures(readings.filter(in_time_range("time", None, end + HOUR)))
        .selectExpr("*", f"{bucket_number('bucket_start', HOUR)} AS hour")
        .selectExpr("*", f"max(mean) {prev_hour_window} AS previous")
        .filter("previous IS NOT NULL")
        .selectExpr("*", f"{clipped_change} AS change")
        .selectExpr(
            "*",
            f"sum(change) {seasonal_window} / (count(*) {seasonal_window} + 1) AS usual",
        )
        .selectExpr(
            MAC,
            "bucket_start",
            "mean",
            "previous",
            "change",
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in features.items()),
        )
    )
    weights = _fit_least_squares(
        examples.filter(in_time_range("bucket_start", None, split)), features, "change"
    )
    predicted_change = " + ".join(
        f"{weight}D * {name}" for weight, name in zip(weights, features)
    )
    return examples.filter(in_time_range("bucket_start", split, end)).selectExpr(
        MAC,
        "bucket_start",
        "mean AS actual_temperature",
        "previous AS previous_temperature",
        f"previous + {predicted_change} AS predicted_temperature",
    )


def impute_missing_humidity(
    readings: DataFrame, held_out_hour: int | None = None
) -> DataFrame:
    """Impute humidity for readings where it is missing or out of range.

    Fits a linear regression of humidity on temperature per device. With little history the slope
    shrinks towards the fleet's; with none, the prediction is the fleet's mean humidity. Valid
    values in ``held_out_hour`` are excluded from training and also predicted, to measure error.
    """
    is_held_out = (
        "false" if held_out_hour is None else f"{hour_of_day('time')} = {held_out_hour}"
    )
    is_training_row = f"({IS_VALID_HUMIDITY} AND NOT {is_held_out}) IS TRUE"
    valid_readings = readings.filter(IS_VALID_TEMPERATURE)
    regression_stats = materialize(
        valid_readings.filter(is_training_row)
        .groupBy(MAC)
        .agg(
            *aliased_exprs(
                usual_temperature="avg(temperature)",
                usual_humidity="avg(humidity)",
                sxx="regr_sxx(humidity, temperature)",
                sxy="regr_sxy(humidity, temperature)",
            )
        )
    )
    min_humidity, max_humidity = HUMIDITY_RANGE
    regularized_sxx = f"(sxx + {_SLOPE_PRIOR_WEIGHT})"
    fleet_slope, fleet_humidity = regression_stats.selectExpr(
        f"coalesce(try_divide(sum(sxy / {regularized_sxx}), sum(sxx / {regularized_sxx})), 0)",
        f"coalesce(avg(usual_humidity), {(min_humidity + max_humidity) / 2}D)",
    ).first()

    slope = f"(sxy + {_SLOPE_PRIOR_WEIGHT} * {fleet_slope}D) / {regularized_sxx}"
    device_prediction = f"usual_humidity + {slope} * (temperature - usual_temperature)"
    prediction = f"coalesce({device_prediction}, {fleet_humidity}D)"
    return lookup_join(
        valid_readings.filter(f"NOT {is_training_row}"),
        regression_stats,
        [MAC],
        "left",
        spread_by="time",
    ).selectExpr(
        MAC,
        "time",
        "temperature",
        f"if({IS_VALID_HUMIDITY}, humidity, NULL) AS held_out_humidity",
        f"least(greatest({prediction}, {min_humidity}), {max_humidity}) AS predicted_humidity",
    )


def _fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> list[float]:
    """Fit least-squares weights without an intercept in one pass. Return zeros for empty input."""
    products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a in feature_cols
        for b in [*feature_cols, target_col]
    ]
    sums = np.reshape(df.selectExpr(*products).first(), (len(feature_cols), -1))
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=None)[0].tolist()
