"""Device reliability models: dropout prediction and anomaly ranking for maintenance."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from dewline.functions.clock import (
    DAY,
    CLOCK_SKEW_THRESHOLD,
    bucket_number,
    to_micros,
    micros_between,
    in_time_range,
)
from dewline.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    aliased_exprs,
    over_clause,
)
from dewline.functions.heartbeats import METRIC_DEFAULTS, OFFLINE_AFTER, null_if_default
from dewline.operators.series import (
    number_rows,
    slice_by_quantiles,
    slice_by_time,
    with_neighbours,
)
from dewline.schemas import MAC
from dewline.sources.scratch import materialize

_OFFLINE_MICROS = to_micros(OFFLINE_AFTER)


def _quantize_decibels(diff_expr: str) -> str:
    return f"least(greatest(coalesce(rint(({diff_expr}) / 2), 0), -10), 10)"


# Features are low-cardinality, so any number of heartbeats aggregates to a table of counts.
_DROPOUT_FEATURES = {
    "pace": f"rint(4 * ln(1 + least(waited, {_OFFLINE_MICROS}) / 1e6))",
    "one_miss_from_offline": f"double((waited BETWEEN {_OFFLINE_MICROS // 2} AND {_OFFLINE_MICROS}) IS TRUE)",
    "just_returned": f"double((waited <= {_OFFLINE_MICROS}) IS NOT TRUE)",
    "past_dropouts": "rint(4 * ln(dropout_rate))",
    "signal_step": _quantize_decibels("signal - previous.signal"),
    "signal_against_recent": _quantize_decibels("signal - recent_signal"),
    "signal_against_usual": _quantize_decibels("signal - usual_signal"),
}

_ANY_METRIC_MISSING = " OR ".join(
    f"{null_if_default(metric)} IS NULL" for metric in METRIC_DEFAULTS
)
_SAME_BOOT_SESSION = (
    "uptime > previous.uptime AND previous.uptime > 0 AND heap_lost IS NOT NULL"
)
_DAYS_SINCE_PREVIOUS = (
    f"{micros_between('previous.moment', 'moment')} / {to_micros(DAY)}"
)

# Maps each symptom to an aggregate expression (higher is worse) and its minimum meaningful
# difference, which is the floor for the fleet's spread when nearly all devices are alike.
_SYMPTOMS = {
    "weak_signal": (f"-avg({null_if_default('rssi')})", 3),
    "low_memory": (f"-avg({null_if_default('min_heap')})", 5000),
    "memory_leak": (
        f"""3600 * sum(if({_SAME_BOOT_SESSION}, heap_lost, 0))
            / greatest(sum(if({_SAME_BOOT_SESSION}, uptime - previous.uptime, 0)), 6 * 3600)""",
        500,
    ),
    "reboots": (
        f"""count_if(uptime > 0 AND uptime < previous.uptime)
            / greatest(sum(if({_DAYS_SINCE_PREVIOUS} < 1, {_DAYS_SINCE_PREVIOUS}, 0)), 1)""",
        0.5,
    ),
    "unsynced_clock": ("count_if(NOT ntp_sync) / count(*)", 0.15),
    "clock_offset": (
        f"avg(ln(1 + abs({micros_between('time', 'reception_time')}) / 1e6))",
        1,
    ),
    "missing_metrics": (f"count_if({_ANY_METRIC_MISSING}) / count(*)", 0.15),
}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def predict_device_dropout(
    heartbeats: DataFrame, split: datetime, end: datetime
) -> DataFrame:
    """Predict for each heartbeat in ``[split, end)`` the ``risk`` that none follows in 30 minutes.

    Trains a logistic regression on heartbeat interval, past dropout rate and signal degradation.
    Features use only the current and earlier heartbeats. Training data ends 30 minutes before
    ``split`` to prevent label leakage. ``went_offline`` is the ground-truth label.
    """
    signals = heartbeats.filter(
        in_time_range("time", None, end + OFFLINE_AFTER)
    ).selectExpr(
        MAC,
        "time",
        f"{bucket_number('time', OFFLINE_AFTER)} AS bucket",
        f"double({null_if_default('rssi')}) AS signal",
    )
    examples = materialize(
        with_neighbours(slice_by_time(signals), [MAC], "time", ["time", "signal"])
        .selectExpr("*", f"{micros_between('previous.time', 'time')} AS waited")
        .join(_device_history_features(signals), [MAC, "bucket"])
        .selectExpr(
            MAC,
            "time",
            f"({micros_between('time', 'next.time')} <= {_OFFLINE_MICROS}) IS NOT TRUE AS went_offline",
            *(f"{expr} AS {name}" for name, expr in _DROPOUT_FEATURES.items()),
        )
    )
    risk_expr = _fit_dropout_model(
        examples.filter(in_time_range("time", None, split - OFFLINE_AFTER))
    )
    return examples.filter(in_time_range("time", split, end)).selectExpr(
        MAC, "time", "went_offline", f"{risk_expr} AS risk"
    )


def heartbeat_anomaly_ranking(heartbeats: DataFrame, devices: DataFrame) -> DataFrame:
    """Rank the registered devices that have heartbeats by anomaly score relative to the fleet.

    Each symptom column is a one-sided robust z-score: the excess over the fleet median divided
    by the fleet's spread. Spread is estimated from the IQR, so faulty devices cannot mask
    themselves by inflating it. ``anomaly_score`` is the L2 norm of these scores, and
    ``main_symptom`` names the largest. All heartbeats are used; those with clock skew are ordered
    by reception time.
    """
    has_clock_skew = f"abs({micros_between('time', 'reception_time')}) > {to_micros(CLOCK_SKEW_THRESHOLD)}"
    time_corrected = heartbeats.selectExpr(
        "*", f"if({has_clock_skew}, reception_time, time) AS moment"
    )
    neighbour_cols = ["moment", "uptime", f"{null_if_default('free_heap')} AS heap"]
    device_symptoms = materialize(
        with_neighbours(
            slice_by_time(time_corrected, "moment"),
            [MAC],
            "moment, time",
            neighbour_cols,
        )
        .selectExpr(
            "*", f"bigint(previous.heap) - {null_if_default('free_heap')} AS heap_lost"
        )
        .groupBy(MAC)
        .agg(
            *aliased_exprs(
                heartbeat_count="count(*)",
                **{name: expr for name, (expr, _) in _SYMPTOMS.items()},
            )
        )
        .join(devices.selectExpr(MAC, "site_ref"), MAC)
    )
    fleet_quartiles = device_symptoms.approxQuantile(
        list(_SYMPTOMS), [0.25, 0.5, 0.75], 0.0001
    )

    z_score_exprs = []
    for (name, (_, min_spread)), quartiles in zip(_SYMPTOMS.items(), fleet_quartiles):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / _IQR_PER_STDDEV, min_spread)
        z_score_exprs.append(f"greatest(({name} - {median}D) / {spread}D, 0) AS {name}")
    symptom_structs = ", ".join(
        f"struct({name} AS excess, '{name}' AS name)" for name in _SYMPTOMS
    )
    scored = device_symptoms.selectExpr(
        MAC, "site_ref", "heartbeat_count", *z_score_exprs
    ).selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({name}, 2)' for name in _SYMPTOMS)}) AS anomaly_score",
        f"if(anomaly_score > 0, greatest({symptom_structs}).name, NULL) AS main_symptom",
        "0 - anomaly_score AS calm",
    )
    ranked = number_rows(slice_by_quantiles(scored, "calm"), [], f"calm, {MAC}", "rank")
    return ranked.selectExpr(
        "rank",
        MAC,
        "site_ref",
        "anomaly_score",
        "main_symptom",
        "heartbeat_count",
        *_SYMPTOMS,
    ).orderBy("rank")


def _device_history_features(signals: DataFrame) -> DataFrame:
    """Compute mean signal and dropout rate per device and bucket, using only earlier buckets."""
    history_window = over_clause([MAC], "bucket", PRECEDING_ROWS_FRAME)
    recent_window = over_clause(
        [MAC], "bucket", "RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING"
    )
    gap_micros = micros_between(
        f"lag(last_time) {over_clause([MAC], 'bucket')}", "first_time"
    )
    return (
        signals.groupBy(MAC, "bucket")
        .agg(
            *aliased_exprs(
                sent="count(*)",
                measured="count(signal)",
                total="sum(signal)",
                first_time="min(time)",
                last_time="max(time)",
            )
        )
        .selectExpr("*", f"{gap_micros} > {_OFFLINE_MICROS} AS returned")
        .select(
            MAC,
            "bucket",
            *aliased_exprs(
                usual_signal=f"try_divide(sum(total) {history_window}, sum(measured) {history_window})",
                recent_signal=f"try_divide(sum(total) {recent_window}, sum(measured) {recent_window})",
                # New devices start from a prior of one dropout per 100 heartbeats.
                dropout_rate=f"(count_if(returned) {history_window} + 1) / (nvl(sum(sent) {history_window}, 0) + 100)",
            ),
        )
    )


def _fit_dropout_model(train_df: DataFrame) -> str:
    """Fit the logistic regression and return its predicted probability as a SQL expression."""
    feature_cols = list(_DROPOUT_FEATURES)
    weighted_examples = materialize(
        train_df.groupBy(
            *feature_cols, *aliased_exprs(label="double(went_offline)")
        ).count()
    )
    num_negative, num_positive = weighted_examples.selectExpr(
        "coalesce(sum(count * (1 - label)), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if not (num_negative and num_positive):
        return f"{(num_positive + 1) / (num_negative + num_positive + 2)}D"

    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        weighted_examples
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1 / (num_negative + num_positive), tol=1e-5
    )
    model = regression.fit(assembled)
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight}D * {name}" for weight, name in zip(weights, feature_cols))
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
