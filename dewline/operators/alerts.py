"""Alert rules, each computed from a batch of rows and the state carried from earlier batches."""

from pyspark.sql import DataFrame

from dewline.functions.clock import MINUTE, to_micros, micros_between, shift_timestamp
from dewline.functions.heartbeats import OFFLINE_AFTER
from dewline.functions.measures import IS_VALID_TEMPERATURE
from dewline.operators.registry import filter_valid_arrivals
from dewline.operators.series import (
    SLICE,
    find_gaps,
    slice_by_quantiles,
    summarize_runs,
)
from dewline.schemas import MAC

# Separate raise and clear thresholds (hysteresis) prevent temperature alerts from flapping.
RAISE_ABOVE = 28
CLEAR_BELOW = 26

# Readings whose event and reception times differ by more than this are backlog and raise no alert.
LIVE_WITHIN = 30 * MINUTE


def find_offline_periods(device_activity: DataFrame) -> DataFrame:
    """Return each ``heard_at`` followed by a gap over ``OFFLINE_AFTER``, or by no activity yet.

    ``recovered_at`` is null for a device's latest activity. That row's alert is due only once
    the current time reaches ``offline_at``.
    """
    return find_gaps(device_activity, [MAC], "heard_at", OFFLINE_AFTER).selectExpr(
        MAC,
        "last_time AS last_heard",
        f"{shift_timestamp('last_time', OFFLINE_AFTER)} AS offline_at",
        "next_time AS recovered_at",
    )


def temperature_alerts(
    arrivals: DataFrame, devices: DataFrame, open_alerts: DataFrame
) -> DataFrame:
    """Process arrivals in ``seq`` order and return new alerts plus the updated ``open_alerts``.

    Readings between the two thresholds are ignored. Among the rest, an alert is a run of readings
    above ``RAISE_ABOVE``, cleared by the first subsequent reading below ``CLEAR_BELOW``.
    """
    lag_micros = micros_between("time", "reception_time")
    outside_deadband = arrivals.filter(
        f"""{IS_VALID_TEMPERATURE} AND abs({lag_micros}) <= {to_micros(LIVE_WITHIN)}
        AND temperature NOT BETWEEN {CLEAR_BELOW} AND {RAISE_ABOVE}"""
    )
    # Represent each open alert as one synthetic hot reading ordered before the batch.
    open_alert_readings = open_alerts.selectExpr(
        MAC,
        "raised_seq AS seq",
        "raised_at AS reception_time",
        "peak_temperature AS temperature",
        f"-1 AS {SLICE}",
    )
    readings = (
        filter_valid_arrivals(slice_by_quantiles(outside_deadband, "seq"), devices)
        .selectExpr(*open_alert_readings.columns)
        .distinct()
        .unionByName(open_alert_readings)
        .selectExpr("*", f"temperature > {RAISE_ABOVE} AS hot")
    )
    runs = summarize_runs(
        readings,
        [MAC],
        "seq",
        ["hot"],
        "this.hot AND NOT previous.hot",
        {
            "raised": ("min", "if(hot, struct(seq, reception_time), NULL)"),
            "cleared": ("min", "if(hot, NULL, struct(seq, reception_time))"),
            "peak_temperature": ("max", "temperature"),
        },
        having="raised IS NOT NULL",
    )
    return runs.selectExpr(
        "raised.seq AS raised_seq",
        MAC,
        "raised.reception_time AS raised_at",
        "cleared.reception_time AS cleared_at",
        "peak_temperature",
    )
