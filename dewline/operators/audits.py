"""Audit reports on data that ingestion dropped, overwrote or accepted without validation."""

from datetime import timedelta

from pyspark.sql import DataFrame

from dewline.functions import payload
from dewline.functions.clock import (
    CLOCK_SKEW_THRESHOLD,
    to_micros,
    micros_between,
    is_plausible_time,
    utc_day,
)
from dewline.functions.expressions import aliased_exprs
from dewline.functions.measures import IS_VALID_HUMIDITY, IS_VALID_TEMPERATURE
from dewline.operators import quantiles
from dewline.operators.constraints import accepted, flag_orphans
from dewline.operators.joins import lookup_join, materialize_for_lookup
from dewline.operators.registry import filter_valid_arrivals
from dewline.operators.rollups import REFRESH_PERIOD, REFRESH_LOOKBACK
from dewline.operators.series import (
    SLICE,
    slice_by_quantiles,
    slice_by_time,
    with_neighbours,
)
from dewline.operators.views import union_readings_and_heartbeats
from dewline.schemas import MAC


def overwritten_readings(
    readings: DataFrame, arrivals: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each valid arrival that overwrites a stored reading or an earlier arrival.

    ``changed`` distinguishes a correction from a duplicate resend, and ``is_final`` marks the
    version retained in the table.
    """
    key_cols = [MAC, "time"]
    measure_cols = ["temperature", "humidity"]
    incoming = filter_valid_arrivals(slice_by_quantiles(arrivals, "seq"), devices)
    existing = readings.join(
        incoming.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    versions = (
        incoming.selectExpr(*key_cols, *measure_cols, "seq", SLICE)
        .distinct()
        .unionByName(
            existing.selectExpr(
                *key_cols, *measure_cols, "NULL AS seq", f"-1 AS {SLICE}"
            )
        )
    )
    return (
        with_neighbours(versions, key_cols, "seq", measure_cols)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "seq",
            *key_cols,
            "previous.temperature AS old_temperature",
            "previous.humidity AS old_humidity",
            "temperature AS new_temperature",
            "humidity AS new_humidity",
            "NOT (old_temperature <=> temperature AND old_humidity <=> humidity) AS changed",
            "next IS NULL AS is_final",
        )
    )


def unknown_device_report(
    reading_arrivals: DataFrame, heartbeat_arrivals: DataFrame, devices: DataFrame
) -> DataFrame:
    """Report each unregistered device, with any registered MAC that matches after normalization."""
    columns = (MAC, "seq", "reception_time")
    arrivals = reading_arrivals.selectExpr(*columns, "true AS is_reading").unionByName(
        heartbeat_arrivals.selectExpr(*columns, "false AS is_reading")
    )
    normalized_mac = f"upper(regexp_replace({MAC}, '[^A-Za-z0-9]', ''))"
    unknown_devices = (
        flag_orphans(arrivals, devices, MAC, spread_by="seq")
        .filter("is_orphan")
        .distinct()
        .groupBy(MAC)
        .agg(
            *aliased_exprs(
                reading_count="count_if(is_reading)",
                heartbeat_count="count_if(NOT is_reading)",
                first_seen="min(reception_time)",
                last_seen="max(reception_time)",
                _bare=normalized_mac,
            )
        )
    )
    mac_lookup = (
        devices.groupBy(*aliased_exprs(_bare=normalized_mac))
        .agg(*aliased_exprs(likely_device=f"min({MAC})"))
        .filter("_bare != ''")
    )
    return lookup_join(
        unknown_devices, mac_lookup, ["_bare"], "left", spread_by=MAC
    ).drop("_bare")


def payload_field_profile(identified_messages: DataFrame) -> DataFrame:
    """Profile the top-level payload fields and their JSON types for each message kind."""
    group_keys = ("kind", "field_name", "json_type")
    agg_exprs = aliased_exprs(
        message_count="sum(message_count)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    schema_expr = f"""transform(
        map_entries(try_cast(doc AS map<string, variant>)),
        entry -> struct(entry.key AS field_name, {payload.json_type('entry.value')} AS json_type)
    )"""
    # A device's messages nearly all share one schema, so count by schema before exploding fields.
    return (
        accepted(identified_messages)
        .groupBy("kind", MAC, *aliased_exprs(shape=schema_expr))
        .agg(
            *aliased_exprs(
                message_count="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
        .selectExpr("*", "inline_outer(shape)")
        .groupBy(*group_keys, MAC)
        .agg(*agg_exprs)
        .groupBy(*group_keys)
        .agg(*agg_exprs, *aliased_exprs(device_count="count(*)"))
        .selectExpr(
            *group_keys, "message_count", "device_count", "first_seen", "last_seen"
        )
    )


def reading_quality_daily(readings: DataFrame) -> DataFrame:
    """Count readings with nulls, out-of-range values or clock skew per device and day."""
    failure_conditions = {
        "null_temperatures": "temperature IS NULL",
        "null_humidities": "humidity IS NULL",
        "bad_temperatures": f"NOT {IS_VALID_TEMPERATURE}",
        "bad_humidities": f"NOT {IS_VALID_HUMIDITY}",
        "wrong_clocks": f"abs({micros_between('time', 'reception_time')}) > {to_micros(CLOCK_SKEW_THRESHOLD)}",
    }
    return readings.groupBy(MAC, *aliased_exprs(day=utc_day("time"))).agg(
        *aliased_exprs(
            row_count="count(*)",
            **{
                name: f"count_if({condition})"
                for name, condition in failure_conditions.items()
            },
            clean_rows=f"count_if(({' OR '.join(failure_conditions.values())}) IS NOT TRUE)",
        )
    )


def ingestion_lag_daily(readings: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Summarize ingestion lag per message kind and reception day, with exact percentiles."""
    group_keys = ["kind", "day"]
    lag_histogram = (
        union_readings_and_heartbeats(readings, heartbeats)
        .filter("reception_time IS NOT NULL")
        .select(
            "kind",
            *aliased_exprs(
                day=utc_day("reception_time"),
                lag=micros_between("time", "reception_time"),
            ),
        )
        .transform(quantiles.histogram, group_keys, "lag")
    )
    counts = lag_histogram.groupBy(*group_keys).agg(
        *aliased_exprs(
            row_count="sum(frequency)",
            ahead_count="sum(if(lag < 0, frequency, 0))",
            over_5_minutes=f"sum(if(lag > {to_micros(REFRESH_PERIOD)}, frequency, 0))",
            over_7_days=f"sum(if(lag > {to_micros(REFRESH_LOOKBACK)}, frequency, 0))",
        )
    )
    positions = {
        f"p{percent}": quantiles.percentile_position(percent) for percent in (50, 99)
    }
    percentiles = quantiles.values_at_positions(
        lag_histogram, group_keys, "lag", positions, quantiles.duration_bins("lag")
    )
    return counts.join(percentiles, group_keys).selectExpr(
        *group_keys,
        "row_count",
        *(f"{name} / 1e6 AS {name}_lag_seconds" for name in positions),
        "ahead_count",
        "over_5_minutes",
        "over_7_days",
    )


def reading_gaps(
    readings: DataFrame,
    median_multiplier: int = 3,
    min_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return unusually long gaps between consecutive readings.

    A gap must exceed both ``min_gap`` and ``median_multiplier`` times the device's median interval.
    """
    reading_times = slice_by_time(
        readings.filter(is_plausible_time("time")).selectExpr(MAC, "time")
    )
    # Only long intervals need a start time. Short ones dominate a dense series and are just counted.
    interval_histogram = (
        with_neighbours(reading_times, [MAC], "time", ["time"])
        .selectExpr(MAC, "time", f"{micros_between('time', 'next.time')} AS length")
        .selectExpr(
            MAC, "length", f"if(length > {to_micros(min_gap)}, time, NULL) AS gap_start"
        )
        .transform(quantiles.histogram, [MAC, "gap_start"], "length")
    )
    # A device's intervals sum to at most 30 years, so they fall into few distinct one-second bins.
    _, seconds_bin = quantiles.duration_bins("length")
    median_position = {"usual": quantiles.MIDDLE["lower_middle"]}
    median_intervals = materialize_for_lookup(
        quantiles.values_at_positions(
            interval_histogram, [MAC], "length", median_position, [seconds_bin]
        )
    )

    candidates = interval_histogram.filter("gap_start IS NOT NULL")
    return (
        lookup_join(candidates, median_intervals, [MAC], "inner", spread_by="gap_start")
        .filter(f"length > {median_multiplier} * usual")
        .selectExpr(
            MAC,
            "gap_start",
            "timestamp_micros(unix_micros(gap_start) + length) AS gap_end",
            "length / 1e6 AS gap_seconds",
            "usual / 1e6 AS usual_seconds",
        )
    )
