"""Fleet-wide summaries in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import utc_day
from dewline.functions.expressions import aliased_exprs
from dewline.functions.measures import IS_VALID_HUMIDITY, IS_VALID_TEMPERATURE
from dewline.operators.messages import DEFAULT_NAMESPACE, parse_topics
from dewline.operators.registry import at_sites
from dewline.schemas import MAC

# 2**14 HyperLogLog registers give a standard error of 0.8% using 16 KB per day.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def daily_activity(readings: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Compute each day's exact ``row_count`` and a mergeable HLL ``sketch`` of active devices."""
    sketch_expr = f"hll_sketch_agg(xxhash64({MAC}), {_REGISTER_BITS})"
    return (
        readings.selectExpr(MAC, "time")
        .unionByName(heartbeats.selectExpr(MAC, "time"))
        .groupBy(*aliased_exprs(day=utc_day("time")))
        .agg(*aliased_exprs(row_count="count(*)", sketch=sketch_expr))
    )


def active_devices(activity: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct device counts from :func:`daily_activity`."""
    return (
        activity.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(*aliased_exprs(day="date_add(day, days_later)"))
        .agg(
            *aliased_exprs(
                row_count="max(if(days_later = 0, row_count, NULL))",
                active_devices="max(if(days_later = 0, hll_sketch_estimate(sketch), NULL))",
                active_devices_7d="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter("row_count IS NOT NULL")
    )


def climate_quantiles(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of temperature and humidity per site."""
    valid_values = {
        "temperature": f"if({IS_VALID_TEMPERATURE}, temperature, NULL)",
        "humidity": f"if({IS_VALID_HUMIDITY}, humidity, NULL)",
    }
    agg_exprs = {measure: f"""struct(
            '{measure}' AS measure,
            count({value}) AS value_count,
            percentile_approx({value}, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY}) AS found
        )""" for measure, value in valid_values.items()}
    return (
        at_sites(readings, devices, spread_by="time")
        .groupBy("site_ref")
        .agg(*aliased_exprs(**agg_exprs))
        .selectExpr("site_ref", "inline(array(temperature, humidity))")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p05", "found[1] AS p50", "found[2] AS p95"
        )
    )


def flooding_senders(
    messages: DataFrame, percent: float = 2, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return senders of at least ``percent`` percent of the messages, identified by topic only.

    Map-side aggregation leaves one row per sender and task, so exact counts cost no more than a
    sketch would.
    """
    counts_df = (
        parse_topics(messages.groupBy("topic").count(), namespace)
        .filter(f"{MAC} IS NOT NULL")
        .groupBy(*aliased_exprs(sender=MAC))
        .agg(*aliased_exprs(message_count="sum(count)"))
    )
    total_messages = counts_df.select(F.sum("message_count")).scalar()
    return counts_df.withColumn("total_messages", total_messages).filter(
        f"100 * message_count >= {percent} * total_messages"
    )
