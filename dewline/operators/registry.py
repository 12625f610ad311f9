"""Validation, lookups and updates for the site and device registries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline import schemas, tuning
from dewline.functions.clock import timestamp_literal
from dewline.functions.expressions import aliased_exprs
from dewline.functions.heartbeats import METRIC_DEFAULTS
from dewline.operators.constraints import (
    enforce_columns,
    flag_orphans,
    reject_rows,
    refuse_orphans,
)
from dewline.operators.joins import lookup_join, materialize_for_lookup
from dewline.operators.series import SLICE, number_rows
from dewline.schemas import MAC


def reject_unregistered(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Reject rows from unregistered MACs as ``unknown_device``. Devices need not have a site."""
    return refuse_orphans(
        flag_orphans(rows, devices, MAC, spread_by="time"), "unknown_device"
    )


def validate_arrivals(
    arrivals: DataFrame, devices: DataFrame, since_registration: bool = False
) -> DataFrame:
    """Reject decoded rows that have a null key column or come from an unregistered device.

    With ``since_registration``, a device is treated as unknown before its ``created_at``. This
    makes the validation result independent of processing delay.
    """
    if since_registration:
        registered_df = devices.selectExpr(MAC, "struct(created_at) AS _device")
        flagged_df = lookup_join(
            arrivals, registered_df, [MAC], "left", spread_by="seq"
        ).selectExpr(
            *arrivals.columns,
            "_device IS NULL OR reception_time < _device.created_at AS is_orphan",
        )
    else:
        flagged_df = flag_orphans(arrivals, devices, MAC, spread_by="seq")
    has_null_key = f"time IS NULL OR {MAC} IS NULL"
    return reject_rows(
        flagged_df, missing_field=has_null_key, unknown_device="is_orphan"
    ).drop("is_orphan")


def filter_registered(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the decoded rows sent by registered devices."""
    flagged_df = flag_orphans(
        arrivals.filter(f"{MAC} IS NOT NULL"), devices, MAC, spread_by="seq"
    )
    return flagged_df.filter("NOT is_orphan").drop("is_orphan")


def filter_valid_arrivals(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`validate_arrivals`, for jobs that do not report rejects."""
    return filter_registered(arrivals.filter("time IS NOT NULL"), devices)


def with_metric_defaults(heartbeats: DataFrame) -> DataFrame:
    """Fill null numeric heartbeat metrics with their defaults. A null ``ntp_sync`` stays null."""
    return heartbeats.fillna(METRIC_DEFAULTS)


def attach_site(rows: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each row's current ``site_ref`` and ``site_name``, or nulls if it has no site."""
    device_sites_df = lookup_join(
        devices.select(MAC, "site_ref"),
        sites.select("site_ref", "site_name"),
        ["site_ref"],
        "left",
        spread_by=MAC,
    )
    enriched_df = lookup_join(
        rows, materialize_for_lookup(device_sites_df), [MAC], "left", spread_by="time"
    )
    return enriched_df.selectExpr(*rows.columns, "site_ref", "site_name")


def at_sites(rows: DataFrame, devices: DataFrame, spread_by: str) -> DataFrame:
    """Keep rows from devices assigned to a site, and add their ``site_ref``."""
    device_sites_df = devices.filter("site_ref IS NOT NULL").selectExpr(MAC, "site_ref")
    return lookup_join(rows, device_sites_df, [MAC], "inner", spread_by).selectExpr(
        *rows.columns, "site_ref"
    )


def validate_sites(sites: DataFrame) -> DataFrame:
    """Reject sites or site requests with a missing ``site_ref`` or text over the length limit."""
    return enforce_columns(sites, schemas.SITES)


def validate_devices(devices: DataFrame, sites: DataFrame, spread_by: str) -> DataFrame:
    """Reject devices or device requests with a missing or over-long MAC, or an unknown site."""
    key_schema = StructType([schemas.DEVICES["id"], schemas.DEVICES[MAC]])
    validated_df = enforce_columns(devices, key_schema)
    return refuse_orphans(
        flag_orphans(validated_df, sites, "site_ref", spread_by), "unknown_site"
    )


def as_new_entries(
    new: DataFrame, registry: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Assign new registry rows the next sequential ids, and set their timestamps to ``as_of``."""
    num_buckets = 4 * tuning.shuffle_partitions(new.sparkSession)
    bucketed_df = new.selectExpr(
        "*", f"pmod(xxhash64({key}), {num_buckets}) AS {SLICE}"
    )
    max_id = registry.selectExpr("coalesce(max(id), 0)").scalar()
    return number_rows(bucketed_df, [], key, "_number").select(
        (max_id + F.col("_number")).alias("id"),
        *new.columns,
        *aliased_exprs(
            created_at=timestamp_literal(as_of), updated_at=timestamp_literal(as_of)
        ),
    )


def with_changes(
    registry: DataFrame, changes: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Apply ``changes`` to registry rows by ``key``, setting ``updated_at`` on rows that change."""
    value_cols = [name for name in changes.columns if name != key]
    value_struct = f"struct({', '.join(value_cols)})"
    updates = {name: f"_wanted.{name}" for name in value_cols} | {
        "updated_at": timestamp_literal(as_of)
    }
    has_changed = f"_wanted IS NOT NULL AND NOT _wanted <=> {value_struct}"
    return (
        registry.join(
            changes.selectExpr(key, f"{value_struct} AS _wanted"), key, "left"
        )
        .withColumns(
            {
                name: F.expr(f"if({has_changed}, {value}, {name})")
                for name, value in updates.items()
            }
        )
        .select(registry.columns)
    )
