"""Queries that update the registries and validate other tables against them."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs import registration
from dewline.operators import constraints, registry
from dewline.plans.extract import TRAFFIC_END, read, read_all, scratch_store
from dewline.schemas import MAC

# Each entry is (child table, parent table, join key).
FOREIGN_KEYS = (
    ("devices", "sites", "site_ref"),
    ("device_requests", "sites", "site_ref"),
    ("sensor_data", "devices", MAC),
    ("device_heartbeats", "devices", MAC),
    ("reading_arrivals", "devices", MAC),
    ("heartbeat_arrivals", "devices", MAC),
)


def register_sites(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Apply the site requests and return the site registry."""
    store = scratch_store(spark, folder, "sites")
    registration.register_sites(store, read(spark, folder, "site_requests"), as_of)
    return store.sites.read()


def register_devices(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Apply the site requests, then the device requests, and return the device registry."""
    store = scratch_store(spark, folder, "sites", "devices")
    registration.register_sites(store, read(spark, folder, "site_requests"), as_of)
    registration.register_devices(store, read(spark, folder, "device_requests"), as_of)
    return store.devices.read()


def update_registry(
    spark: SparkSession, folder: str, as_of: datetime = TRAFFIC_END
) -> DataFrame:
    """Apply requested site renames and device reassignments, and return both registries."""
    store = scratch_store(spark, folder, "sites", "devices")
    registration.update_sites(store, read(spark, folder, "site_requests"), as_of)
    registration.update_devices(store, read(spark, folder, "device_requests"), as_of)
    sites, devices = (
        table.read().selectExpr(f"'{table.spec.name}' AS table_name", "*")
        for table in (store.sites, store.devices)
    )
    combined = sites.unionByName(devices, allowMissingColumns=True)
    return combined.select("table_name", "id", MAC, *sites.columns[2:])


def admit_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct decoded readings with a reject reason for missing keys or unknown devices."""
    arrivals, devices = read_all(spark, folder, "reading_arrivals", "devices")
    return registry.validate_arrivals(arrivals.distinct(), devices)


def attach_site(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each stored reading with its device's current site."""
    return registry.attach_site(
        *read_all(spark, folder, "sensor_data", "devices", "sites")
    )


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered sites and devices referenced by stored or incoming rows."""
    violations = (
        constraints.find_orphans(
            *read_all(spark, folder, child, parent), join_key
        ).selectExpr(f"'{child}' AS child_table", "*")
        for child, parent, join_key in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, violations)
