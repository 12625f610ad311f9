"""Create a store and load historical data into it."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from dewline.concurrency import run_concurrently
from dewline.functions.clock import utc_day
from dewline.functions.expressions import aliased_exprs
from dewline.operators.constraints import accepted, enforce_columns, refused
from dewline.operators.registry import (
    reject_unregistered,
    validate_devices,
    validate_sites,
)
from dewline.sources.store import Store
from dewline.sources.table import Table


def create_store(store: Store) -> None:
    """Create the sites, devices, readings and heartbeats tables if they do not exist."""
    for table in _get_core_tables(store):
        table.create()


def initialize_store(
    store: Store,
    sites_df: DataFrame,
    devices_df: DataFrame,
    readings_df: DataFrame,
    heartbeats_df: DataFrame,
) -> None:
    """Create the store and load the four core tables. Each input must have unique keys.

    Rows that exceed a string length limit, or whose site or device was not loaded, are
    quarantined. Existing keys are skipped, so an interrupted load is safe to retry.
    """
    create_store(store)
    _insert_and_quarantine(store, store.sites, validate_sites(sites_df))
    _insert_and_quarantine(
        store,
        store.devices,
        validate_devices(devices_df, store.sites.read(), spread_by="id"),
    )

    registered_devices_df = store.devices.read()

    def load_time_series(table: Table, df: DataFrame) -> None:
        _insert_and_quarantine(
            store,
            table,
            enforce_columns(
                reject_unregistered(df, registered_devices_df), table.spec.schema
            ),
        )

    run_concurrently(
        store.spark,
        partial(load_time_series, store.readings, readings_df),
        partial(load_time_series, store.heartbeats, heartbeats_df),
    )


def build_load_report(store: Store) -> DataFrame:
    """Count loaded and rejected rows by table and ``chunk`` (UTC day, or ``all`` for a registry)."""

    def tag_rows(table: Table, df: DataFrame, loaded: bool) -> DataFrame:
        chunk_expr = f"string({utc_day('time')})" if table.spec.day_of else "'all'"
        return df.select(
            *aliased_exprs(
                table_name=f"'{table.spec.name}'", chunk=chunk_expr, loaded=str(loaded)
            )
        )

    tagged_dfs = []
    for table in _get_core_tables(store):
        tagged_dfs.append(tag_rows(table, table.read(), loaded=True))
        tagged_dfs.append(
            tag_rows(table, store.refused(table.spec.name).read(), loaded=False)
        )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "chunk")
        .agg(
            *aliased_exprs(
                loaded_rows="count_if(loaded)", refused_rows="count_if(NOT loaded)"
            )
        )
    )


def _get_core_tables(store: Store) -> tuple[Table, ...]:
    return store.sites, store.devices, store.readings, store.heartbeats


def _insert_and_quarantine(store: Store, table: Table, validated_df: DataFrame) -> None:
    run_concurrently(
        store.spark,
        partial(table.insert_new, accepted(validated_df)),
        partial(
            store.set_aside, table.spec.name, refused(validated_df), table.spec.key
        ),
    )
