"""Data retention, daily maintenance and storage usage reporting."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame

from dewline.functions.clock import subtract_months
from dewline.functions.expressions import aliased_exprs
from dewline.jobs.refresh import refresh_rollups
from dewline.sources.store import HEARTBEATS, READINGS, Store
from dewline.sources.table import Table

# Retention period per table, in calendar months. Rollups never expire.
RETENTION = MappingProxyType({READINGS.name: 12, HEARTBEATS.name: 6})


def apply_retention(
    store: Store, as_of: datetime, retention: Mapping[str, int] = RETENTION
) -> list[str]:
    """Expire UTC day partitions entirely before each table's cutoff, without scanning any rows.

    Expired partitions are dropped from the table immediately. Their files, including superseded
    versions, are deleted if this process wrote them. Expired folders from earlier runs are
    returned instead, on every call until the storage owner deletes them.
    """
    months_by_table = {store.open(name): months for name, months in retention.items()}
    for table, months in months_by_table.items():
        if months < 1 or not table.spec.day_of:
            raise ValueError(f"{table.spec.name} cannot expire after {months} months")

    undeleted_folders = []
    for table, months in months_by_table.items():
        undeleted_folders += table.expire(subtract_months(as_of, months))
    return undeleted_folders


def run_maintenance(
    store: Store, as_of: datetime, retention: Mapping[str, int] = RETENTION
) -> list[str]:
    """Apply retention, refresh both rollups and compact every table.

    Each step is atomic, so an interrupted run is safe to retry. Returns the undeleted folders
    reported by :func:`apply_retention`.
    """
    undeleted_folders = apply_retention(store, as_of, retention)
    refresh_rollups(store, as_of)
    for table in store.tables():
        table.compact()
    return undeleted_folders


def get_storage_usage(store: Store) -> DataFrame:
    """Return file, byte and row counts per table and day, including superseded versions.

    ``day`` is null for unpartitioned tables. No data columns are read.
    """

    def scan_file_metadata(table: Table) -> DataFrame:
        metadata_columns = aliased_exprs(
            table_name=f"'{table.spec.name}'",
            day="day" if table.spec.day_of else "date(NULL)",
            path="_metadata.file_path",
            size="_metadata.file_size",
        )
        return table.scan(table.folders()).select(*metadata_columns)

    metadata_dfs = [
        scan_file_metadata(table) for table in store.tables() if table.folders()
    ]
    if not metadata_dfs:
        raise LookupError(f"nothing has been written to {store.root}")
    return (
        reduce(DataFrame.unionByName, metadata_dfs)
        .groupBy("table_name", "day", "path", "size")
        .count()
        .groupBy("table_name", "day")
        .agg(
            *aliased_exprs(
                file_count="count(*)", total_bytes="sum(size)", row_count="sum(count)"
            )
        )
    )
