"""The data store: registries, reading and heartbeat time series, rollups and derived tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dewline import schemas
from dewline.operators.rollups import WEIGHTS, Rollup
from dewline.schemas import MAC
from dewline.sources import files
from dewline.sources.table import Table, TableSpec, load_spec


def _series_spec(name: str, schema: StructType) -> TableSpec:
    """Build a time series spec versioned by ``seq``, so replays cannot undo a correction."""
    return TableSpec(
        name,
        schema,
        key=(MAC, "time"),
        newest_by=("seq",),
        day_of="time",
        hidden=(schemas.SEQ,),
    )


def _rollup_spec(rollup: Rollup) -> TableSpec:
    types_by_prefix = {
        "device": StringType(),
        "bucket": TimestampType(),
        "measurement": LongType(),
        "avg": DoubleType(),
        "min": FloatType(),
        "max": FloatType(),
    }
    return TableSpec(
        rollup.name,
        StructType(
            [
                StructField(name, types_by_prefix[name.split("_")[0]])
                for name in rollup.columns
            ]
        ),
        key=(MAC, "bucket_start"),
        day_of="bucket_start",
        hidden=tuple(StructField(name, LongType()) for name in WEIGHTS),
    )


SITES = TableSpec("sites", schemas.SITES, key=("site_ref",), append_only=True)
DEVICES = TableSpec("devices", schemas.DEVICES, key=(MAC,), append_only=True)
READINGS = _series_spec("sensor_data", schemas.READINGS)
HEARTBEATS = _series_spec("device_heartbeats", schemas.HEARTBEATS)
QUARANTINE = TableSpec(
    "rejected_messages",
    StructType([*schemas.MESSAGES, schemas.REJECT_REASON]),
    key=("seq",),
    day_of="received_at",
)


class Store:
    """The tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the location of the store is required")
        self.spark = spark
        self.root = root
        self._tables: dict[str, Table] = {}
        self.sites = self.table(SITES)
        self.devices = self.table(DEVICES)
        self.readings = self.table(READINGS)
        self.heartbeats = self.table(HEARTBEATS)
        self.quarantine = self.table(QUARANTINE)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, cached by name."""
        return self._tables.setdefault(spec.name, Table(self.spark, self.root, spec))

    def rollup(self, rollup: Rollup) -> Table:
        """Return the table that stores a rollup's buckets."""
        return self.table(_rollup_spec(rollup))

    def set_aside(
        self,
        source: str,
        rejected_df: DataFrame,
        key: tuple[str, ...],
        day_of: str | None = None,
    ) -> None:
        """Upsert a source's rejected rows into the quarantine table ``refused_<source>``."""
        self.table(
            TableSpec(f"refused_{source}", rejected_df.schema, key, day_of=day_of)
        ).upsert(rejected_df)

    def refused(self, source: str) -> Table:
        """Return a source's quarantine table, as written by :meth:`set_aside`."""
        return self.open(f"refused_{source}")

    def open(self, name: str) -> Table:
        """Open an existing table by name, loading its saved spec if it is not cached."""
        if name in self._tables:
            return self._tables[name]
        spec = load_spec(self.spark, self.root, name)
        if spec is None:
            raise LookupError(f"there is no table {name} in {self.root}")
        return self.table(spec)

    def tables(self) -> list[Table]:
        """List all existing tables."""
        names = files.list_names(self.spark, self.root)
        return [
            self.open(name) for name in names if load_spec(self.spark, self.root, name)
        ]

    def progress_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which is kept alongside its tables."""
        return posixpath.join(self.root, "_progress", job_name)
