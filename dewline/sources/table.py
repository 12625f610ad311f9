"""A keyed Parquet table with atomic commits, optionally partitioned by UTC day.

::

    <table>/write=0000000007-<id>/day=2024-01-30/part-*.parquet
    <table>/_versions/0000000007.json        the folders that make up version 7

Every change is a regular Spark write to a new folder, committed by the next version file.
Nothing is overwritten, so a failed write neither loses existing rows nor exposes partial data.

An upsert writes only its own batch, so its cost is independent of the size of the affected
partitions. Keys are unique within a folder. When a partition has several folders, reads
deduplicate the keys of the smaller ones by last-write-wins (merge-on-read), until
:meth:`Table.compact` merges them. Compaction and bulk loads also sort their files by key, which
lets a single-device query skip most of each file.

Only one process at a time may add rows to a table. A concurrent writer fails without data loss.
"""

import contextlib
import math
import posixpath
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dewline import tuning
from dewline.functions.clock import (
    DAY,
    EPOCH,
    as_utc,
    bucket_number,
    floor_to,
    to_micros,
    utc_day,
    in_time_range,
)
from dewline.functions.expressions import aliased_exprs
from dewline.operators.joins import broadcast_limit
from dewline.operators.versions import last_write_wins
from dewline.sources import files
from dewline.sources.version_log import (
    READER_GRACE,
    ConcurrentChangeError,
    Version,
    VersionLog,
)

# Once a partition has this many uncompacted folders, the next write merges them. Merged folders
# are skipped until a full compaction, so the cost of streaming into a partition stays linear.
MERGE_AFTER = 16

_MERGED_PREFIX = "merged-"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    Among rows with the same ``key``, the one with the greatest ``newest_by`` values wins, with
    ties broken by the latest write. ``day_of`` is the timestamp column used for partitioning,
    and must be the same for all rows of a key. ``hidden`` columns are stored but only returned
    on request. An ``append_only`` table never receives a key twice, so reads skip deduplication.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    day_of: str | None = None
    hidden: tuple[StructField, ...] = ()
    append_only: bool = False

    def to_json(self) -> dict:
        """Serialize the spec to the JSON-compatible dict saved in the table's metadata."""
        hidden_schema = StructType(list(self.hidden))
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "hidden": hidden_schema.jsonValue(),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> "TableSpec":
        """Deserialize a spec produced by :meth:`to_json`."""
        return cls(
            name=data["name"],
            schema=StructType.fromJson(data["schema"]),
            key=tuple(data["key"]),
            newest_by=tuple(data["newest_by"]),
            day_of=data["day_of"],
            hidden=tuple(StructType.fromJson(data["hidden"])),
            append_only=data["append_only"],
        )


class Table:
    """A table defined by ``spec`` and stored in its own folder under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = posixpath.join(root, spec.name)
        self._stored_fields = [*spec.schema, *spec.hidden]
        self._partition = {"day": utc_day(spec.day_of)} if spec.day_of else {}
        self._log = VersionLog(spark, self.path)
        self._publish = partial(self._log.publish, spec.to_json())
        self._writing = threading.RLock()

    def version(self) -> Version:
        """Return the current version, numbered 0 if the table does not exist."""
        return self._log.latest()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not (latest := self.version()).number:
            self._publish(latest)

    def folders(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        """List the folders of the partitions overlapping ``[start, end)``, oldest write first."""
        return folders_between(self.version().folders, start, end)

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current rows with ``day_of`` in ``[start, end)``, pruning other partitions.

        ``extra`` lists additional columns to read: hidden columns or the partition column ``day``.
        """
        time_filter = in_time_range(self.spec.day_of, start, end)
        return self.read_folders(self.folders(start, end), extra, time_filter)

    def read_folders(
        self,
        folders: Sequence[str],
        extra: Sequence[str] = (),
        where: str = "true",
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest row for each key in the given folders.

        ``where`` must only reference columns that are the same for all rows of a key. ``keep``
        can filter to a small subset of keys, so that only their versions are shuffled.
        """

        def scan_filtered(selected_folders: Sequence[str]) -> DataFrame:
            df = self.scan(selected_folders).filter(where)
            return keep(df) if keep else df

        days = [] if self.spec.append_only else _multi_folder_days(folders)
        sizes = {} if keep else self._sizes(days)
        base_folders = [] if keep else self._largest_folders(days, sizes)
        delta_folders = [
            folder for day in days for folder in day if folder not in base_folders
        ]
        deduplicated_folders = sorted(
            set(folders).difference(base_folders, delta_folders)
        )
        dfs = (
            [scan_filtered(deduplicated_folders)]
            if deduplicated_folders or not days
            else []
        )
        if days:
            # Include the day in the key so its filters push down to every scan and prune partitions.
            key = [*self.spec.key, *self._partition]
            versions_df = scan_filtered(delta_folders)
            if base_folders:
                # Partitions without a base folder are fully shuffled, so don't broadcast their keys.
                broadcast_days = set(map(day_of, base_folders))
                delta_df = scan_filtered(
                    [
                        folder
                        for folder in delta_folders
                        if day_of(folder) in broadcast_days
                    ]
                )
                delta_keys_df = F.broadcast(delta_df.select(*key).alias("newer"))
                null_safe_ops = {
                    column.name: "<=>" for column in self.spec.schema if column.nullable
                }
                join_conditions = [
                    F.expr(f"bulk.{name} {null_safe_ops.get(name, '=')} newer.{name}")
                    for name in key
                ]
                join_delta_keys = partial(
                    scan_filtered(base_folders).alias("bulk").join,
                    delta_keys_df,
                    join_conditions,
                )
                dfs.append(join_delta_keys("left_anti"))
                versions_df = versions_df.unionByName(join_delta_keys("left_semi"))
            # Keys are unique within a folder, so map-side aggregation would not reduce the shuffle.
            repartitioned_df = _repartition_by_key(
                versions_df, key, sum(sizes.get(folder, 0) for folder in delta_folders)
            )
            dfs.append(
                last_write_wins(repartitioned_df, key, [*self.spec.newest_by, "write"])
            )
        return reduce(DataFrame.unionByName, dfs).selectExpr(
            *self.spec.schema.names, *extra
        )

    def read_around(
        self,
        folders: Sequence[str],
        window_starts_df: DataFrame,
        width: timedelta,
        keep: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Read the windows of length ``width`` starting at the timestamps in ``window_starts_df``.

        The scan uses one time range per day, and ``keep`` filters within those ranges.
        Return ``None`` if there are no windows.
        """
        (start_col,) = window_starts_df.columns
        bound_exprs = aliased_exprs(
            first=f"min(unix_micros({start_col}))",
            last=f"max(unix_micros({start_col}))",
        )
        daily_bounds = (
            window_starts_df.groupBy(F.expr(bucket_number(start_col, DAY)))
            .agg(*bound_exprs)
            .collect()
        )
        ranges = [(row.first, row.last + to_micros(width) - 1) for row in daily_bounds]
        days = {bound // to_micros(DAY) for bounds in ranges for bound in bounds}
        time_filter = " OR ".join(
            f"{self.spec.day_of} BETWEEN timestamp_micros({first}) AND timestamp_micros({last})"
            for first, last in sorted(ranges)
        )
        selected_folders = [folder for folder in folders if day_of(folder) in days]
        return (
            self.read_folders(selected_folders, where=time_filter, keep=keep)
            if ranges
            else None
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows in the given folders, including superseded versions."""
        schema = StructType(
            [StructField(f.name, f.dataType) for f in self._stored_fields]
        )
        schema.add("write", "string")
        for name in self._partition:
            schema.add(name, "date")
        if not folders:
            return (
                self.spark.range(0)
                .select(*aliased_exprs(**_cast_expressions(schema, set(schema.names))))
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def upsert(self, rows: DataFrame, notes: Mapping | None = None) -> list[str]:
        """Insert rows or replace older versions of them, and return the folders written."""
        spec = self.spec
        return self.put(
            last_write_wins(rows, spec.key, spec.newest_by or spec.key), notes
        )

    def put(
        self, rows: DataFrame, notes: Mapping | None = None, gather: bool = True
    ) -> list[str]:
        """Like :meth:`upsert`, but assume unique keys and skip the deduplication shuffle.

        ``gather`` rebalances by day. Rows read from another table are already clustered by day
        and do not need that shuffle.
        """
        with self._writing:
            base_version = self.version()
            if not self.spec.append_only and (
                folders_to_compact := _compaction_candidates(base_version.folders)
            ):
                # If another job has already compacted or expired these folders, there is nothing to do.
                with contextlib.suppress(ConcurrentChangeError):
                    self.rewrite(folders_to_compact, lambda rows: rows)
            new_folders = self._write(rows, base_version.number + 1, gather)
            if new_folders or notes or not base_version.number:
                self._publish(
                    self._without_writes_since(base_version), new_folders, notes=notes
                )
        return new_folders

    def insert_new(
        self,
        rows: DataFrame,
        enrich: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda new_df, existing_df: new_df,
    ) -> None:
        """Insert the rows whose key is not yet in the table. Input keys must be unique.

        ``enrich(new_df, existing_df)`` can populate columns that depend on the existing rows.
        """
        with self._writing:
            base_version = self.version()
            existing_df = self.read_folders(base_version.folders)
            new_df = (
                rows.join(existing_df, list(self.spec.key), "left_anti")
                if base_version.folders
                else rows
            )
            new_folders = self._write(
                enrich(new_df, existing_df),
                base_version.number + 1,
                sort_by=self.spec.key,
            )
            self._publish(self._without_writes_since(base_version), new_folders)

    def rewrite(
        self,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> None:
        """Replace the rows in ``folders`` with the result of applying ``transform`` to them."""
        df = transform(
            self.read_folders(folders, [column.name for column in self.spec.hidden])
        )
        # Reuse the write number so that the result is ordered before any concurrent upsert.
        new_folders = self._write(
            df, last_write_number(folders), sort_by=self.spec.key, mark=_MERGED_PREFIX
        )
        with self._writing:
            self._publish(self.version(), new_folders, folders, notes)

    def compact(self, end: datetime | None = None) -> None:
        """Compact partitions that have multiple folders, optionally only those before ``end``."""
        if days := _multi_folder_days(self.folders(end=end)):
            self.rewrite([folder for day in days for folder in day], lambda rows: rows)

    def expire(self, cutoff: datetime) -> list[str]:
        """Drop the partitions that fall entirely before ``cutoff``, without reading any rows.

        Their folders, including superseded and orphaned ones, are deleted if this process wrote
        them. The remaining paths are returned for the storage owner to delete.
        """
        first_retained_day = floor_to(cutoff, DAY)
        with self._writing:
            latest = self.version()
            if expired_folders := folders_between(
                latest.folders, None, first_retained_day
            ):
                retention_start = max(
                    first_retained_day, self.complete_since() or first_retained_day
                )
                self._publish(
                    latest,
                    (),
                    expired_folders,
                    {"complete_since": retention_start.isoformat()},
                )
            stored_folders = files.glob_paths(self.spark, self.path, "write=*/day=*")
            paths = [
                f"{self.path}/{f}"
                for f in folders_between(stored_folders, None, first_retained_day)
            ]
            return [path for path in paths if not self._log.remove_own(path)]

    def complete_since(self) -> datetime | None:
        """Return the timestamp before which rows have expired, or ``None`` if none have."""
        iso_timestamp = self.version().notes.get("complete_since")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def unused_paths(self, grace: timedelta = READER_GRACE) -> list[str]:
        """List paths safe to delete: superseded, expired or orphaned at least ``grace`` ago."""
        versions, outdated_files = self._log.since(grace)
        used = {folder for version in versions for folder in version.folders}
        unused = []
        for name in files.list_names(self.spark, self.path, older_than=grace):
            if name.startswith("write="):
                stored_folders = set(self._folders_of(name))
                unused += (
                    sorted(stored_folders - used) if stored_folders & used else [name]
                )
        return [*(f"{self.path}/{name}" for name in unused), *outdated_files]

    def _without_writes_since(self, before: Version) -> Version:
        """Return the latest version, or raise if another process added rows since ``before``."""
        latest = self.version()
        if last_write_number(latest.folders) > before.number:
            raise ConcurrentChangeError(f"another process is writing to {self.path}")
        return latest

    def _sizes(self, days: Sequence[Sequence[str]]) -> dict[str, int]:
        return {
            f: files.folder_size_bytes(self.spark, f"{self.path}/{f}")
            for day in days
            for f in day
        }

    def _largest_folders(
        self, days: Sequence[Sequence[str]], sizes: Mapping[str, int]
    ) -> list[str]:
        """Return the base folders of as many partitions as can fit their deltas in one broadcast.

        A partition's base is its largest folder, and its other folders are the deltas.
        """
        sorted_by_size = [sorted(day, key=sizes.get) for day in days]
        deltas_by_base = {day[-1]: day[:-1] for day in sorted_by_size}
        delta_bytes = {
            base: sum(map(sizes.get, deltas)) for base, deltas in deltas_by_base.items()
        }
        if not (
            candidates := _select_within_budget(
                delta_bytes, broadcast_limit(self.spark)
            )
        ):
            return []
        # Also limit rows: a key takes over 100 bytes in a hash table, regardless of compression.
        rows_per_day = self._rows_per_day(
            [folder for base in candidates for folder in deltas_by_base[base]]
        )
        delta_row_counts = {
            base: rows_per_day.get(day_of(base), 0) for base in candidates
        }
        return _select_within_budget(
            delta_row_counts, tuning.broadcast_rows(self.spark)
        )

    def _rows_per_day(self, folders: Sequence[str]) -> dict[int, int]:
        """Count the rows in the folders by :func:`day_of`, without reading any data columns."""
        days_df = self.scan(folders).select(
            *aliased_exprs(day="unix_date(day)" if self._partition else "0")
        )
        return dict(days_df.groupBy("day").count().collect())

    def _write(
        self,
        rows: DataFrame,
        write_number: int,
        gather: bool = True,
        sort_by: Sequence[str] = (),
        mark: str = "",
    ) -> list[str]:
        missing_columns = {column.name for column in self.spec.hidden}.difference(
            rows.columns
        )
        output_df = rows.select(
            *aliased_exprs(
                **_cast_expressions(self._stored_fields, missing_columns),
                **self._partition,
            )
        )
        if self._partition and gather:
            # Rebalance so a small partition becomes one file and a large one is split across tasks.
            output_df = output_df.hint("rebalance", *self._partition)
        if sort_by:
            output_df = output_df.sortWithinPartitions(*self._partition, *sort_by)

        path = files.new_path(self.path, f"write={write_number:010d}-{mark}")
        # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
        timestamp_conf = "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        with tuning.overridden(rows.sparkSession, *timestamp_conf), tuning.small_tasks(
            rows.sparkSession
        ):
            output_df.write.partitionBy(*self._partition).parquet(path)
        return self._folders_of(posixpath.basename(path))

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.spec.day_of:
            return [write_folder]
        names = files.list_names(self.spark, f"{self.path}/{write_folder}")
        return [f"{write_folder}/{name}" for name in names if name.startswith("day=")]


def load_spec(spark: SparkSession, root: str, name: str) -> TableSpec | None:
    """Load the saved spec of a table under ``root``, or return ``None`` if it does not exist."""
    spec_json = VersionLog(spark, posixpath.join(root, name)).latest().description
    return TableSpec.from_json(spec_json) if spec_json else None


def day_of(folder: str) -> int:
    """Return a folder's partition date as days since the epoch, or 0 if unpartitioned."""
    _, _, date = folder.partition("/day=")
    # Use NumPy because a device's clock can report a year outside Python's date range.
    return int(np.datetime64(date, "D").astype(np.int64)) if date else 0


def folders_between(
    folders: Sequence[str], start: datetime | None, end: datetime | None
) -> list[str]:
    """Return the folders whose day overlaps ``[start, end)``. ``None`` means unbounded."""
    start_micros = to_micros(as_utc(start) - EPOCH) if start else -math.inf
    end_micros = to_micros(as_utc(end) - EPOCH) if end else math.inf
    day_micros = to_micros(DAY)
    return [
        f
        for f in folders
        if max(start_micros, day_of(f) * day_micros)
        < min(end_micros, (day_of(f) + 1) * day_micros)
    ]


def folders_for_rows(folders: Sequence[str], rows: DataFrame, time: str) -> list[str]:
    """Return the folders whose day matches the ``time`` column of at least one row."""
    is_stored_day = F.col("day").isin(sorted(set(map(day_of, folders))))
    days_df = (
        rows.selectExpr(f"{bucket_number(time, DAY)} AS day")
        .filter(is_stored_day)
        .distinct()
    )
    days = {row.day for row in days_df.collect()}
    return [folder for folder in folders if day_of(folder) in days]


def last_write_number(folders: Sequence[str]) -> int:
    """Return the highest write number among the folders. Compaction preserves this number."""
    return max(
        (int(f.removeprefix("write=").partition("-")[0]) for f in folders), default=0
    )


def _multi_folder_days(folders: Sequence[str]) -> list[list[str]]:
    """Group folders by day, oldest first, and return the groups with more than one folder."""
    folders_by_day: dict[int, list[str]] = {}
    for folder in folders:
        folders_by_day.setdefault(day_of(folder), []).append(folder)
    return [day for day in folders_by_day.values() if len(day) > 1]


def _select_within_budget(costs: Mapping[str, int], budget: int) -> list[str]:
    """Select folders, cheapest first, while their total cost stays within ``budget``."""
    sorted_folders = sorted(costs, key=costs.get)
    running_totals = accumulate(map(costs.get, sorted_folders))
    return [
        folder
        for folder, total in zip(sorted_folders, running_totals)
        if total <= budget
    ]


def _repartition_by_key(
    rows: DataFrame, key: Sequence[str], file_bytes: int
) -> DataFrame:
    """Repartition by key, adding partitions if the session default would make sorts too large."""
    num_partitions = tuning.task_count_for_bytes(rows.sparkSession, file_bytes)
    if num_partitions > tuning.shuffle_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *key)
    return rows.repartition(*key)


def _compaction_candidates(folders: Sequence[str]) -> list[str]:
    """Return the uncompacted folders of partitions that have at least ``MERGE_AFTER`` of them.

    A partition's first folder may be a bulk load, so it is excluded along with merged folders.
    """
    uncompacted_by_day = (
        [f for f in day[1:] if _MERGED_PREFIX not in f]
        for day in _multi_folder_days(folders)
    )
    return [
        folder
        for day in uncompacted_by_day
        if len(day) >= MERGE_AFTER
        for folder in day
    ]


def _cast_expressions(
    fields: Sequence[StructField], missing_columns: set[str]
) -> dict[str, str]:
    """Build SQL that casts each column to its declared type, using null for missing columns."""
    return {
        f.name: f"cast({'NULL' if f.name in missing_columns else f.name} AS {f.dataType.simpleString()})"
        for f in fields
    }
