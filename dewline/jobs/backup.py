"""Back up a store and restore it to another location.

A backup is a snapshot of every table, in the same layout as a store. Rollups are copied rather
than recomputed because they are retained longer than the raw readings. A manifest of per-table
row counts is written last, so interrupted backups and missing files can be detected.
"""

import json
import posixpath
from functools import partial

from pyspark.errors import AnalysisException

from dewline.concurrency import run_concurrently
from dewline.sources import files
from dewline.sources.store import Store
from dewline.sources.table import Table

_MANIFEST = "_backup/manifest.json"


class IncompleteBackupError(RuntimeError):
    """Raised when a backup is missing its manifest or some of its data."""


def back_up(store: Store, backup_dir: str) -> None:
    """Copy a consistent snapshot of each table to an empty directory. Jobs may keep running."""
    tables = store.tables()
    backup_tables = _copy_tables(tables, Store(store.spark, backup_dir))
    row_counts = run_concurrently(
        store.spark, *(backup_table.read().count for backup_table in backup_tables)
    )
    manifest = {table.spec.name: count for table, count in zip(tables, row_counts)}
    files.publish_text(
        store.spark, posixpath.join(backup_dir, _MANIFEST), json.dumps(manifest)
    )


def restore(store: Store, backup_dir: str) -> None:
    """Verify that a backup is complete, then restore it into an empty store.

    Job progress is not restored. The next refresh recomputes its full window, and streams
    restart from the beginning of their input.
    """
    manifest_path = posixpath.join(backup_dir, _MANIFEST)
    if not files.exists(store.spark, manifest_path):
        raise IncompleteBackupError(f"there is no finished backup in {backup_dir}")
    manifest = json.loads(files.read_text(store.spark, manifest_path))
    try:
        tables = list(map(Store(store.spark, backup_dir).open, manifest))
        row_counts = run_concurrently(
            store.spark, *(table.read().count for table in tables)
        )
    except (LookupError, AnalysisException) as error:
        raise IncompleteBackupError(
            f"the backup in {backup_dir} has lost folders"
        ) from error
    if row_counts != list(manifest.values()):
        raise IncompleteBackupError(f"the backup in {backup_dir} has lost rows")
    _copy_tables(tables, store)


def _copy_tables(tables: list[Table], target: Store) -> list[Table]:
    if files.list_names(target.spark, target.root):
        raise ValueError(f"{target.root} is not empty")

    def copy_table(table: Table) -> Table:
        df = table.read(extra=[column.name for column in table.spec.hidden])
        complete_since = table.complete_since()
        target_table = target.table(table.spec)
        target_table.put(
            df,
            notes=complete_since and {"complete_since": complete_since.isoformat()},
            gather=False,
        )
        return target_table

    return run_concurrently(
        target.spark, *(partial(copy_table, table) for table in tables)
    )
