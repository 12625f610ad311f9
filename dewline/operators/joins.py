"""Many-to-one lookup joins that handle any lookup table size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline import tuning
from dewline.functions.expressions import aliased_exprs
from dewline.sources.scratch import materialize

# Maximum number of keys to salt per join. Any other key holds under 1/10,000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000

_SALTS_PER_TASK = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within :func:`broadcast_limit`."""
    return estimated_bytes(table) <= broadcast_limit(table.sparkSession)


def fits_broadcast_rows(table: DataFrame) -> bool:
    """Return whether a table is within :func:`tuning.get_broadcast_row_limit`. Runs a count job."""
    return table.count() <= tuning.broadcast_rows(table.sparkSession)


def materialize_for_lookup(table: DataFrame) -> DataFrame:
    """Prepare an aggregated or filtered table for :func:`lookup_join`.

    Spark estimates it to be about as large as its input. Materializing it exposes its actual size,
    which often avoids shuffling the other side of the join.
    """
    return table if fits_broadcast(table) else materialize(table)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``table`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    A table that passes the size check is broadcast. A larger one uses a salted shuffle join: the
    rows of each hot key are distributed across tasks by the hash of ``spread_by``, and only that
    key's lookup row is replicated to them. The salt is deterministic per row, so a retried task
    sends every row to the same partition. A stream is joined without salting because its keys
    cannot be counted in advance.

    The size check uses compressed bytes. Set ``may_broadcast=False`` if the table is known to
    have too many rows. This also prevents Spark from broadcasting it automatically.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    join_keys = list(join_keys)
    if may_broadcast and fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)
    if rows.isStreaming:
        return rows.join(apply_join_hint(table), join_keys, how)

    max_salts = _SALTS_PER_TASK * tuning.shuffle_partitions(rows.sparkSession)
    hot_keys = F.broadcast(_find_hot_keys(rows, join_keys, max_salts))
    # A null key never matches, so its rows can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salt_count = f"if({has_null_key}, {max_salts}, coalesce(_salts, 1))"
    salted_rows = rows.join(hot_keys, join_keys, "left").selectExpr(
        *rows.columns, f"pmod(xxhash64({spread_by}), {salt_count}) AS _salt"
    )
    salted_table = table.join(hot_keys, join_keys, "left").selectExpr(
        *table.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_rows.join(
        apply_join_hint(salted_table), [*join_keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(rows: DataFrame, join_keys: list[str], max_salts: int) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with too many rows for one task, and their salt counts."""
    max_group_rows = tuning.group_rows(rows.sparkSession)
    return (
        rows.groupBy(*join_keys)
        .agg(*aliased_exprs(_rows="count(*)"))
        .filter(f"_rows > {max_group_rows}")
        .orderBy(F.desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *join_keys,
            *aliased_exprs(
                _salts=f"least(ceil(_rows / {max_group_rows}), {max_salts})"
            ),
        )
    )
