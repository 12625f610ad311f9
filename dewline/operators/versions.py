"""Deduplication of rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dewline.functions.expressions import over_clause


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire first row in ``order_by`` order.

    Spark also applies the limit on the map side, so each input task shuffles one row per key,
    regardless of the number of duplicates.
    """
    # Put string keys last: sorting is fast when the 8-byte prefix determines the order, and the
    # prefix of a MAC only identifies the vendor.
    dtypes = dict(df.dtypes)
    partition_cols = sorted(key, key=lambda name: dtypes[name] == "string")
    ranked_df = df.selectExpr(
        "*", f"row_number() {over_clause(partition_cols, order_by)} AS _place"
    )
    return ranked_df.filter("_place = 1").drop("_place")


def last_write_wins(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the latest row per key, ordered by ``version_cols``. Nulls are treated as oldest."""
    return first_per_key(
        df, key, ", ".join(f"{name} DESC NULLS LAST" for name in version_cols)
    )
