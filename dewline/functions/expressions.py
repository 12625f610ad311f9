"""Helpers for building DataFrame columns from SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``.

    Each expression is sent to the JVM in a single call. Building it with the Column API takes
    dozens of calls, and a streaming job incurs that overhead in every micro-batch.
    """
    return [F.expr(f"{expr} AS `{alias}`") for alias, expr in expressions.items()]


def over_clause(
    partition_by: Iterable[str], order_by: str = "", frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_keys = ", ".join(partition_by)
    clauses = [
        partition_keys and f"PARTITION BY {partition_keys}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
