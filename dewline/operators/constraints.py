"""Row-level validation against table constraints.

Checks never drop rows. Each one sets ``reject_reason`` where it is still null, so the first
failure is the one reported. Use :func:`accepted` and :func:`refused` to split the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from dewline.functions.expressions import aliased_exprs
from dewline.operators.joins import fits_broadcast, fits_broadcast_rows, lookup_join
from dewline.sources.scratch import materialize


def reject_rows(rows: DataFrame, **conditions: str) -> DataFrame:
    """Set ``reject_reason`` to the name of the first matching condition, unless it is already set."""
    existing_reason = "reject_reason" if "reject_reason" in rows.columns else "NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    # Catalyst's predicate pushdown inlines upstream expressions, which would parse a payload once
    # per check. A generator blocks the pushdown, even when it has only a single element.
    reason_expr = (
        f"explode(array(coalesce({existing_reason}, CASE {when_clauses} END)))"
    )
    return rows.withColumn("reject_reason", F.expr(reason_expr))


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return rows.filter("reject_reason IS NULL").drop("reject_reason")


def refused(rows: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their ``reject_reason``."""
    return rows.filter("reject_reason IS NOT NULL")


def enforce_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, rejecting rows with invalid values.

    ``bad_column_value`` marks a null in a non-nullable column, a string over its maximum length,
    a failed cast, or a number that overflows to infinity or underflows to zero as a 32-bit float.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    violations, casts = [], {}
    for field in schema:
        name = field.name
        if name not in source_types:
            continue
        if not field.nullable:
            violations.append(f"{name} IS NULL")
        if "max_length" in field.metadata:
            violations.append(f"length({name}) > {field.metadata['max_length']}")
        if source_types[name] != field.dataType:
            cast_expr = f"try_cast({name} AS {field.dataType.simpleString()})"
            casts[name] = F.expr(cast_expr)
            violations.append(f"({name} IS NOT NULL AND {cast_expr} IS NULL)")
            if field.dataType == FloatType():
                violations.append(f"abs({cast_expr}) = float('inf')")
                violations.append(
                    f"({cast_expr} = 0 AND try_cast({name} AS double) != 0)"
                )
    return reject_rows(
        rows, bad_column_value=" OR ".join(violations) or "false"
    ).withColumns(casts)


def flag_orphans(
    rows: DataFrame, parent: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add ``is_orphan``, true for a non-null ``key`` missing from ``parent``, where it must be unique.

    If the parent is too large to broadcast, the rows are joined to the missing keys instead. These
    are usually few, so the rows still avoid a shuffle. A stream is always joined to the parent.

    Either key set is counted before it is broadcast, because the driver needs over 100 bytes
    per key regardless of file compression.
    """
    parent_keys = parent.selectExpr(key, "true AS _listed")
    may_broadcast = fits_broadcast(parent_keys) and fits_broadcast_rows(parent_keys)
    if rows.isStreaming or may_broadcast:
        lookup_keys = parent_keys
        is_orphan = f"{key} IS NOT NULL AND _listed IS NULL"
    else:
        # Without the hint, Spark would still broadcast a parent whose files are small.
        missing_keys = find_orphans(rows, parent.hint("merge"), key)
        lookup_keys = materialize(
            missing_keys.selectExpr(f"missing_key AS {key}", "true AS _listed")
        )
        may_broadcast = fits_broadcast_rows(lookup_keys)
        is_orphan = "_listed IS NOT NULL"
    joined = lookup_join(
        rows, lookup_keys, [key], "left", spread_by, may_broadcast=may_broadcast
    )
    return joined.selectExpr(*rows.columns, f"{is_orphan} AS is_orphan")


def refuse_orphans(flagged: DataFrame, reason: str) -> DataFrame:
    """Reject the rows flagged by :func:`flag_orphans`."""
    return reject_rows(flagged, **{reason: "is_orphan"}).drop("is_orphan")


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value absent from ``parent`` as ``missing_key``, with its ``row_count``."""
    key_counts = (
        child.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    return key_counts.join(parent.select(key), key, "left_anti").withColumnRenamed(
        key, "missing_key"
    )
