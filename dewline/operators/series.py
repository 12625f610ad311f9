"""Ordered operations on skewed data, where one series may hold a large share of all rows.

A window partitioned by device would sort all rows of the busiest device in one task. These
operators split each series into time slices, process each slice independently, and combine the
slices using at most two boundary rows from each. A task therefore handles either one slice of a
series, or a summary with two rows per slice.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from dewline import tuning
from dewline.functions.clock import (
    MICROSECOND,
    bucket_number,
    to_micros,
    micros_between,
)
from dewline.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aliased_exprs,
    over_clause,
)
from dewline.schemas import MAC

SLICE = "_slice"

# Each width divides an hour evenly.
_SLICE_WIDTHS = [
    *(
        timedelta(seconds=seconds)
        for seconds in (3600, 1200, 600, 300, 120, 60, 30, 10)
    ),
    *(
        digit * 10**power * MICROSECOND
        for power in range(6, -1, -1)
        for digit in (5, 2, 1)
    ),
]

# Capped because the quantile sketch grows with the number of quantiles.
_MAX_QUANTILES = 2000

# Maps an output column to its aggregate function and input expression. The function must also
# be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
Aggregates = Mapping[str, tuple[str, str]]


def choose_slice_width(
    df: DataFrame, time_col: str = "time", keys: Sequence[str] = (MAC,)
) -> timedelta:
    """Return the session's slice width if configured, or else derive one from the row density.

    The width is an hour, unless a series would exceed the per-task row limit in one slice.
    Deriving it triggers one count job, plus another for each narrower width tried.
    """
    if configured_width := tuning.slice_width(df.sparkSession):
        return configured_width
    row_limit = tuning.group_rows(df.sparkSession)
    width = _SLICE_WIDTHS[0]
    while width > MICROSECOND:
        counts_df = df.groupBy(
            *keys, *aliased_exprs(_bucket=bucket_number(time_col, width))
        ).count()
        (max_count,) = (
            counts_df.filter("_bucket IS NOT NULL")
            .selectExpr("coalesce(max(count), 0)")
            .first()
        )
        if max_count <= row_limit:
            break
        target_width = width * row_limit // max_count
        width = next(
            (candidate for candidate in _SLICE_WIDTHS if candidate <= target_width),
            MICROSECOND,
        )
    return width


def slice_by_time(
    df: DataFrame, time_col: str = "time", width: timedelta | None = None
) -> DataFrame:
    """Assign each row to a time slice, dropping rows with a null time.

    ``width`` defaults to the result of :func:`choose_slice_width` for per-device series.
    """
    width = width or choose_slice_width(df, time_col)
    sliced_df = df.selectExpr("*", f"{bucket_number(time_col, width)} AS {SLICE}")
    # If inferred from a later join, this filter would be pushed down to only one branch and
    # prevent scan reuse.
    return sliced_df.filter(f"{SLICE} IS NOT NULL")


def slice_by_quantiles(df: DataFrame, numeric_col: str) -> DataFrame:
    """Assign each row to a slice by a numeric column. Triggers a job to find balanced splits."""
    num_slices = min(4 * tuning.shuffle_partitions(df.sparkSession), _MAX_QUANTILES)
    quantiles = df.approxQuantile(
        numeric_col, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [
        -math.inf,
        *sorted(set(filter(math.isfinite, quantiles)) or {0.0}),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=splits, inputCol=numeric_col, outputCol=SLICE, handleInvalid="keep"
    )
    return bucketizer.transform(df)


def with_neighbours(
    sliced_df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add the structs ``previous`` and ``next`` with the lag and lead values of ``columns``.

    They are null at the ends of a series. ``sliced_df`` must come from one of the slicing
    functions, and ``order`` must be unique within a series.
    """
    value_struct = f"struct({', '.join(columns)})"
    slice_window = over_clause([SLICE, *keys], order)
    series_window = over_clause(keys, f"{SLICE}, {order}")
    neighbours_df = sliced_df.selectExpr(
        "*",
        f"lag({value_struct}) {slice_window} AS previous",
        f"lead({value_struct}) {slice_window} AS next",
    )
    is_boundary = "previous IS NULL OR next IS NULL"
    boundary_df = neighbours_df.filter(is_boundary).selectExpr(
        *sliced_df.columns,
        f"coalesce(previous, lag({value_struct}) {series_window}) AS previous",
        f"coalesce(next, lead({value_struct}) {series_window}) AS next",
    )
    return (
        neighbours_df.filter(f"NOT ({is_boundary})")
        .unionByName(boundary_df)
        .drop(SLICE)
    )


def join_latest(df: DataFrame, states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As-of join ``states``, adding its last row at or before ``time`` as the struct ``latest``.

    ``latest`` is null if there is no match. ``time`` must be unique within a series of ``states``.
    """
    value_cols = [name for name in states.columns if name not in (*keys, "time")]
    timestamps_df = df.select(*keys, "time").union(states.select(*keys, "time"))
    width = choose_slice_width(timestamps_df, keys=keys)
    probes_df = slice_by_time(df, width=width).selectExpr("*", "true AS _probe")
    changes_df = slice_by_time(states, width=width).selectExpr(
        *keys, SLICE, "time", f"struct({', '.join(['time', *value_cols])}) AS latest"
    )

    # Seed each slice that has probe rows with the latest state from earlier slices.
    running_series_window = over_clause(
        keys, f"{SLICE}, _probe NULLS LAST", CUMULATIVE_FRAME
    )
    final_states_df = changes_df.groupBy(SLICE, *keys).agg(
        *aliased_exprs(latest="max(latest)")
    )
    initial_states_df = (
        probes_df.selectExpr(*keys, SLICE, "_probe")
        .distinct()
        .unionByName(final_states_df, allowMissingColumns=True)
        .selectExpr(
            *keys,
            SLICE,
            "_probe",
            f"last(latest, true) {running_series_window} AS latest",
        )
        .filter("_probe AND latest IS NOT NULL")
        .selectExpr(*keys, SLICE, "latest.time", "latest")
    )

    running_slice_window = over_clause(
        [SLICE, *keys], "time, _probe NULLS FIRST", CUMULATIVE_FRAME
    )
    return (
        probes_df.unionByName(
            changes_df.unionByName(initial_states_df), allowMissingColumns=True
        )
        .selectExpr(
            *df.columns,
            "_probe",
            f"last(latest, true) {running_slice_window} AS latest",
        )
        .filter("_probe")
        .drop("_probe")
    )


def summarize_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    compare_cols: Sequence[str],
    start_condition: str,
    aggregates: Aggregates,
    having: str = "true",
) -> DataFrame:
    """Split each series into runs of consecutive rows (gaps and islands) and aggregate each run.

    ``sliced_df`` must come from one of the slicing functions, and ``order`` must be unique within
    a series. ``start_condition`` marks the start of a run. It is a predicate on the structs
    ``previous`` and ``this``, which hold ``order`` and ``compare_cols`` for two adjacent rows.
    Only runs that satisfy ``having`` are returned.
    """
    slice_window = over_clause([SLICE, *keys], order)
    running_slice_window = over_clause([SLICE, *keys], order, CUMULATIVE_FRAME)
    is_run_start = f"previous IS NULL OR ({start_condition})"
    partial_runs_df = (
        sliced_df.selectExpr(
            "*", f"struct({', '.join([order, *compare_cols])}) AS this"
        )
        .selectExpr(
            "*",
            f"lag(this) {slice_window} AS previous",
            f"lead({order}) {slice_window} AS _following",
        )
        .selectExpr("*", f"count_if({is_run_start}) {running_slice_window} AS _piece")
        .groupBy(SLICE, *keys, "_piece")
        .agg(
            *aliased_exprs(
                this="min(this)",
                _last="max(this)",
                _at_edge="any(previous IS NULL OR _following IS NULL)",
                **{
                    name: f"{func}({expr})" for name, (func, expr) in aggregates.items()
                },
            )
        )
    )

    # Only the first and last run of a slice can cross a slice boundary. Interior runs are
    # already complete, so they stay in a separate window partition for each slice.
    partition_cols = [*keys, "_lane"]
    merge_window = over_clause(partition_cols, f"{SLICE}, _piece")
    running_merge_window = over_clause(
        partition_cols, f"{SLICE}, _piece", CUMULATIVE_FRAME
    )
    return (
        partial_runs_df.filter(f"_at_edge OR ({having})")
        .selectExpr("*", f"if(_at_edge, NULL, {SLICE}) AS _lane")
        .selectExpr("*", f"lag(_last) {merge_window} AS previous")
        .selectExpr(
            "*",
            f"count_if(_piece > 1 OR {is_run_start}) {running_merge_window} AS _run",
        )
        .groupBy(*partition_cols, "_run")
        .agg(
            *aliased_exprs(
                **{name: f"{func}({name})" for name, (func, _) in aggregates.items()}
            )
        )
        .filter(having)
        .drop("_lane", "_run")
    )


def number_rows(
    sliced_df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Number the rows of each series from 1, ordered by slice and then by ``order_by``.

    ``sliced_df`` is read twice, so materialize it first if it is expensive to compute.
    """
    slice_keys = [SLICE, *keys]
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*aliased_exprs(_rows="count(*)"))
        .selectExpr(
            *slice_keys,
            f"coalesce(sum(_rows) {over_clause(keys, SLICE, PRECEDING_ROWS_FRAME)}, 0) AS _before",
        )
    )
    return (
        sliced_df.join(offsets_df, slice_keys)
        .selectExpr(
            "*",
            f"_before + row_number() {over_clause(slice_keys, order_by)} AS {output_col}",
        )
        .drop(SLICE, "_before")
    )


def find_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Aggregate each series into bursts whose adjacent rows are less than ``gap_threshold`` apart.

    Returns ``first_time``, ``last_time``, ``row_count`` and the start of the next burst as
    ``next_time``. Every longer gap lies between a ``last_time`` and its ``next_time``. Bursts
    are fixed time buckets, which allows partial aggregation before the shuffle.
    """
    return (
        df.groupBy(
            *keys, *aliased_exprs(_bucket=bucket_number(time_col, gap_threshold))
        )
        .agg(
            *aliased_exprs(
                first_time=f"min({time_col})",
                last_time=f"max({time_col})",
                row_count="count(*)",
            )
        )
        .selectExpr(
            "*", f"lead(first_time) {over_clause(keys, '_bucket')} AS next_time"
        )
        .drop("_bucket")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Return each gap longer than ``gap_threshold``, from ``last_time`` to ``next_time``.

    The end of a series counts as an open-ended gap with a null ``next_time``.
    """
    gap_micros = micros_between("last_time", "next_time")
    return (
        find_bursts(df, keys, time_col, gap_threshold)
        .filter(f"next_time IS NULL OR {gap_micros} > {to_micros(gap_threshold)}")
        .selectExpr(*keys, "last_time", "next_time")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    aggregates: Aggregates,
    include_now: bool,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add rolling aggregates per series, starting ``lookback`` before each row (inclusive).

    A sliding frame or range join costs O(rows * rows per window). Instead, each window combines
    three running aggregates: the head of the row's own slice, the tail of the slice ``lookback``
    earlier, and the full slices between them. Null values are ignored.
    """
    target_width = slice_width or choose_slice_width(df, time_col, keys)
    width = math.gcd(to_micros(lookback), to_micros(target_width)) * MICROSECOND
    slices_per_window = lookback // width
    agg_funcs = {name: func for name, (func, _) in aggregates.items()}

    inputs_df = slice_by_time(df, time_col, width).selectExpr(
        "*", *(f"{expr} AS _{name}" for name, (_, expr) in aggregates.items())
    )
    # Emit each row twice: at its own time, and as a copy (`_echo`) at its last instant in the window.
    events_df = inputs_df.selectExpr(
        "*", "explode(array(false, true)) AS _echo"
    ).selectExpr(
        *keys,
        f"{SLICE} + if(_echo, {slices_per_window}, 0) AS {SLICE}",
        f"unix_micros({time_col}) + if(_echo, {to_micros(lookback)}, 0) AS _at",
        "_echo",
        *(f"_{name}" for name in agg_funcs),
        *(
            f"if(_echo, NULL, {name}) AS {name}"
            for name in df.columns
            if name not in keys
        ),
    )
    if slices_per_window > 1:
        full_slices_window = over_clause(
            keys,
            SLICE,
            f"RANGE BETWEEN {slices_per_window - 1} PRECEDING AND 1 PRECEDING",
        )
        full_slices_df = (
            inputs_df.groupBy(SLICE, *keys)
            .agg(
                *aliased_exprs(
                    **{
                        f"_{name}": f"{func}(_{name})"
                        for name, func in agg_funcs.items()
                    }
                )
            )
            .selectExpr(
                *keys,
                SLICE,
                f"{SLICE} * {to_micros(width)} - 1 AS _at",
                *(
                    f"{func}(_{name}) {full_slices_window} AS _{name}"
                    for name, func in agg_funcs.items()
                ),
            )
        )
        events_df = events_df.unionByName(full_slices_df, allowMissingColumns=True)

    frame_end = "CURRENT ROW" if include_now else "1 PRECEDING"
    head_window = over_clause(
        [SLICE, *keys], "_at", f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )
    tail_window = over_clause(
        [SLICE, *keys], "_at DESC", "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    partials_df = events_df.selectExpr(
        "*",
        *(
            f"{func}(if(_echo, NULL, _{name})) {head_window} AS _head_{name}"
            for name, func in agg_funcs.items()
        ),
        *(
            f"{func}(if(_echo, _{name}, NULL)) {tail_window} AS _tail_{name}"
            for name, func in agg_funcs.items()
        ),
    )
    return partials_df.filter("NOT _echo").selectExpr(
        *df.columns,
        *(
            f"{_merge_partial_aggregates(func, f'_head_{name}', f'_tail_{name}')} AS {name}"
            for name, func in agg_funcs.items()
        ),
    )


def _merge_partial_aggregates(agg_func: str, left: str, right: str) -> str:
    """Return a SQL expression that merges two partial aggregates, either of which may be null."""
    return {
        "sum": f"coalesce({left} + {right}, {left}, {right})",
        "min": f"least({left}, {right})",
        "max": f"greatest({left}, {right})",
    }[agg_func]
