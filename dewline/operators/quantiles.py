"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in the memory of one task. This module
uses hierarchical histograms instead: it counts values in coarse bins, then in finer bins within
the bin containing the target rank, and finally by value. A task never sorts more than one bin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dewline.functions.expressions import CUMULATIVE_FRAME, aliased_exprs, over_clause
from dewline.operators.joins import fits_broadcast
from dewline.sources.scratch import materialize

# Positions of the two middle values among ``n``. They are equal if ``n`` is odd.
MIDDLE = {"lower_middle": "(n + 1) DIV 2", "upper_middle": "n DIV 2 + 1"}
MEDIAN = "(double(lower_middle) + double(upper_middle)) / 2"


def percentile_position(percent: int) -> str:
    """Return a SQL expression for the nearest-rank position of a percentile among ``n`` values."""
    return f"({percent} * n + 99) DIV 100"


def duration_bins(microseconds: str) -> list[str]:
    """Return bin expressions with widths of about 13 days and about 1 second.

    Each bin contains at most 2**20 bins or distinct values of the next finer level.
    """
    return [f"shiftright({microseconds}, 40)", f"shiftright({microseconds}, 20)"]


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, **tallies: str
) -> DataFrame:
    """Compute the ``frequency`` of each value per group, plus any aggregates in ``tallies``.

    The result is materialized, so the input is scanned once however many statistics use it.
    """
    return materialize(
        rows.groupBy(*keys, value).agg(*aliased_exprs(frequency="count(*)", **tallies))
    )


def values_at_positions(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, str],
    bins: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group of a :func:`histogram`, with the value at each named position.

    A position is a 1-based ascending rank, given as an expression in the non-null count ``n``.
    ``bins`` are ordered from coarse to fine, and each expression must be non-decreasing in the
    value. Low-cardinality values need no bins. ``keys`` must not be null.
    """
    if fits_broadcast(histogram_df):
        # A histogram small enough to broadcast can be sorted in one task, so skip binning.
        bins = ()
    bin_columns = {f"_bin{depth}": bin_expr for depth, bin_expr in enumerate(bins)}
    levels = [*bin_columns, value]
    non_null_df = histogram_df.filter(f"{value} IS NOT NULL")
    histograms = [
        non_null_df.select(
            *keys, value, *aliased_exprs(_count="frequency", **bin_columns)
        )
    ]
    for depth in range(len(bins), 0, -1):
        coarser_df = (
            histograms[0]
            .groupBy(*keys, *levels[:depth])
            .agg(*aliased_exprs(_count="sum(_count)"))
        )
        histograms.insert(0, coarser_df)

    position_structs = (
        f"struct('{name}' AS _name, bigint({rank}) AS _at)"
        for name, rank in positions.items()
    )
    candidates_df = (
        histograms[0]
        .selectExpr("*", f"sum(_count) {over_clause(keys)} AS n")
        .selectExpr("*", f"array({', '.join(position_structs)}) AS _wanted")
    )
    for depth in range(1, len(levels)):
        parent_keys = [*keys, *levels[:depth]]
        located_df = _locate_positions(candidates_df, parent_keys[:-1], parent_keys[-1])
        target_bins_df = located_df.groupBy(*parent_keys).agg(
            *aliased_exprs(_wanted="collect_list(struct(_name, _at))")
        )
        candidates_df = histograms[depth].join(target_bins_df, parent_keys)

    pivot_exprs = {
        name: f"max(if(_name = '{name}', {value}, NULL))" for name in positions
    }
    return (
        _locate_positions(candidates_df, [*keys, *bin_columns], value)
        .groupBy(*keys)
        .agg(*aliased_exprs(**pivot_exprs))
    )


def _locate_positions(
    candidates_df: DataFrame, parent_keys: Sequence[str], level_col: str
) -> DataFrame:
    """Find the ``level_col`` bin containing each ``_wanted`` position, and the rank within it."""
    preceding_count = (
        f"sum(_count) {over_clause(parent_keys, level_col, CUMULATIVE_FRAME)} - _count"
    )
    return (
        candidates_df.selectExpr("*", f"{preceding_count} AS _before")
        .selectExpr("*", "inline(_wanted)")
        .filter("_at - _before BETWEEN 1 AND _count")
        .selectExpr(*parent_keys, level_col, "_name", "_at - _before AS _at")
    )
