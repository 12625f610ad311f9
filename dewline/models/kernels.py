"""Iterative NumPy algorithms, each applied to one small, pre-aggregated group per call."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs within this tolerance are treated as equal, to allow for floating-point error.
_TIE_TOLERANCE = 1e-8


def find_optimal_changepoints(values: np.ndarray, penalty: float) -> list[int]:
    """Return the segment start indices that minimize squared error plus ``penalty`` per segment.

    Ties prefer fewer segments, then earlier changepoints. Uses optimal partitioning with exact
    pruning (PELT; Killick, Fearnhead and Eckley, JASA 2012), run backwards over the series.
    """
    size = len(values)
    if values.var() * size <= penalty:
        return [0]

    prefix_sums = np.concatenate(([0.0], np.cumsum(values)))
    # The sum of squared values is the same for every segmentation, so the cost omits it.
    cost = np.zeros(size + 1)
    num_segments = np.zeros(size + 1, dtype=np.int64)
    next_start = np.zeros(size, dtype=np.int64)

    ends = np.array([size])
    for start in range(size - 1, -1, -1):
        candidate_costs = cost[ends] - (prefix_sums[ends] - prefix_sums[start]) ** 2 / (
            ends - start
        )
        min_cost = candidate_costs.min()
        tied_ends = ends[candidate_costs <= min_cost + _TIE_TOLERANCE]
        end = tied_ends[num_segments[tied_ends].argmin()]
        cost[start], num_segments[start], next_start[start] = (
            min_cost + penalty,
            num_segments[end] + 1,
            end,
        )
        ends = np.concatenate(
            ([start], ends[candidate_costs <= cost[start] + _TIE_TOLERANCE])
        )

    starts = [0]
    while next_start[starts[-1]] < size:
        starts.append(int(next_start[starts[-1]]))
    return starts


def segment_by_level_shift(hourly_means: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Segment one device's hourly means at level shifts, after removing daily seasonality."""
    order = np.argsort(hourly_means["hour"].to_numpy())
    hours = hourly_means["hour"].to_numpy()[order]
    means = hourly_means["mean"].to_numpy()[order]
    _, hour_of_day_idx = np.unique(hours % 24, return_inverse=True)
    residuals = means - _group_means(hour_of_day_idx, means)[hour_of_day_idx]

    starts = np.array(find_optimal_changepoints(residuals, penalty))
    lengths = np.diff(starts, append=len(means))
    return pd.DataFrame(
        {
            "device_mac_addr": hourly_means["device_mac_addr"].iloc[0],
            "first_hour": hours[starts],
            "last_hour": hours[starts + lengths - 1],
            "hour_count": lengths,
            "avg_temperature": np.add.reduceat(means, starts) / lengths,
        }
    )


def fit_site_offsets(hourly_means: pd.DataFrame, iterations: int) -> pd.DataFrame:
    """Fit one site's device offsets by alternating least squares over its shared hours."""
    overlapping = hourly_means[hourly_means.duplicated("hour", keep=False)]
    device_idx, macs = pd.factorize(overlapping["device_mac_addr"])
    hour_idx, _ = pd.factorize(overlapping["hour"])
    means = overlapping["mean"].to_numpy()

    offsets = np.zeros(len(macs))
    for _ in range(iterations):
        levels = _group_means(hour_idx, means - offsets[device_idx])
        offsets = _group_means(device_idx, means - levels[hour_idx])
    return pd.DataFrame(
        {
            "device_mac_addr": macs,
            "site_ref": hourly_means["site_ref"].iloc[0],
            "hours_used": np.bincount(device_idx),
            "temperature_offset": offsets,
        }
    )


def _group_means(group_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_idx, values) / np.bincount(group_idx)
