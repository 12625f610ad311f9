"""Split sequences into fragments so that equal windows get equal anchors.

A window's anchor is its minimizer, the smallest hash among its n-grams (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison", 2004). Adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from dewline.llm.kernels.arrays import find_run_starts
from dewline.llm.kernels.hashing import compute_rolling_hashes, mix64

MAX_WINDOW = 30_000

# Number of windows processed at a time, chosen to keep the arrays in the CPU cache.
_CHUNK_SIZE = 15_000
_POSITION_MASK = np.uint64(0xFFFF)
_PERIODIC_RUN_LENGTH = 256


class Fragments(NamedTuple):
    """Runs of consecutive windows within a sequence that share the same anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    """Number of positions in the fragment selected as its anchor; exceeds 1 in periodic text."""


def split_into_fragments(
    symbols: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Fragments:
    """Assign each window that lies within one sequence to exactly one fragment."""
    has_window = np.diff(offsets) >= window
    sequence_starts = offsets[:-1][has_window]
    start_limits = offsets[1:][has_window] - window + 1
    if not len(sequence_starts):
        return Fragments(
            sequence_starts,
            sequence_starts,
            sequence_starts.astype(np.uint64),
            sequence_starts,
        )
    change_points, anchors = _select_minimizers(symbols, window, ngram_size)

    boundaries = np.sort(np.concatenate([change_points, sequence_starts, start_limits]))
    starts = boundaries[:-1]
    windows = np.diff(boundaries)
    sequence_ids = np.searchsorted(sequence_starts, starts, "right") - 1
    valid = (windows > 0) & (sequence_ids >= 0) & (starts < start_limits[sequence_ids])
    starts = starts[valid]
    windows = windows[valid]
    sequence_ids = sequence_ids[valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    run_starts = find_run_starts(
        anchors,
        sequence_ids,
        (starts - sequence_starts[sequence_ids]) // _PERIODIC_RUN_LENGTH,
    )
    anchor_counts = np.diff(run_starts, append=len(starts))
    return Fragments(
        starts[run_starts],
        np.add.reduceat(windows, run_starts),
        mix64(anchors[run_starts]),
        anchor_counts,
    )


def _select_minimizers(
    symbols: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the minimizer position changes, and their minimizer hashes."""
    results = []
    for start in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        hashes = compute_rolling_hashes(
            symbols[start : start + _CHUNK_SIZE + window - 1], ngram_size
        )
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed_keys, window - ngram_size + 1)
        change_points = find_run_starts(minima)
        positions = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        results.append((start + change_points, start + positions, hashes[positions]))
    change_points, positions, anchors = map(np.concatenate, zip(*results))
    run_starts = find_run_starts(positions)
    return change_points[run_starts], anchors[run_starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
