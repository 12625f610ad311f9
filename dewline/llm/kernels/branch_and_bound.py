"""Exact top-k inner product search between two blocks of integer vectors, stored by dimension.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

from operator import mul
from typing import NamedTuple

import numpy as np

from dewline.llm.kernels.arrays import offsets_to_sequence_ids

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_MAX_STRIPE_WIDTH = 1024
# Below this fraction of unpruned pairs, scoring each pair is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 32
# Fraction of the full norm added to each remaining norm to cover floating-point rounding error.
_BOUND_TOLERANCE = 1e-5
_EXACT_DOUBLE_LIMIT = 2.0**52
_LONG_RANGE = -(1 << 63), (1 << 63) - 1


class _Vertical(NamedTuple):
    """Column vectors split into dimension blocks, with the remaining norm after each block."""

    blocks: np.ndarray
    remaining: np.ndarray

    def columns(self, column_slice: slice) -> "_Vertical":
        return self._make(
            [self.blocks[:, :, column_slice], self.remaining[:, column_slice]]
        )


def to_column_matrix(
    values: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build a matrix with one column per vector, zero-padded to whole dimension blocks."""
    num_rows = max(1, -(-dimensions // _DIMENSION_BLOCKS)) * _DIMENSION_BLOCKS
    matrix = np.zeros((num_rows, len(offsets) - 1), np.int64)
    vector_indices = offsets_to_sequence_ids(offsets)
    matrix[np.arange(len(values)) - offsets[vector_indices], vector_indices] = values
    return matrix


def find_top_k_products(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top ``k`` vectors for each query, excluding those with the query's own id.

    The result has three rows: query index, vector index and score. The vectors must be sorted
    by id. They are scanned in that order, so one that only ties with a query's k-th best score
    can also be pruned.
    """
    query_squares = np.square(queries, dtype=float)
    vector_squares = np.square(vectors, dtype=float)
    dimension_order = np.argsort(
        -query_squares.sum(axis=1) * vector_squares.sum(axis=1)
    )
    left = _decompose(queries[dimension_order])
    right = _decompose(vectors[dimension_order])
    query_norms = np.sqrt(query_squares.sum(axis=0))
    vector_norms = np.sqrt(vector_squares.sum(axis=0))

    results = []
    thresholds = np.full(len(query_ids), -np.inf)
    for batch_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        top_k = np.empty((3, 0), np.int64)
        num_scanned = 0
        while num_scanned < len(vector_ids):
            stripe = slice(
                num_scanned,
                num_scanned + min(max(num_scanned, k + 1), _MAX_STRIPE_WIDTH),
            )
            rows, columns, products = _prune_pairs(
                left.columns(query_batch),
                right.columns(stripe),
                thresholds[query_batch],
            )
            rows = rows + batch_start
            columns = columns + num_scanned
            num_scanned = stripe.stop
            maybe_inexact = (
                query_norms[rows] * vector_norms[columns] >= _EXACT_DOUBLE_LIMIT
            )
            scores = np.where(maybe_inexact, 0, products).astype(np.int64)
            for pair in np.flatnonzero(maybe_inexact):
                scores[pair] = _saturating_dot_product(
                    queries[:, rows[pair]], vectors[:, columns[pair]]
                )
            candidates = np.stack([rows, columns, scores])[
                :, query_ids[rows] != vector_ids[columns]
            ]
            top_k, ranks = _keep_top_k(np.hstack([top_k, candidates]), k)
            thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k] + 1.0
        results.append(top_k)
    return np.hstack(results)


def _decompose(matrix: np.ndarray) -> _Vertical:
    blocks = matrix.astype(float).reshape(_DIMENSION_BLOCKS, -1, matrix.shape[1])
    suffix_norms = np.sqrt(np.cumsum(np.square(blocks).sum(axis=1)[::-1], axis=0)[::-1])
    remaining_norms = np.vstack([suffix_norms[1:], np.zeros(matrix.shape[1])])
    return _Vertical(blocks, remaining_norms + _BOUND_TOLERANCE * suffix_norms[0])


def _prune_pairs(
    left: _Vertical, right: _Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pairs that may reach their query's threshold, with their inner products.

    By Cauchy-Schwarz, the unprocessed dimensions add at most the product of the remaining norms.
    """
    columns = np.arange(right.blocks.shape[2])
    sums = np.zeros((len(thresholds), len(columns)))
    for block in range(_DIMENSION_BLOCKS):
        sums += left.blocks[block].T @ right.blocks[block][:, columns]
        remaining_bound = np.outer(
            left.remaining[block], right.remaining[block, columns]
        )
        active = sums + remaining_bound >= thresholds[:, None]
        if not (active_columns := active.any(axis=0)).all():
            columns, sums, active = (
                array.compress(active_columns, -1) for array in (columns, sums, active)
            )
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break

    rows, column_indices = active.nonzero()
    columns, sums = columns[column_indices], sums[rows, column_indices]
    for next_block in range(block + 1, _DIMENSION_BLOCKS):
        sums += (
            left.blocks[next_block][:, rows] * right.blocks[next_block][:, columns]
        ).sum(axis=0)
        remaining_bound = (
            left.remaining[next_block, rows] * right.remaining[next_block, columns]
        )
        active = sums + remaining_bound >= thresholds[rows]
        rows, columns, sums = rows[active], columns[active], sums[active]
    return rows, columns, sums


def _saturating_dot_product(left: np.ndarray, right: np.ndarray) -> int:
    min_long, max_long = _LONG_RANGE
    return min(max(sum(map(mul, left.tolist(), right.tolist())), min_long), max_long)


def _keep_top_k(pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` pairs for each query and their 1-based ranks."""
    pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
    ranks = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) + 1
    return pairs[:, ranks <= k], ranks[ranks <= k]
