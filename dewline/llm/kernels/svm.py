"""Linear SVM for sparse rows, with Platt scaling to convert margins to probabilities.

Based on Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008), and
Platt, "Probabilistic Outputs for Support Vector Machines" (1999).
"""

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 200
_TOLERANCE = 0.05
_NEWTON_STEPS = 100


def fit_linear_svm(
    rows: Sequence[SparseRow], labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Fit weights that minimize ``|w|² / 2 + cost * hinge loss`` by dual coordinate descent.

    Each row holds distinct column indices and their values, which must not all be zero. Rows whose
    multiplier is stuck at a bound leave the active set until the rest converge (shrinking).
    """
    weights = np.zeros(n_features, np.float32)
    multipliers = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(_MAX_EPOCHS):
        next_active, max_violation = [], 0.0
        for row in rng.permutation(active).tolist():
            (columns, values), old_multiplier = rows[row], multipliers[row]
            row_weights = weights.take(columns)
            gradient = signs[row] * float(row_weights @ values) - 1
            if (old_multiplier == 0 and gradient >= 0) or (
                old_multiplier == cost and gradient <= 0
            ):
                continue
            multipliers[row] = min(
                max(old_multiplier - gradient / squared_norms[row], 0.0), cost
            )
            weights.put(
                columns,
                row_weights + (multipliers[row] - old_multiplier) * signs[row] * values,
            )
            next_active.append(row)
            max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE and len(active) == len(rows):
            break
        active = range(len(rows)) if max_violation < _TOLERANCE else next_active
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to positive-class probability."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
