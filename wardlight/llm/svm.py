"""Linear support vector machines for size-bounded samples, and probability calibration of their margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A feature vector as (indices, values), where the indices are an array or a slice.
Vector = tuple[np.ndarray | slice, np.ndarray]

_MAX_EPOCHS = 200
_FULL_PASS_INTERVAL = 10
_TOLERANCE = 0.05


def fit_svm(
    samples: Sequence[Vector], labels: Sequence[int], width: int, cost: float
) -> np.ndarray:
    """Return the weights that minimise `0.5 * ||w||^2 + cost * sum(hinge losses)` for labels of +1 or -1.

    Uses dual coordinate descent (Hsieh et al., 2008). Most epochs visit only the support vectors.
    No intercept is fitted unless the samples include a constant feature.
    """
    weights = np.zeros(width)
    duals = np.zeros(len(samples))
    squared_norms = [
        float(np.square(values, dtype=float).sum()) or 1.0 for _, values in samples
    ]
    shuffle = np.random.default_rng(0).permutation
    for epoch in range(_MAX_EPOCHS):
        is_full_pass = epoch % _FULL_PASS_INTERVAL == 0
        max_violation = 0.0
        for i in shuffle(
            len(samples) if is_full_pass else np.flatnonzero(duals)
        ).tolist():
            indices, values = samples[i]
            gradient = labels[i] * float(weights[indices] @ values) - 1
            step = (
                min(max(duals[i] - gradient / squared_norms[i], 0.0), cost) - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(gradient))
        if is_full_pass and max_violation < _TOLERANCE:
            break
    return weights


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _smoothed_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which keep the fitted weights finite when the classes are separable."""
    num_positive = (labels > 0).sum()
    num_negative = (labels < 0).sum()
    return np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )


def fit_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Use bisection to find the slope in [1, 64] for which `sigmoid(slope * margin)` best fits the +1/-1 labels."""
    targets = _smoothed_targets(labels)
    low = 1.0
    high = 64.0
    for _ in range(30):
        slope = (low + high) / 2
        low, high = (
            (low, slope)
            if (sigmoid(slope * margins) - targets) @ margins > 0
            else (slope, high)
        )
    return low


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Fit logistic regression weights for a few features and +1/-1 labels, with a ridge penalty per feature.

    Each step uses an upper bound on the Hessian of the loss, so it cannot overshoot.
    """
    targets = _smoothed_targets(labels)
    weights = np.zeros(features.shape[1])
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.diag(penalties))
    for _ in range(2000):
        weights += inverse_hessian @ (
            features.T @ (targets - sigmoid(features @ weights)) - weights * penalties
        )
    return weights
