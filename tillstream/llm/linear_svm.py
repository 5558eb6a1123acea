"""A linear support vector machine for sparse features, with Platt scaling for probability calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: distinct feature indices, their values, and a label of -1 or 1."""

    features: np.ndarray
    values: np.ndarray
    sign: int


def fit_hinge(
    examples: Sequence[Example],
    num_features: int,
    cost: float,
    max_epochs: int = 20,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise half their squared norm plus ``cost`` times the hinge loss.

    Uses dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, ICML 2008): each step solves
    exactly for one example's dual variable. Stops early once no step in an epoch changes a margin by
    ``tolerance`` or more.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    dual_coefs = [0.0] * len(examples)
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_margin_change = 0.0
        for row in rng.permutation(len(examples)).tolist():
            features, values, sign = examples[row]
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            step = (
                min(max(dual_coefs[row] - gradient / hessian_diag[row], 0.0), cost)
                - dual_coefs[row]
            )
            if step:
                dual_coefs[row] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_margin_change = max(
                    max_margin_change, abs(step) * hessian_diag[row]
                )
        if max_margin_change < tolerance:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using Platt scaling with smoothed targets."""
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack((margins, np.ones(len(margins))))
    # The sigmoid's derivative is at most 1/4, so Newton steps with this Hessian bound never overshoot.
    inverse_hessian = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + 1e-3 * np.eye(2)
    )
    coefs = np.zeros(2)
    for _ in range(500):
        coefs -= inverse_hessian @ (
            design_matrix.T @ (sigmoid(design_matrix @ coefs) - targets)
        )
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
