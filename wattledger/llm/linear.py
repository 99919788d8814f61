"""Regularised linear models on a bounded, dense training sample, fitted by Newton's method."""

from collections.abc import Callable

import numpy as np

# Maps margins and targets to the per-row loss and its first and second derivatives with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS, _TOLERANCE = 50, 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic_loss(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cross-entropy loss and its derivatives. Targets may be soft labels in [0, 1]."""
    probs = sigmoid(margins)
    return (
        np.logaddexp(0, margins) - targets * margins,
        probs - targets,
        probs * (1 - probs),
    )


def squared_hinge_loss(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivatives. Targets must be 0 or 1."""
    signs = 2.0 * targets - 1
    slack = np.maximum(0, 1 - signs * margins)
    return slack**2, -2 * signs * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray,
    targets: np.ndarray,
    loss: Loss,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the sample-weighted loss plus an L2 ``penalty``."""
    design = np.hstack([features, np.ones((len(features), 1))], dtype=np.float64)
    weights = np.zeros(design.shape[1])

    def compute_cost(coef: np.ndarray) -> float:
        return (
            sample_weight * loss(design @ coef, targets)[0]
        ).sum() + penalty / 2 * coef @ coef

    for _ in range(_MAX_STEPS):
        _, loss_grad, loss_hess = sample_weight * np.array(
            loss(design @ weights, targets)
        )
        gradient = design.T @ loss_grad + penalty * weights
        weighted_design = design[loss_hess > 0]
        weighted_design *= np.sqrt(loss_hess[loss_hess > 0, None])
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(weights)),
            gradient,
        )
        current_cost = compute_cost(weights)
        if gradient @ step <= _TOLERANCE * current_cost:
            break
        while compute_cost(weights - step) > current_cost:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
