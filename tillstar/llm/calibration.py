"""Calibrate raw model scores to probabilities with a small logistic regression."""

from collections.abc import Sequence

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> list[float]:
    """Fit a logistic regression and return the intercept and one weight per feature column.

    A unit-variance Gaussian prior with mean ``prior`` keeps the fit well defined when the input is
    empty or has only one class.
    """
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(len(prior))
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - labels) + weights - prior
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights.tolist()


def logistic_sql(weights: Sequence[float], feature_exprs: Sequence[str]) -> str:
    """Build SQL for the probability predicted by ``fit_logistic`` weights on ``feature_exprs``."""
    terms = (
        f"{weight!r}D * ({expr})"
        for weight, expr in zip(weights, ["1", *feature_exprs])
    )
    return f"(1 / (1 + exp(-({' + '.join(terms)}))))"
