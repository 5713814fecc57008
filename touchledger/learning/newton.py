"""Damped Newton optimiser for models with few parameters. The caller aggregates the loss over users."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_EVALUATIONS = 200


class Loss(NamedTuple):
    """A loss value with its gradient and a positive definite approximation of its Hessian."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def penalised(self, offsets: np.ndarray, strengths: np.ndarray) -> Loss:
        """Return the loss plus the L2 penalty ``sum(strengths * offsets**2) / 2`` on offsets from the prior mean."""
        l2_grad = strengths * offsets
        return Loss(
            self.value + l2_grad @ offsets / 2,
            self.gradient + l2_grad,
            self.curvature + np.diag(strengths),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic function."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def log_loss(
    log_odds: np.ndarray,
    jacobian: np.ndarray,
    users: np.ndarray,
    converters: np.ndarray,
) -> Loss:
    """Sum the log loss over groups of users with identical features. ``jacobian`` is d(log odds) / d(parameters)."""
    prob = sigmoid(log_odds)
    value = users @ np.logaddexp(0.0, log_odds) - converters @ log_odds
    return Loss(
        value,
        jacobian.T @ (users * prob - converters),
        (jacobian.T * (users * prob * (1 - prob))) @ jacobian,
    )


def minimise(
    loss_fn: Callable[[np.ndarray], Loss], initial_params: np.ndarray, min_gain: float
) -> tuple[np.ndarray, Loss]:
    """Iterate until the predicted gain is below ``min_gain``. Return the parameters and the loss before the last step."""
    parameters = initial_params
    loss = loss_fn(initial_params)
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        step = -step_size * np.linalg.solve(loss.curvature, loss.gradient)
        if -loss.gradient @ step < min_gain:
            return parameters + step, loss
        trial_loss = loss_fn(parameters + step)
        if trial_loss.value < loss.value:
            parameters = parameters + step
            loss = trial_loss
            step_size = min(2 * step_size, 1.0)
        else:
            step_size /= 2
    raise RuntimeError("The fit did not converge.")
