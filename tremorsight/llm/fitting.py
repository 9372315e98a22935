"""Numerical helpers shared by the small models."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_STEPS = 5000


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute element-wise binary cross-entropy from logits and targets in [0, 1]."""
    return np.logaddexp(0, logits) - targets * logits


def minimise(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-8
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS.

    Stops when the relative improvement is within ``tolerance``, and logs a warning if it hits the step limit first.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return x
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, x, (value, gradient) = value - trial[0], x + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            return x
    log.warning("The fit was still improving after %d steps", _MAX_STEPS)
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
