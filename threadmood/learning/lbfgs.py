"""L-BFGS optimizer that matches MLlib's steps but lets the caller evaluate the objective.

The optimizer is a generator that yields points and receives the loss and gradient at each, so
several optimizers can share a single pass over the data.
"""

import math
from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np

Evaluation = tuple[float, np.ndarray]

_HISTORY = 10
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE, _CURVATURE = 1e-4, 0.9
_GRADIENT_TOLERANCE = 1e-8


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float


def minimize(
    point: np.ndarray,
    max_iterations: int,
    tolerance: float,
    history_dtype: type = np.float64,
) -> Generator[np.ndarray, Evaluation, np.ndarray]:
    """Run L-BFGS from `point` and return the final iterate, storing history as `history_dtype`."""
    loss, gradient = yield point
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    iterations = 0
    while iterations < max_iterations:
        gradient_norm = math.sqrt(dot(gradient, gradient))
        if gradient_norm <= max(tolerance * abs(loss), _GRADIENT_TOLERANCE):
            break
        step = 1.0 if iterations else 1 / gradient_norm
        result = yield from _line_search(
            point, loss, gradient, _compute_search_direction(gradient, history), step
        )
        if result:
            new_point, loss, new_gradient = result
            history.append(
                (
                    (new_point - point).astype(history_dtype),
                    (new_gradient - gradient).astype(history_dtype),
                )
            )
            point = new_point
            gradient = new_gradient
            iterations = iterations + 1
        elif history:
            history.clear()
        else:
            break
    return point


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Return the dot product, accumulated in float64 on a single thread."""
    return float(np.einsum("i,i", left, right, dtype=np.float64))


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(dot(point_delta, direction) / dot(point_delta, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        point_delta, grad_delta = history[-1]
        direction *= dot(point_delta, grad_delta) / dot(grad_delta, grad_delta)
    for point_delta, grad_delta in history:
        direction += (
            alphas.pop() - dot(grad_delta, direction) / dot(point_delta, grad_delta)
        ) * point_delta
    return direction


def _line_search(
    start: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
    step: float,
) -> Generator[np.ndarray, Evaluation, tuple[np.ndarray, float, np.ndarray] | None]:
    """Return a point that meets the strong Wolfe conditions, with its loss and gradient."""
    initial = low = _LineSearchPoint(0.0, loss, dot(gradient, direction))
    high = None
    for _ in range(_MAX_LINE_SEARCH_STEPS if initial.slope < 0 else 0):
        point = start + step * direction
        loss, gradient = yield point
        trial = _LineSearchPoint(step, loss, dot(gradient, direction))
        if (
            loss > initial.loss + _SUFFICIENT_DECREASE * step * initial.slope
            or loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(initial.slope):
            return point, loss, gradient
        else:
            if trial.slope * (high.step - low.step if high else 1) >= 0:
                high = low
            low = trial
        if high and high.step == low.step:
            break
        step = _cubic_interpolate(*sorted([low, high])) if high else 1.5 * step
    return None


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant, clamped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.step - width * min(max(fraction, 0.1), 0.9)
