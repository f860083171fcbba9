"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, algorithms 7.5, 3.5 and 3.6).

The constants match MLlib's, so an iteration limit means the same in both implementations.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from deedwright.operators.softmax import apply_inverse_hessian

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_ITERATIONS = 10
_LOSS_WINDOW = 20
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE = 0.9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective,
    point: np.ndarray,
    iteration_limits: Sequence[int],
    tolerance: float,
) -> list[tuple[np.ndarray, list[float]]]:
    """Minimise ``objective`` and return the final point and loss history for each iteration limit.

    Each history holds the initial loss and the loss after every iteration. The steps do not depend
    on the limit, so a single run to the largest limit gives the results for all of them.
    """
    loss, gradient = objective(point)
    losses = [float(loss)]
    history = deque(maxlen=_HISTORY_SIZE)
    final_points = dict.fromkeys(iteration_limits, point)
    while len(losses) <= max(iteration_limits) and not _has_converged(
        losses, gradient, tolerance
    ):
        direction = -apply_inverse_hessian(gradient, np.ones_like(gradient), history)
        start = _LineSearchPoint(
            0.0, losses[-1], (gradient * direction).sum(), gradient
        )
        step = 1 / np.linalg.norm(direction) if len(losses) == 1 else 1.0
        accepted = _line_search(objective, point, direction, start, step)
        if accepted:
            delta = accepted.step * direction
            history.append((delta, accepted.gradient - gradient))
            point, gradient = point + delta, accepted.gradient
            final_points |= {
                limit: point for limit in iteration_limits if limit >= len(losses)
            }
            losses.append(float(accepted.loss))
        elif history:
            history.clear()
        else:
            break
    return [(final_points[limit], losses[: limit + 1]) for limit in iteration_limits]


def _has_converged(losses: list[float], gradient: np.ndarray, tolerance: float) -> bool:
    improvement = max(losses[-_LOSS_WINDOW:]) - losses[-1]
    has_plateaued = len(losses) > _LOSS_WINDOW and improvement <= tolerance * losses[0]
    return has_plateaued or np.linalg.norm(gradient) <= max(
        tolerance * losses[-1], 1e-8
    )


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Return a step that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate(step: float) -> _LineSearchPoint:
        loss, gradient = objective(point + step * direction)
        return _LineSearchPoint(step, loss, (gradient * direction).sum(), gradient)

    def has_insufficient_decrease(
        trial: _LineSearchPoint, low: _LineSearchPoint
    ) -> bool:
        armijo_bound = start.loss + _SUFFICIENT_DECREASE * trial.step * start.slope
        return trial.loss > armijo_bound or trial.loss >= low.loss

    def satisfies_curvature(trial: _LineSearchPoint) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(start.slope)

    def zoom(low: _LineSearchPoint, high: _LineSearchPoint) -> _LineSearchPoint | None:
        for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
            trial = evaluate(
                _cubic_minimum(*sorted((low, high), key=lambda bound: bound.step))
            )
            if has_insufficient_decrease(trial, low):
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.step - low.step) >= 0 else high
                )
        return None

    if not start.slope < 0:
        return None
    low = start
    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        trial = evaluate(step)
        if not np.isfinite(trial.loss):
            step /= 2
        elif has_insufficient_decrease(trial, low):
            return zoom(low, trial)
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, low)
        else:
            low, step = trial, 1.5 * step
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimises the cubic interpolant, clipped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction, 0.1, 0.9)
