"""Laplace approximation update for online learning, run within a task on one shard of a batch."""

from collections.abc import Callable

import numpy as np

# In log-odds. A weight's standard deviation under the initial prior is twenty times this value.
TOLERANCE = 0.02
_MAX_STEPS = 200
_UNCHECKED_STEPS = 40
_MAX_PASSES = 200
_MAX_STEP_SIZE = 1.0


def fit_posterior(
    coo_indices: tuple[np.ndarray, np.ndarray],
    n_examples: np.ndarray,
    n_ones: np.ndarray,
    prior_mean: np.ndarray,
    prior_precision: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP weights, to within about `TOLERANCE`, and their posterior precisions.

    `coo_indices` holds the row and column indices of the sparse bag-by-term presence matrix. Each
    bag represents `n_examples` examples, of which `n_ones` have label 1. `prior_mean` and
    `prior_precision` define each term's Gaussian prior.
    """
    bag_indices, term_indices = coo_indices

    def sum_per_bag(term_values: np.ndarray) -> np.ndarray:
        return np.bincount(bag_indices, term_values[term_indices], len(n_examples))

    def sum_per_term(bag_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_indices, bag_values[bag_indices], len(prior_mean))

    def objective(candidate: np.ndarray) -> float:
        log_odds = sum_per_bag(candidate)
        loss = n_examples @ np.logaddexp(0, log_odds) - n_ones @ log_odds
        return loss + prior_precision @ (candidate - prior_mean) ** 2 / 2

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return sum_per_term(curvature * sum_per_bag(vector)) + prior_precision * vector

    weights = prior_mean
    for iteration in range(_MAX_STEPS):
        p = np.exp(-np.logaddexp(0, -sum_per_bag(weights)))
        curvature = n_examples * p * (1 - p)
        hessian_diag = sum_per_term(curvature) + prior_precision
        neg_gradient = sum_per_term(n_ones - n_examples * p) - prior_precision * (
            weights - prior_mean
        )
        step = _conjugate_gradients(hessian_vector_product, hessian_diag, neg_gradient)
        step_size = 1 / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        if iteration >= _UNCHECKED_STEPS:
            # Fall back to a backtracking line search: small weight changes add up in long texts,
            # so full steps can oscillate indefinitely.
            current_loss = objective(weights)
            while objective(weights + step_size * step) > current_loss:
                step_size /= 2
        weights = weights + step_size * step
        # Convergence is quadratic near the optimum: the error is about the squared step size.
        if step_size == 1 and np.abs(step).max() ** 2 <= TOLERANCE:
            return weights, hessian_diag
    raise ArithmeticError("the update of a classifier did not converge")


def _conjugate_gradients(
    hessian_vector_product: Callable[[np.ndarray], np.ndarray],
    hessian_diag: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    step = np.zeros(len(residual))
    direction = residual / hessian_diag
    for _ in range(_MAX_PASSES):
        if np.abs(residual / hessian_diag).max() <= TOLERANCE:
            break
        rho = residual @ (residual / hessian_diag)
        hvp = hessian_vector_product(direction)
        alpha = rho / (direction @ hvp)
        step = step + alpha * direction
        residual = residual - alpha * hvp
        direction = (
            residual / hessian_diag
            + residual @ (residual / hessian_diag) / rho * direction
        )
    return step
