"""A binary linear-chain conditional random field (CRF) over batches of concatenated chains."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from threadmood.llm.arrays import (
    segment_offsets,
    segment_ids,
    positions_in_segment,
    positions_by_value,
)

_MAX_STEPS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters.

    `features @ weights` is the emission score for label 1, and `transitions[a, b]` is the score
    for label `a` followed by label `b`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return _ChainBatch(chain_lengths).infer(self, features)[1]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, chain_lengths: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularized conditional log likelihood of the 0/1 `labels`."""
    chains = _ChainBatch(chain_lengths)
    transition_counts = np.bincount(
        2 * labels[chains.later - 1] + labels[chains.later], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def unpack(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, marginals, expected_transitions = chains.infer(
            unpack(parameters), features
        )
        expected = np.concatenate([marginals @ features, expected_transitions.ravel()])
        value = (
            log_partition
            - parameters @ observed
            + penalty / 2 * parameters @ parameters
        )
        return value, expected - observed + penalty * parameters

    return unpack(_minimise_lbfgs(loss, np.zeros(len(observed))))


class _ChainBatch:
    def __init__(self, lengths: np.ndarray):
        lengths = lengths[lengths > 0]
        positions = positions_in_segment(lengths)
        self.later = np.flatnonzero(positions)
        self._by_place = positions_by_value(positions)[1:]
        self._chain = segment_ids(lengths)
        self._last = segment_offsets(lengths)[1:] - 1

    def infer(
        self, model: LinearChainCRF, features: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the log partition, marginals and expected transition counts by forward-backward."""
        emissions = np.column_stack([np.zeros(len(features)), features @ model.weights])
        transitions = model.transitions
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in self._by_place:
            before = forward[indices - 1]
            forward[indices] += np.logaddexp(
                before[:, :1] + transitions[0], before[:, 1:] + transitions[1]
            )
        for indices in reversed(self._by_place):
            after = emissions[indices] + backward[indices]
            backward[indices - 1] = np.logaddexp(
                after[:, :1] + transitions.T[0], after[:, 1:] + transitions.T[1]
            )

        log_partitions = np.logaddexp(*forward[self._last].T)
        backward -= log_partitions[self._chain, None]
        before = forward[self.later - 1]
        after = (emissions + backward)[self.later]
        expected_transitions = np.exp(
            before[:, :, None] + transitions + after[:, None, :]
        ).sum(axis=0)
        return (
            log_partitions.sum(),
            np.exp(np.minimum((forward + backward)[:, 1], 0)),
            expected_transitions,
        )


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    `loss` must return both its value and its gradient.
    """
    value, gradient = loss(x)
    history = deque(maxlen=20)
    for _ in range(_MAX_STEPS):
        step = -_precondition(gradient, history)
        while (trial := loss(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        x, improvement = x + step, value - trial[0]
        if improvement <= _TOLERANCE * value:
            break
        history.append((step, trial[1] - gradient))
        value, gradient = trial
    return x


def _precondition(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
