"""A binary linear-chain conditional random field (Lafferty et al., 2001).

A label sequence scores ``features @ weights`` at each position labelled true, minus ``switch_cost``
for each label change. With two labels, each message is a scalar: the score margin of true over
false. Computation is vectorized across chains and advances one position at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for the true label and the penalty for a label change."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the best label sequence of each chain by Viterbi decoding. Ties resolve to true."""
        steps = list(_links(offsets))
        margins = features @ np.array(self.weights)
        for indices in steps:
            margins[indices] += _compute_message(
                margins[indices - 1], self.switch_cost, np.maximum
            )
        labels = margins >= 0
        for indices in reversed(steps):
            labels[indices - 1] = (
                margins[indices - 1]
                >= np.where(labels[indices], -1, 1) * self.switch_cost
            )
        return labels

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        precision: float,
    ) -> "ChainModel":
        """Return the MAP estimate for labelled chains, using this model as the prior mean.

        The prior is Gaussian with the given ``precision``. With no chains, the model is unchanged.
        """
        prior_mean = np.array([*self.weights, self.switch_cost])

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = negative_log_likelihood(
                parameters, features, labels, offsets
            )
            delta = parameters - prior_mean
            return loss + precision * delta @ delta / 2, gradient + precision * delta

        *weights, switch_cost = _minimize_bfgs(objective, prior_mean).tolist()
        return ChainModel(tuple(weights), switch_cost)


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. ``parameters`` holds the weights, then the switch cost."""
    scores = features @ parameters[:-1]
    cost = parameters[-1]
    steps = list(_links(offsets))
    forward, backward = scores.copy(), scores.copy()
    for indices in steps:
        forward[indices] += _compute_message(forward[indices - 1], cost, np.logaddexp)
    for indices in reversed(steps):
        backward[indices - 1] += _compute_message(backward[indices], cost, np.logaddexp)

    indices = np.concatenate([np.empty(0, int), *steps])
    alpha = forward[indices - 1]
    beta = backward[indices]
    final_alpha = forward[offsets[1:][np.diff(offsets) > 0] - 1]
    log_partition = (
        np.logaddexp(alpha - cost, 0).sum() + np.logaddexp(final_alpha, 0).sum()
    )
    n_switches = np.count_nonzero(labels[indices] != labels[indices - 1])
    switch_log_odds = np.logaddexp(alpha, beta) - cost - np.logaddexp(alpha + beta, 0)
    gradient = np.append(
        (_sigmoid(forward + backward - scores) - labels) @ features,
        n_switches - _sigmoid(switch_log_odds).sum(),
    )
    return log_partition - scores[labels].sum() + cost * n_switches, gradient


def _links(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of every chain's second element, then third, etc., until all chains end."""
    indices, ends = offsets[:-1] + 1, offsets[1:]
    while (in_bounds := indices < ends).any():
        indices = indices[in_bounds]
        ends = ends[in_bounds]
        yield indices
        indices = indices + 1


def _compute_message(margin: np.ndarray, cost: float, combine: np.ufunc) -> np.ndarray:
    """Propagate the score margin of true over false to the adjacent position."""
    return combine(margin, -cost) - combine(margin - cost, 0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_bfgs(objective: Objective, point: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with backtracking line search."""
    identity = inverse_hessian = np.eye(len(point))
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step < _TOLERANCE:
            break
        step /= max(1, np.abs(step).max())
        while (trial := objective(point + step))[0] > value + gradient @ step / 10:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / (step @ gradient_delta)
        point, (value, gradient) = point + step, trial
    return point
