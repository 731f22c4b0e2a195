"""A binary linear-chain conditional random field (CRF), after Lafferty, McCallum and Pereira (2001).

A tag sequence's score is the sum of its positive tokens' emissions, plus ``coupling`` for each adjacent positive
pair. Sequences are concatenated into one flat array, and ``is_start`` flags the first token of each.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip log-odds here: larger values are effectively certain, and products of their odds would overflow a double.
_MAX_LOG_ODDS = 30
_TOLERANCE = 1e-5
# The L2 penalty on the bias and the coupling.
_CHAIN_PENALTY = 0.03


class CRFWeights(NamedTuple):
    """CRF parameters. A token's emission score is ``bias`` plus the weights of its ``features``."""

    features: np.ndarray
    bias: float
    coupling: float


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all t, where ``a[0]`` and ``c[0]`` are 0.

    These maps are closed under composition, so composing pairs halves the chain and avoids a per-token Python loop.
    """
    values = b.copy()
    if len(b) > 1:
        first = slice(0, len(b) - 1, 2)
        second = slice(1, None, 2)
        rest = slice(2, None, 2)
        scale = 1 / (c[second] * b[first] + 1)
        values[second] = _scan_mobius_maps(
            (a[second] * a[first] + b[second] * c[first]) * scale,
            (a[second] * b[first] + b[second]) * scale,
            (c[second] * a[first] + c[first]) * scale,
        )
        previous = values[1:-1:2]
        values[rest] = (a[rest] * previous + b[rest]) / (c[rest] * previous + 1)
    return values


def _to_odds(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


class ForwardBackward:
    """The forward-backward algorithm. Each message is stored as the odds that its token is positive."""

    def __init__(self, emissions: np.ndarray, coupling: float, is_start: np.ndarray):
        self._own = _to_odds(emissions)
        self._link = _to_odds(coupling)
        self._continues = ~is_start
        self._beyond_certain = np.maximum(emissions - _MAX_LOG_ODDS, 0).sum()
        self._forward = self._messages(self._own, self._continues)
        self._backward = self._messages(
            self._own[::-1], np.roll(self._continues, -1)[::-1]
        )[::-1]

    def _messages(
        self, emission_odds: np.ndarray, has_previous: np.ndarray
    ) -> np.ndarray:
        return _scan_mobius_maps(
            emission_odds * self._link * has_previous,
            emission_odds,
            has_previous.astype(float),
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is positive."""
        odds = self._forward * self._backward / self._own
        return odds / (1 + odds)

    def log_partition(self) -> float:
        """Return the log of the total weight of all tag sequences."""
        return np.log1p(self._forward).sum() + self._beyond_certain

    def expected_pairs(self) -> float:
        """Return the expected number of adjacent pairs of positive tokens."""
        left = self._forward[:-1]
        right = self._backward[1:]
        pair_weight = left * right * self._link
        return (pair_weight / (1 + left + right + pair_weight))[
            self._continues[1:]
        ].sum()


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective that returns its value and gradient."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        # Halve the step until the Armijo condition holds or the expected decrease is lost in rounding error.
        while (expected_decrease := -gradient @ direction) > _TOLERANCE * max(value, 1):
            if (trial := objective(params + direction))[
                0
            ] <= value - _TOLERANCE * expected_decrease:
                break
            direction /= 2
        else:
            return params
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


def fit(
    tokens: np.ndarray,
    features: np.ndarray,
    tags: np.ndarray,
    is_start: np.ndarray,
    penalty: float,
    max_iter: int = 40,
) -> CRFWeights:
    """Fit CRF weights to ``tags`` by penalised maximum likelihood. Token ``tokens[i]`` has feature ``features[i]``.

    Each feature's L2 ``penalty`` is divided by the number of positive tokens that have it. This favours a shared
    stem over the individual words containing it, so the model generalises to unseen words.
    """
    num_features = features.max(initial=-1) + 1
    positive_pairs = (tags[1:] & tags[:-1] & ~is_start[1:]).sum()
    # Regularise the bias towards the base rate of positive tokens, and all other weights towards zero.
    prior = np.append(
        np.zeros(num_features), [np.log((tags.sum() + 1) / ((~tags).sum() + 1000)), 0]
    )
    penalties = np.append(
        penalty / np.maximum(np.bincount(features, tags[tokens], num_features), 1),
        [_CHAIN_PENALTY] * 2,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        if abs(params[-1]) > _MAX_LOG_ODDS / 3:
            # With a coupling this large, a token's two neighbours could outweigh a clipped emission.
            return np.inf, params
        emissions = params[-2] + np.bincount(tokens, params[features], len(tags))
        chain = ForwardBackward(emissions, params[-1], is_start)
        residuals = chain.marginals() - tags
        deviation = params - prior
        loss = (
            chain.log_partition() - emissions[tags].sum() - params[-1] * positive_pairs
        )
        feature_gradient = np.bincount(features, residuals[tokens], num_features)
        gradient = np.append(
            feature_gradient, [residuals.sum(), chain.expected_pairs() - positive_pairs]
        )
        return (
            loss + penalties * deviation @ deviation / 2,
            gradient + penalties * deviation,
        )

    weights = _minimise_lbfgs(objective, prior, max_iter)
    return CRFWeights(weights[:-2], float(weights[-2]), float(weights[-1]))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + _to_odds(-log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 100
) -> np.ndarray:
    """Fit the weights of an L2-regularised logistic regression, which is a CRF without transitions."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        loss = np.logaddexp(0, log_odds).sum() - log_odds[labels].sum()
        return (
            loss + penalty * params @ params / 2,
            (logistic(log_odds) - labels) @ features + penalty * params,
        )

    return _minimise_lbfgs(objective, np.zeros(features.shape[1]), max_iter)
