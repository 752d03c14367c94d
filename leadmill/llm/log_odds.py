"""Estimate per-token class log-odds from counts, using a mixture of two Dirichlet priors.

Most tokens are neutral: their occurrences follow the overall class distribution. A few are marked,
meaning they occur almost only in the positive class. A single prior would either overfit rare
tokens that appear in that class by chance or over-smooth the marked ones. The mixture weights both
components by their posterior, and the proportion of marked tokens is estimated from the counts.
"""

from math import lgamma
from typing import NamedTuple

import numpy as np

# Prior increase in the log-odds of the positive class for a marked token, in nats.
MARKED_LOG_ODDS = 4.0
MARKED_CONCENTRATION = 10.0

# The more topics and near-duplicates make tokens co-occur, the weaker the neutral prior should be.
_NEUTRAL_CONCENTRATIONS = (10.0, 30.0, 100.0, 300.0, 1000.0)
_MAX_ITERATIONS = 100
_MIN_PROPORTION = 1e-9


class DirichletMixture(NamedTuple):
    """A mixture of a neutral and a marked prior.

    `base` is the positive class's share of all counts, and `marked` is the share of marked tokens.
    """

    base: float
    neutral_strength: float
    marked: float

    @classmethod
    def fit(cls, positive: np.ndarray, negative: np.ndarray, n_tokens: np.ndarray):
        """Fit the most likely mixture by EM, where `n_tokens[i]` tokens have the i-th count pair."""
        base_rate = (n_tokens @ positive + 1) / (n_tokens @ (positive + negative) + 2)
        candidates = []
        for concentration in _NEUTRAL_CONCENTRATIONS:
            mixture = cls(base_rate, concentration, 0.01)
            marked_loglik, neutral_loglik = mixture._likelihoods(positive, negative)
            for _ in range(_MAX_ITERATIONS):
                responsibilities = sigmoid(
                    marked_loglik - neutral_loglik + logit(mixture.marked)
                )
                mixture = mixture._replace(
                    marked=(n_tokens @ responsibilities + 1) / (n_tokens.sum() + 2)
                )
            mixture_loglik = np.logaddexp(
                marked_loglik + np.log(mixture.marked),
                neutral_loglik + np.log1p(-mixture.marked),
            )
            candidates.append((n_tokens @ mixture_loglik, mixture))
        return max(candidates)[1]

    def log_odds(self, positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
        """Return each token's posterior positive-class log-odds relative to `base`, in nats."""
        (positive, negative), inverse = np.unique(
            [positive, negative], axis=1, return_inverse=True
        )
        marked_loglik, neutral_loglik = self._likelihoods(positive, negative)
        p_marked = sigmoid(marked_loglik - neutral_loglik + logit(self.marked))
        marked_prior, _ = self._priors()
        posterior_mean = (positive + marked_prior[0]) / (
            positive + negative + marked_prior.sum()
        )
        return (
            logit(p_marked * posterior_mean + (1 - p_marked) * self.base)
            - logit(self.base)
        )[inverse]

    def _priors(self) -> tuple[np.ndarray, np.ndarray]:
        marked_mean = sigmoid(logit(self.base) + MARKED_LOG_ODDS)
        return (
            MARKED_CONCENTRATION * np.array([marked_mean, 1 - marked_mean]),
            self.neutral_strength * np.array([self.base, 1 - self.base]),
        )

    def _likelihoods(
        self, positive: np.ndarray, negative: np.ndarray
    ) -> list[np.ndarray]:
        return [
            _log_rising_factorial(alpha, positive)
            + _log_rising_factorial(beta, negative)
            - _log_rising_factorial(alpha + beta, positive + negative)
            for alpha, beta in self._priors()
        ]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, _MIN_PROPORTION, 1 - _MIN_PROPORTION)
    return np.log(p) - np.log1p(-p)


def _log_rising_factorial(start: float, counts: np.ndarray) -> np.ndarray:
    return np.fromiter(map(lgamma, start + counts), float, len(counts)) - lgamma(start)
