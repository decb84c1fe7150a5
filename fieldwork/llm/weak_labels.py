"""Weak supervision: what many noisy voters say, turned into probabilities and a linear classifier.

Works on vote patterns with their numbers of cases, so its cost depends on the
voters and not on the corpus.
"""

from __future__ import annotations

import numpy as np


class LabelModel:
    """A generative model of voters that say yes (1), no (-1) or nothing (0).

    Expectation-maximisation estimates how often each voter speaks up in each
    class.  Voters that agree more often than their class explains are
    correlated; each counts only as the share of independent evidence it adds.
    Saying nothing is no evidence, as many voters only know some of the cases;
    a constant keeps the share of positive cases at that of the first guess.
    """

    def __init__(self, rounds: int = 50, smoothing: float = 1.0):
        self.rounds, self.smoothing = rounds, smoothing

    def fit(self, votes: np.ndarray, cases: np.ndarray, start: np.ndarray) -> "LabelModel":
        """``start``: first guess of each pattern's probability."""
        votes, cases, yes = np.asarray(votes), np.asarray(cases, float), np.clip(np.asarray(start, float), 0.01, 0.99)
        said = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
        # whole cases only: a class with traces of the other would seem to relate all voters
        self.share = self._independent_share(votes, np.stack([cases * (yes < 0.5), cases * (yes >= 0.5)]))
        expected = cases @ yes / max(cases.sum(), 1e-9)
        for _ in range(self.rounds):
            mass = np.stack([cases * (1 - yes), cases * yes])
            counts = np.einsum("cp,vpj->cvj", mass, said) + self.smoothing
            self.rates = counts / counts.sum(1, keepdims=True)
            low, high = -30.0, 30.0
            for _ in range(40):
                self.constant = (low + high) / 2
                yes = self.probability(votes)
                low, high = (low, self.constant) if cases @ yes > expected * cases.sum() else (self.constant, high)
        return self

    def _independent_share(self, votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
        related = np.zeros((votes.shape[1],) * 2)
        for weight in mass:
            weight = weight / max(weight.sum(), 1e-9)
            centred = votes - weight @ votes
            cov = (centred * weight[:, None]).T @ centred
            spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
            related = np.maximum(related, cov / np.outer(spread, spread))
        self.correlations = np.clip(related, 0, 1)
        np.fill_diagonal(self.correlations, 0)
        return 1 / (1 + np.where(self.correlations > 0.3, self.correlations, 0).sum(1))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        logs = np.log(self.rates[1]) - np.log(self.rates[0])
        logs[1] = 0
        evidence = np.take_along_axis(logs, np.asarray(votes, np.int64) + 1, 0) * self.share
        return 1 / (1 + np.exp(-np.clip(self.constant + evidence.sum(1), -30, 30)))


def fit_linear(features: np.ndarray, target: np.ndarray, cases: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the constant."""
    x = np.column_stack([np.asarray(features, float), np.ones(len(features))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (cases * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge, x.T @ (cases * (target - p)) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def linear_score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.asarray(features, float) @ weights[:-1] + weights[-1], -30, 30)))
