"""Linear chains of two labels: marginals by the forward-backward algorithm, and gradients to learn from labelled chains."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass
class Chains:
    """Chains one after another: a row of features for each place, and each chain's length, of one or more."""

    features: np.ndarray
    lengths: np.ndarray

    def marginals(self, weights: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The probability of label 1 at each place, each chain's log partition sum, and its expected stays (in 0, in 1).

        ``weights`` score label 1 against label 0 at a place; ``stay`` rewards two neighbours that both have label 0, or 1.
        """
        order = np.argsort(-self.lengths, kind="stable")
        starts = (np.cumsum(self.lengths) - self.lengths)[order]
        lengths = self.lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))  # chains that are longer than each place
        own = np.zeros((len(self.features), 2))
        own[:, 1] = self.features @ weights
        pair = np.diag(stay)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, len(going)):
            at = starts[: going[t]] + t
            ahead[at] += np.logaddexp(ahead[at - 1, 0, None] + pair[0], ahead[at - 1, 1, None] + pair[1])
        total = np.logaddexp.reduce(ahead[starts + lengths - 1], axis=1)
        stays = np.zeros((len(lengths), 2))
        for t in range(len(going) - 1, 0, -1):
            at = starts[: going[t]] + t
            after = own[at] + behind[at]
            behind[at - 1] = np.logaddexp(after[:, 0, None] + pair[:, 0], after[:, 1, None] + pair[:, 1])
            stays[: going[t]] += np.exp(ahead[at - 1] + stay + after - total[: going[t], None])
        back = np.argsort(order)
        total, stays = total[back], stays[back]
        good = np.exp(ahead[:, 1] + behind[:, 1] - np.repeat(total, self.lengths))
        return good, total, stays

    def loss(self, labels: np.ndarray, weights: np.ndarray, stay: np.ndarray) -> tuple[float, np.ndarray]:
        """The negative log likelihood of chains that have one label throughout, and its gradient by weights and stay.

        A chain's part is divided by its length, so that each counts the same.
        """
        good, total, stays = self.marginals(weights, stay)
        share, wanted = 1 / self.lengths, np.repeat(labels, self.lengths)
        truth = np.add.reduceat((self.features @ weights) * wanted, np.cumsum(self.lengths) - self.lengths)
        seen = np.stack([1 - labels, labels], 1) * (self.lengths - 1)[:, None]
        by_weight = ((good - wanted) * np.repeat(share, self.lengths)) @ self.features
        return float(((total - truth - seen @ stay) * share).sum()), np.r_[by_weight, ((stays - seen) * share[:, None]).sum(0)]


def minimum(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int) -> np.ndarray:
    """Where a smooth ``function`` (value and gradient) is least, by at most ``steps`` quasi-Newton steps."""
    x, inverse = start, np.eye(len(start))
    value, slope = function(x)
    for _ in range(steps):
        way, size = -inverse @ slope, 1.0
        while True:
            new_value, new_slope = function(x + size * way)
            if new_value <= value + 1e-4 * size * (slope @ way):
                break
            size /= 4
            if size < 1e-6:
                return x
        step, turn = size * way, new_slope - slope
        done = value - new_value < 1e-6 * max(abs(value), 1e-9)
        x, value, slope = x + step, new_value, new_slope
        if done:
            break
        if (curve := step @ turn) > 1e-12:
            left = np.eye(len(x)) - np.outer(step, turn) / curve
            inverse = left @ inverse @ left.T + np.outer(step, step) / curve
    return x
