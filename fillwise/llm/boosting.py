"""Gradient-boosted trees that learn from sums over the examples, wherever these lie."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Adds up a function of ``(features, labels)`` over all examples.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]

#: Slopes are added up as whole numbers of this part, so their order does not matter.
UNIT = 2.0**-24


class BoostedTrees:
    """Logistic boosting of trees that ask one question a level, so a leaf's number is the
    row of answers and scoring is a few array operations a tree."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.base = 0.0
        self.grown: list[tuple[list[int], list[float], np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from one table, whose features are cut into bins of equal size."""
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
        self.fit_total(lambda part: part(binned, y))
        self.grown = [(fs, [float(cuts[f][c]) if c < len(cuts[f]) else np.inf for f, c in zip(fs, limits)], v) for fs, limits, v in self.grown]
        return self

    def fit_total(self, total: Total) -> BoostedTrees:
        """Learn from examples of which only sums are seen; features are whole numbers from 0 to
        ``bins`` - 1."""
        count, ones = total(lambda x, y: np.array([len(y), y.sum()], float))
        share = (ones + 0.5) / (count + 1)
        self.base, self.grown = float(np.log(share / (1 - share))), []
        for _ in range(self.trees):
            features: list[int] = []
            limits: list[int] = []
            for _ in range(self.depth):
                g, h = (total(self._sums(features, limits)) * UNIT).cumsum(-1)
                every_g, every_h = g[..., -1:], h[..., -1:]
                gain = (g**2 / (h + 1) + (every_g - g) ** 2 / (every_h - h + 1)).sum(0)
                f, cut = map(int, np.unravel_index(gain.argmax(), gain.shape))
                features.append(f)
                limits.append(cut)
            slope, bend = (np.stack([s[:, f, cut], s[:, f, -1] - s[:, f, cut]], 1).ravel() for s in (g, h))
            self.grown.append((features, limits, self.rate * slope / (bend + 1)))
        return self

    def _sums(self, features: list[int], limits: list[int]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Slope and bend of the loss by leaf of the tree begun, feature and bin."""
        leaves, bins = 1 << len(features), self.bins

        def part(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            p = self.score(x)
            weights = np.rint((y - p) / UNIT), np.rint(p * (1 - p) / UNIT)
            place = _leaves(x, features, limits) * bins
            sums = [[np.bincount(place + c, w, leaves * bins).reshape(leaves, bins) for c in x.T] for w in weights]
            return np.array(sums).swapaxes(1, 2)

        return part

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        total = np.full(len(x), self.base)
        for features, limits, value in self.grown:
            total += value[_leaves(x, features, limits)]
        return 1 / (1 + np.exp(-total))


def _leaves(x: np.ndarray, features: list[int], limits: list[float]) -> np.ndarray:
    leaf = np.zeros(len(x), int)
    for f, limit in zip(features, limits):
        leaf = leaf * 2 + (x[:, f] > limit)
    return leaf


def threshold_for(score: np.ndarray, y: np.ndarray, precision: float, count: np.ndarray | None = None) -> float:
    """The least threshold at which at least ``precision`` of the rows above it have label 1,
    there and at every higher one; infinite if there is none.  With ``count``, each score stands
    for that many rows, ``y`` of which have label 1."""
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(y[order]) / np.cumsum(np.ones(len(y)) if count is None else count[order])
    good = np.flatnonzero(np.append(right < precision, True))[0]
    return float(score[order][good - 1]) if good else float("inf")
