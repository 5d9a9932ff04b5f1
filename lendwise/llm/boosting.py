"""Gradient-boosted trees in flat numpy arrays, and isotonic calibration.

The models here are small and are fitted on a bounded sample; scoring is what
runs over the corpus. Every tree is complete: node ``i`` has the children
``2i + 1`` and ``2i + 2``, so a whole batch walks down a tree with one indexed
comparison per level. A node that was not split has an infinite threshold and
sends every row left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of ``x``."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    penalty: float = 1.0,
    bins: int = 64,
) -> BoostedTrees:
    """Fit log-loss boosting on quantile-binned features.

    ``monotone`` holds -1, 0 or 1 per feature: the score may only fall, move
    freely, or only rise with it. A split that breaks the direction is refused,
    and the midpoint of its children bounds everything below them, so the
    direction holds for the whole tree and hence for the sum of trees.
    An empty ``x``, or one with a single label, gives a constant model.
    """
    n, width = x.shape
    monotone = np.zeros(width, dtype=int) if monotone is None else monotone
    inner = 2**depth - 1
    share = (y.sum() + 1.0) / (n + 2.0)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(feature[:0], threshold[:0], leaf[:0], base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, dtype=np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for first in (2**d - 1 for d in range(depth)):
            split = _best_splits(binned, node - first, first + 1, gradient, hessian, edges, monotone, low, high, penalty)
            for k, found in enumerate(split):
                at = first + k
                if found is None:
                    low[2 * at + 1], high[2 * at + 1] = low[at], high[at]
                    continue
                f, cut, left, right = found
                feature[t, at], threshold[t, at] = f, edges[f][cut]
                middle = (left + right) / 2
                for child, below in ((2 * at + 1, monotone[f] > 0), (2 * at + 2, monotone[f] < 0)):
                    low[child] = low[at] if monotone[f] == 0 or below else max(low[at], middle)
                    high[child] = high[at] if monotone[f] == 0 or not below else min(high[at], middle)
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        total = np.bincount(at, gradient, inner + 1) / (np.bincount(at, hessian, inner + 1) + penalty)
        leaf[t] = rate * np.clip(total, low[inner:], high[inner:])
        margin += leaf[t, at]
    return BoostedTrees(feature, threshold, leaf, base)


def _best_splits(binned, node, nodes, gradient, hessian, edges, monotone, low, high, penalty):
    """For each node of a level: (feature, edge, left value, right value), or None."""
    first = nodes - 1
    best: list[tuple | None] = [None] * nodes
    gain_of = np.full(nodes, 1e-3)
    for f, e in enumerate(edges):
        if not len(e):
            continue
        size = len(e) + 1
        key = node * size + binned[f]
        g = np.bincount(key, gradient, nodes * size).reshape(nodes, size).cumsum(axis=1)
        h = np.bincount(key, hessian, nodes * size).reshape(nodes, size).cumsum(axis=1)
        left_g, left_h, all_g, all_h = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
        bounds = low[first : first + nodes, None], high[first : first + nodes, None]
        left = np.clip(left_g / (left_h + penalty), *bounds)
        right = np.clip((all_g - left_g) / (all_h - left_h + penalty), *bounds)
        worth = lambda value, a, b: value * a - (b + penalty) * value**2 / 2
        gain = worth(left, left_g, left_h) + worth(right, all_g - left_g, all_h - left_h)
        gain -= worth(np.clip(all_g / (all_h + penalty), *bounds), all_g, all_h)
        gain[(monotone[f] * (right - left) < 0) | (left_h < 0.1) | (all_h - left_h < 0.1)] = -np.inf
        cut = gain.argmax(axis=1)
        for k in np.flatnonzero(gain[np.arange(nodes), cut] > gain_of):
            gain_of[k] = gain[k, cut[k]]
            best[k] = (f, int(cut[k]), float(left[k, cut[k]]), float(right[k, cut[k]]))
    return best


@dataclass(frozen=True)
class Calibration:
    """A rising map from raw score to probability, straight between its points."""

    raw: np.ndarray
    probability: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.raw, self.probability)


def fit_isotonic(raw: np.ndarray, y: np.ndarray) -> Calibration:
    """Pool adjacent violators: the best rising fit of ``y`` on ``raw``.

    Each block's mean is drawn half a row towards the overall share, so a
    handful of rows never claims certainty. Without rows everything scores 0.5.
    """
    if not len(raw):
        return Calibration(np.array([0.0]), np.array([0.5]))
    points, at = np.unique(raw, return_inverse=True)
    ones, rows = np.bincount(at, y), np.bincount(at)
    blocks: list[list[float]] = []  # ones, rows, lowest and highest raw score
    for point, one, row in zip(points, ones, rows):
        blocks.append([one, row, point, point])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            one_, row_, _, top = blocks.pop()
            blocks[-1][0] += one_
            blocks[-1][1] += row_
            blocks[-1][3] = top
    one, row, first, last = np.array(blocks).T
    value = np.maximum.accumulate((one + 0.5 * y.mean()) / (row + 0.5))
    return Calibration(np.stack([first, last], axis=1).ravel(), np.repeat(value, 2))
