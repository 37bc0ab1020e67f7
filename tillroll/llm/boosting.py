"""Gradient-boosted trees with monotonic features, kept as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """All nodes of all trees: a leaf points to itself, so every row takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots))).copy()
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[line, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.base + self.value[at].sum(axis=1)


def fit_trees(rows: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.2, least: float = 5.0) -> Trees:
    """Fit to the logistic loss.

    ``directions`` has 1 for features that may only raise the score, -1 for
    those that may only lower it, else 0.  A split against its direction is not
    taken, and both sides of a taken one are held apart by their middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    nodes: list[list[float]] = []
    roots = []

    def grow(own: np.ndarray, slope: np.ndarray, curve: np.ndarray, level: int, low: float, high: float) -> int:
        """Add a node for the rows ``own`` and what lies below it; gives its number."""
        number = len(nodes)
        total, weight = slope[own].sum(), curve[own].sum() + 1.0
        value = float(np.clip(total / weight, low, high))
        nodes.append([0, np.inf, number, number, rate * value])
        best = (1e-6, None)
        for feature in range(rows.shape[1]) if level < depth else ():
            cell = bins[own, feature]
            s = np.cumsum(np.bincount(cell, slope[own], BINS))[:-1]
            w = np.cumsum(np.bincount(cell, curve[own], BINS))[:-1]
            left, right = s / (w + 1.0), (total - s) / (weight - w)
            gain = s * left + (total - s) * right - total * total / weight
            allowed = (w >= least / 4) & (weight - 1.0 - w >= least / 4) & (directions[feature] * (right - left) >= 0)
            gain = np.where(allowed, gain, 0)
            k = int(gain.argmax())
            if gain[k] > best[0] and k < len(edges[feature]):
                best = (gain[k], (feature, k, np.clip(left[k], low, high), np.clip(right[k], low, high)))
        if best[1]:
            feature, k, left, right = best[1]
            middle, way = (left + right) / 2, directions[feature]
            goes = bins[own, feature] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(way)]
            nodes[number][:2] = [feature, edges[feature][k]]
            nodes[number][2] = grow(own[goes], slope, curve, level + 1, *bounds[0])
            nodes[number][3] = grow(own[~goes], slope, curve, level + 1, *bounds[1])
        else:
            score[own] += nodes[number][4]
        return number

    for _ in range(trees):
        likely = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(rows)), good - likely, likely * (1 - likely), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes, dtype=np.float64).T
    return Trees(np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth, base)
