"""Small gradient-boosted trees and isotonic calibration in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Additive trees for a 0/1 label, fitted by Newton steps on the logistic loss.

    Every tree is complete: level by level, each node splits one feature at one of
    its ``bins`` quantiles. Split i of a tree has the children 2i+1 and 2i+2.
    """

    rounds: int = 60
    depth: int = 3
    rate: float = 0.2
    bins: int = 32
    ridge: float = 2.0
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(col, np.linspace(0, 1, self.bins + 1)[1:-1])) for col in x.T]
        binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T)], axis=1)
        rate = np.clip(y.mean(), 0.001, 0.999)
        self.start = float(np.log(rate / (1 - rate)))
        total = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
            feature = np.zeros(2 ** self.depth - 1, int)
            cut = np.full(2 ** self.depth - 1, np.inf)
            node = np.zeros(len(y), int)
            for level in range(self.depth):
                first = 2 ** level - 1
                for i in range(first, 2 * first + 1):
                    rows = np.flatnonzero(node == i)
                    split = self._best_split(binned[rows], slope[rows], curve[rows], cuts)
                    if split:
                        feature[i], cut[i] = split
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
            leaf = node - (2 ** self.depth - 1)
            size = 2 ** self.depth
            value = self.rate * np.bincount(leaf, slope, size) / (
                np.bincount(leaf, curve, size) + self.ridge)
            self.trees.append((feature, cut, value))
            total += value[leaf]
        return self

    def _best_split(self, binned, slope, curve, cuts):
        gain_of = lambda g, h: g * g / (h + self.ridge)
        best, split = 1e-6, None
        for f, c in enumerate(cuts):
            if not len(slope) or not len(c):
                continue
            g = np.cumsum(np.bincount(binned[:, f], slope, len(c) + 1))
            h = np.cumsum(np.bincount(binned[:, f], curve, len(c) + 1))
            gain = (gain_of(g[:-1], h[:-1]) + gain_of(g[-1] - g[:-1], h[-1] - h[:-1])
                    - gain_of(g[-1], h[-1]))
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, split = gain[k], (f, c[k])
        return split

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - (2 ** self.depth - 1)]
        return total


def isotonic(margin: np.ndarray, y: np.ndarray,
             prior: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (margins, probabilities) that fit ``y`` best: neighbouring blocks
    are pooled while a higher one has the lower mean. Read them with ``np.interp``.
    ``prior`` rows of the overall mean are added to each block."""
    blocks: list[list[float]] = []
    for m, label in sorted(zip(margin.tolist(), y.tolist())):
        blocks.append([label, 1, m, m])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]
                                   or blocks[-2][3] == blocks[-1][2]):
            total, count, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2], high]
    ends = [(m, (total + prior * y.mean()) / (count + prior))
            for total, count, low, high in blocks for m in (low, high)]
    return (np.array([m for m, _ in ends]),
            np.maximum.accumulate(np.array([p for _, p in ends])))
