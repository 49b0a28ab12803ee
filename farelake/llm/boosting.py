"""Gradient-boosted decision trees for a yes-or-no label, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
DEPTH = 3


@dataclass
class BoostedTrees:
    """Complete trees of :data:`DEPTH` levels: split columns, cuts and leaf values."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the label for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for columns, cuts, leaves in zip(self.columns, self.cuts, self.leaves):
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, columns[at]] > cuts[at])
            total += leaves[at - (2 ** DEPTH - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3,
              smooth: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss, splitting at quantiles of each column."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges.T, x.T)], 1)
    width, inner = x.shape[1], 2 ** DEPTH - 1
    share = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    columns = np.zeros((rounds, inner), int)
    cuts, leaves = np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    offsets = np.arange(width) * BINS
    for r in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(len(y), int)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            if len(rows):
                flat = (binned[rows] + offsets).ravel()
                sums = lambda v: np.bincount(flat, np.repeat(v[rows], width), width * BINS
                                             ).reshape(width, BINS).cumsum(1)[:, :-1]
                g, h = sums(slope), sums(bend)
                all_g, all_h = slope[rows].sum(), bend[rows].sum()
                gain = (g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth)
                        - all_g ** 2 / (all_h + smooth))
                column, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[column, cut] > 1e-6:
                    columns[r, node], cuts[r, node] = column, edges[cut, column]
            at[rows] = 2 * node + 1 + (x[rows, columns[r, node]] > cuts[r, node])
        leaf = at - inner
        leaves[r] = rate * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, bend, inner + 1) + smooth)
        score += leaves[r][leaf]
    return BoostedTrees(columns, cuts, leaves, base)
