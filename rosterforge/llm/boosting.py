"""Gradient-boosted trees over binned features, for two classes.

Trees have a fixed depth and lie flattened in arrays, level by level, so that
all rows walk down a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` hold inner nodes, ``leaf`` the leaves; one row for each tree."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """How likely each row is of class 1."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss.

    ``least`` is the smallest sum of second derivatives in a child.  With one
    class only, or no rows, every row gets (about) the share of class 1, one
    half without rows.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    score = np.full(len(labels), np.log(share / (1 - share)))
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), int)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = (node - first) * BINS
            best = np.zeros(nodes)
            for f in range(rows.shape[1]):
                if not len(edges[f]):
                    continue
                g, h = (np.bincount(place + bins[:, f], w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain = np.where((h >= least) & (all_h - h >= least), gain, 0)[:, :len(edges[f])]
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), cut] > best + 1e-12)
                best[better] = gain[better, cut[better]]
                feature[first + better], threshold[first + better] = f, edges[f][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + ridge)
        score += leaf[at]
        grown.append((feature, threshold, leaf))
    model.feature, model.threshold, model.leaf = (np.array(part) for part in zip(*grown))
    return model
