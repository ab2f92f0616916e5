"""Gradient-boosted trees over histograms, kept as flat arrays for numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Trees with 2 ** depth leaves each; node i has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        every, depth = np.arange(len(rows)), int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, bins: int, smoothing: float, least: int) -> tuple[int, int] | None:
    """Feature and last bin of the left side that gain most, if any do."""
    best, found = 1e-6, None
    whole = gradient.sum() ** 2 / (weight.sum() + smoothing)
    for f in range(binned.shape[1]):
        g = np.bincount(binned[:, f], gradient, bins).cumsum()[:-1]
        h = np.bincount(binned[:, f], weight, bins).cumsum()[:-1]
        n = np.bincount(binned[:, f], minlength=bins).cumsum()[:-1]
        gain = g**2 / (h + smoothing) + (gradient.sum() - g) ** 2 / (weight.sum() - h + smoothing) - whole
        gain[(n < least) | (len(binned) - n < least)] = 0
        if gain.max() > best:
            best, found = gain.max(), (f, int(gain.argmax()))
    return found


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smoothing: float = 1.0, least: int = 5) -> Trees:
    """Fit trees to 0/1 labels by logistic loss.

    Without rows every score is one half. A split needs `least` rows on either side.
    """
    nodes = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes + 1)))
    if len(set(labels.tolist())) < 2:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(len(rows), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for i in range(nodes):
            here = np.flatnonzero(node == i)
            split = _best_split(binned[here], gradient[here], weight[here], bins, smoothing, least) if len(here) >= 2 * least else None
            if split and split[1] < len(edges[split[0]]):
                model.feature[t, i], model.threshold[t, i] = split[0], edges[split[0]][split[1]]
            node[here] = 2 * i + 1 + (rows[here, model.feature[t, i]] > model.threshold[t, i])
        ends = node - nodes
        model.leaf[t] = rate * np.bincount(ends, gradient, nodes + 1) / (np.bincount(ends, weight, nodes + 1) + smoothing)
        total += model.leaf[t][ends]
    return model
