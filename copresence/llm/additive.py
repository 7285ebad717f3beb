"""Generalised additive model with pairwise interactions, for two classes.

Each feature is cut into bins.  Training visits features in turn and fits a
shallow tree to the current gradient, adding a small step to the feature's
lookup table; then the pairs of features that explain most of what is left get
a two-way table in the same way.  A score is a sum of table entries, so every
decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 150
STEP = 0.15
PAIRS = 6


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives probabilities of class 1."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, j], side="right")]
        coarse = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _sums(at: np.ndarray, shape: tuple[int, ...], values: np.ndarray) -> np.ndarray:
    return np.bincount(at, values, int(np.prod(shape))).reshape(shape)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of binned gradients into two leaves."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(gl):
        return 0.0, 0
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Leaf value per bin of a tree with at most ``leaves`` leaves over ordered bins."""
    spans = [(0, len(g))]
    while len(spans) < leaves:
        gain, cut, span = max((*_best_cut(g[a:b], h[a:b]), (a, b)) for a, b in spans)
        if gain <= 1e-6:
            break
        spans.remove(span)
        spans += [(span[0], span[0] + cut), (span[0] + cut, span[1])]
    out = np.zeros(len(g))
    for a, b in spans:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best first cut along either axis, then one cut of each half along the other."""
    best = (0.0, np.zeros_like(g))
    for turn in (False, True):
        a, b = (g.T, h.T) if turn else (g, h)
        _, cut = _best_cut(a.sum(1), b.sum(1))
        out = np.zeros_like(a)
        gain = 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            part = _tree(a[rows].sum(0), b[rows].sum(0), 2)
            out[rows] = part
            gain += float((part * a[rows].sum(0)).sum())
        if gain > best[0]:
            best = (gain, out.T if turn else out)
    return best


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to rows of finite features and labels 0 or 1.

    With no rows, or labels of one class only, the model gives the smoothed
    share of class 1 to every row.
    """
    n, width = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        flat = [np.zeros(1)] * width
        return AdditiveModel(bias, [np.zeros(0)] * width, flat, [np.zeros(0)] * width, {})
    edges = [_edges(features[:, j], BINS) for j in range(width)]
    pair_edges = [_edges(features[:, j], PAIR_BINS) for j in range(width)]
    fine = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(edges)]
    coarse = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(pair_edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(n, bias)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(width):
            g, h = gradients()
            shape = tables[j].shape
            step = STEP * _tree(_sums(fine[j], shape, g), _sums(fine[j], shape, h))
            tables[j] += step
            total += step[fine[j]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    g, h = gradients()
    gains = {}
    for a, b in combinations(range(width), 2):
        at, shape = grid(a, b)
        gains[a, b] = _pair_tree(_sums(at, shape, g), _sums(at, shape, h))[0]
    pairs = {}
    for a, b in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        pairs[a, b] = np.zeros(grid(a, b)[1])
    for _ in range(ROUNDS // 3):
        for (a, b), table in pairs.items():
            g, h = gradients()
            at, shape = grid(a, b)
            step = STEP * _pair_tree(_sums(at, shape, g), _sums(at, shape, h))[1]
            table += step
            total += step.ravel()[at]
    return AdditiveModel(bias, edges, tables, pair_edges, pairs)
