"""Gradient-boosted trees over small integer features, scored as SQL expressions.

Training works on cells: one row per combination of feature values with its
counts of positive and negative cases.  Cells are bounded by the feature ranges,
however many rows they sum up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 24
STEP = 0.4

#: Feature values, positive and negative cases.
Cell = tuple[tuple[int, ...], int, int]

#: A leaf's value, or feature, limit, subtree up to the limit, subtree beyond.
Tree = float | tuple


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: list[Tree]
    threshold: float

    def margin(self, features: tuple[int, ...]) -> float:
        return self.bias + sum(_value(t, features) for t in self.trees)

    def selects(self, features: list[Column]) -> Column:
        """Whether a case with these features reaches the threshold."""
        return sum((_column(t, features) for t in self.trees), F.lit(self.bias)) >= self.threshold


def _value(tree: Tree, features: tuple[int, ...]) -> float:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def _column(tree: Tree, features: list[Column]) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, limit, low, high = tree
    return F.when(features[feature] <= limit, _column(low, features)).otherwise(_column(high, features))


def _grow(cells: list[tuple], depth: int) -> Tree:
    """``cells`` hold features, gradient and curvature."""
    g, h = sum(c[1] for c in cells), sum(c[2] for c in cells)
    best = (1e-6, None)
    for feature in range(len(cells[0][0])) if depth else ():
        by_value: dict[int, list[float]] = {}
        for x, cg, ch in cells:
            total = by_value.setdefault(x[feature], [0.0, 0.0])
            total[0] += cg
            total[1] += ch
        gl = hl = 0.0
        for limit in sorted(by_value)[:-1]:
            gl, hl = gl + by_value[limit][0], hl + by_value[limit][1]
            gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            best = max(best, (gain, (feature, limit)))
    if best[1] is None:
        return STEP * g / (h + 1)
    feature, limit = best[1]
    sides = [[c for c in cells if (c[0][feature] <= limit) == low] for low in (True, False)]
    return feature, limit, _grow(sides[0], depth - 1), _grow(sides[1], depth - 1)


def fit_trees(cells: list[Cell], precision: float) -> BoostedTrees:
    """Boost trees of depth two; the threshold is the lowest that keeps ``precision``.

    Without positive cases nothing is ever selected.
    """
    positive, negative = sum(c[1] for c in cells), sum(c[2] for c in cells)
    if not positive:
        return BoostedTrees(0.0, [], math.inf)
    bias = math.log((positive + 0.5) / (negative + 0.5))
    margins, trees = [bias] * len(cells), []
    for _ in range(TREES):
        steps = []
        for (x, pos, neg), margin in zip(cells, margins, strict=True):
            p = 1 / (1 + math.exp(-margin))
            steps.append((x, pos - p * (pos + neg), p * (1 - p) * (pos + neg)))
        trees.append(_grow(steps, 2))
        margins = [m + _value(trees[-1], c[0]) for m, c in zip(margins, cells, strict=True)]
    threshold, hits, seen = math.inf, 0, 0
    for margin, (_, pos, neg) in sorted(zip(margins, cells, strict=True), key=lambda c: -c[0]):
        hits, seen = hits + pos, seen + pos + neg
        if hits >= precision * seen:
            threshold = margin
    return BoostedTrees(bias, trees, threshold - 1e-9)
