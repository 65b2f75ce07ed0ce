"""Generalised additive model with pairwise interactions, boosted in cycles.

The score of a row is a sum of lookups: one table per feature and one per chosen pair of features,
indexed by bins. Training goes round the features and adds to each table a small step
of a shallow tree fitted to what the whole model still gets wrong. Then the pairs that explain most of the
rest are boosted in the same way. Scoring adds up table entries for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 200
PAIRS = 6
RATE = 0.1
SMOOTHING = 1.0


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, rows[:, column], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            at = [np.searchsorted(self.pair_edges[c], rows[:, c], "right") for c in (a, b)]
            total += table[at[0], at[1]]
        return _probability(total)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SMOOTHING)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SMOOTHING)


def _line_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values by bin of the best tree with up to three leaves over the bins of one feature."""
    out = np.full(len(gradient), _step(gradient.sum(), weight.sum()))
    pieces = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None)
        for a, b in pieces:
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
                cut = int(np.argmax(gains))
                best = max(best, (float(gains[cut]), (a, a + cut + 1, b)), key=lambda x: x[0])
        if best[1] is None:
            break
        a, cut, b = best[1]
        pieces = [p for p in pieces if p != (a, b)] + [(a, cut), (cut, b)]
        for x, y in ((a, cut), (cut, b)):
            out[x:y] = _step(gradient[x:y].sum(), weight[x:y].sum())
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts each of two features once."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    rows, columns = gradient.shape
    i, j = np.arange(1, rows + 1)[:, None], np.arange(1, columns + 1)[None, :]

    def corners(s: np.ndarray) -> list[np.ndarray]:
        return [s[i, j], s[i, -1] - s[i, j], s[-1, j] - s[i, j], s[-1, -1] - s[i, -1] - s[-1, j] + s[i, j]]

    sums, weights = corners(g), corners(w)
    gains = sum(_gain(a, b) for a, b in zip(sums, weights, strict=True))
    at = np.unravel_index(int(np.argmax(gains)), gains.shape)
    leaf = [float(_step(a[at], b[at])) for a, b in zip(sums, weights, strict=True)]
    table = np.empty(gradient.shape)
    x, y = at[0] + 1, at[1] + 1
    table[:x, :y], table[:x, y:], table[x:, :y], table[x:, y:] = leaf
    return float(gains[at]), table


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model; without rows, or with one label only, every score is the smoothed share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    columns = rows.shape[1]
    edges = [_edges(rows[:, c], BINS) if len(rows) else np.zeros(0) for c in range(columns)]
    coarse = [_edges(rows[:, c], PAIR_BINS) if len(rows) else np.zeros(0) for c in range(columns)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [], coarse, [])
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, rows[:, c], "right") for c, e in enumerate(edges)]
    total = np.full(len(rows), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = _probability(total)
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for column in range(columns):
            gradient, weight = errors()
            size = len(model.tables[column])
            step = RATE * _line_tree(*(np.bincount(bins[column], x, size) for x in (gradient, weight)))
            model.tables[column] += step
            total += step[bins[column]]

    cells = {}
    for a, b in combinations(range(columns), 2):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cells[a, b] = shape, np.ravel_multi_index([np.searchsorted(coarse[c], rows[:, c], "right") for c in (a, b)], shape)

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape, cell = cells[pair]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in errors()))

    model.pairs = sorted(cells, key=lambda pair: (-tree(pair)[0], pair))[:PAIRS]
    model.pair_tables = [np.zeros(cells[pair][0]) for pair in model.pairs]
    for _ in range(ROUNDS // 4):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * tree(pair)[1]
            table += step
            total += step.reshape(-1)[cells[pair][1]]
    return model
