"""A searchable index of a token sequence: suffix order, wavelet tree and sampled positions, in numpy."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in ascending order. Each 0 ends its sequence: it is smaller than any token and any later 0.

    Suffixes are ranked by their first 1, 2, 4, 8, ... tokens; only those that still share a rank are compared again.
    """
    size = len(tokens)
    order = np.argsort(tokens, kind="stable")
    first = np.searchsorted(tokens[order], np.arange(tokens.max(initial=0) + 2))
    rank = first[tokens]
    zeros = order[: first[1]]
    rank[zeros] = np.arange(len(zeros))
    alone = np.diff(first) == 1
    alone[0] = True
    tied, length = np.flatnonzero(~alone[tokens]), 1
    while len(tied):
        key = rank[tied] * np.int64(size) + rank[np.minimum(tied + length, size - 1)]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        at, old = np.arange(len(tied)), rank[tied]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_old = np.concatenate([[True], old[1:] != old[:-1]])
        rank[tied] = old + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        tied = tied[~(new_key & np.concatenate([new_key[1:], [True]]))]
        length *= 2
    order[rank] = np.arange(size)
    return order


class FMIndex:
    """Finds any phrase in ``tokens``, in which each sequence ends with a 0."""

    def __init__(self, tokens: np.ndarray):
        order = suffix_order(tokens)
        self.size = len(tokens)
        self.before = np.where(order > 0, tokens[order - 1], 0)  # the token before each suffix
        # A position is known at every few tokens and at the start of each sequence; others are found by walking back to one.
        self._position = np.where((order % SAMPLE_EVERY == 0) | (self.before == 0), order, -1)
        kinds = int(tokens.max(initial=0)) + 1
        self._levels, rest = [], self.before
        for bit in range(max(kinds - 1, 1).bit_length() - 1, -1, -1):
            one = (rest >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(one, dtype=np.int32)])
            self._levels.append((bit, len(rest) - int(ones[-1]), ones))
            rest = np.concatenate([rest[~one], rest[one]])
        smaller = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=kinds))[:-1]])
        self._shift = smaller - self._down(np.arange(kinds), np.zeros(kinds, np.int64))

    def _down(self, token: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self._levels:
            row = np.where(token >> bit & 1, zeros + ones[row], row - ones[row])
        return row

    def extend(self, token: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Of the suffixes that ``token`` stands before, the first whose remainder is in ``row`` or later."""
        return self._shift[token] + self._down(token, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) row of the suffixes that start with each phrase, read from its end to its start."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= step) & (high > low))
            token = phrases[open_, lengths[open_] - step]
            known = token < len(self._shift)
            high[open_[~known]] = low[open_[~known]]
            open_, token = open_[known], token[known]
            low[open_], high[open_] = self.extend(token, low[open_]), self.extend(token, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in ``rows`` start."""
        rows, inverse = np.unique(rows, return_inverse=True)
        steps, found = np.zeros(len(rows), np.int64), self._position[rows]
        while len(away := np.flatnonzero(found < 0)):
            rows[away] = self.extend(self.before[rows[away]], rows[away])
            steps[away] += 1
            found[away] = self._position[rows[away]]
        return (found + steps)[inverse]
