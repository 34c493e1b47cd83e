"""An FM-index over a sequence of whole-number symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. Symbol 0 separates runs: each 0 differs from every other."""
    n = len(symbols)
    return _doubled(np.where(symbols == 0, np.arange(n), symbols.astype(np.int64) + n), 1, n)


def prefix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols or more."""
    values, codes = np.unique(symbols, return_inverse=True)
    step, rank = 1, codes + 1
    bits = len(values).bit_length()
    while bits * 2 < 63:  # several symbols fit into one number
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank, bits, step = rank << bits | after, bits * 2, step * 2
    return _doubled(rank, step, depth)


def _doubled(rank: np.ndarray, step: int, depth: int) -> np.ndarray:
    """Prefix doubling: ranks of ``step`` symbols, taken in pairs, rank twice as many, until unique or deep enough."""
    n = len(rank)
    while True:
        order = np.argsort(rank)
        risen = np.concatenate([[0], np.cumsum(np.diff(rank[order]) != 0)])
        if risen[-1] == n - 1 or step >= depth:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = risen
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = rank[step:] + 1
        rank = rank * (n + 1) + after
        step *= 2


class FMIndex:
    """Backward search by ranks in a wavelet matrix; positions come from sampled suffixes."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        order = suffix_array(symbols)
        before = symbols[order - 1]
        before[order == 0] = 0
        self.before = before
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Run starts are sampled too, so no walk ever crosses a separator.
        self.position = np.where((order % sample == 0) | (before == 0), order, -1)
        self.levels = []
        left = before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            zero = (left >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32), int(zero.sum())))
            left = np.concatenate([left[zero], left[~zero]])
        self.base = self._descend(np.arange(len(self.first)), np.zeros(len(self.first), dtype=np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros, total in self.levels:
            row = np.where((symbol >> bit) & 1 == 0, zeros[row], total + row - zeros[row])
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes below ``row`` that follow ``symbol`` end among those starting with it."""
        return self.first[symbol] + self._descend(symbol, row) - self.base[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that start with each pattern (one per row, symbols above 0)."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.where((patterns < len(self.first) - 1).all(axis=1), len(self.before), 0)
        for column in reversed(range(patterns.shape[1])):
            left = np.flatnonzero(low < high)
            symbol = patterns[left, column]
            low[left], high[left] = self._step(symbol, low[left]), self._step(symbol, high[left])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given sorted suffixes."""
        found, steps = self.position[rows], np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(found < 0)
        rows = rows[walking]
        while len(walking):
            rows = self._step(self.before[rows], rows)
            steps[walking] += 1
            found[walking] = self.position[rows]
            still = found[walking] < 0
            walking, rows = walking[still], rows[still]
        return found + steps
