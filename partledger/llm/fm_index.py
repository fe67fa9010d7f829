"""A full-text index over integer symbols: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np

#: Every position divisible by this is stored, and found from the others by stepping back.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    n, width = len(symbols), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        place = np.cumsum(np.r_[0, key[1:] != key[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = place
        if place[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Index of a text of symbols; 0 separates its parts and is never searched for.

    Memory is a fixed multiple of the text's length times the bits of a symbol.
    """

    def __init__(self, text: np.ndarray):
        # Separators differ from each other in the order, so that no comparison runs across them.
        apart = text == 0
        symbols = text.astype(np.int64) + apart.sum()
        symbols[apart] = np.arange(apart.sum())
        order = suffix_order(symbols)
        self.size = len(text)
        self.last_column = text[order - 1]
        self.top = int(text.max(initial=0)) + 1
        self.first_row = np.searchsorted(text[order], np.arange(self.top + 1))
        # Stepping back never has to cross a separator: the position after one is stored as well.
        stored = (order % SAMPLE == 0) | (self.last_column == 0)
        self.stored, self.positions = stored, np.where(stored, order, -1)
        self.levels = []
        column = self.last_column
        for bit in range(self.top.bit_length() - 1, -1, -1):
            one = (column >> bit) & 1 == 1
            self.levels.append((bit, np.r_[0, np.cumsum(one)], int((~one).sum())))
            column = np.r_[column[~one], column[one]]
        # Where a symbol's run starts on the lowest level.
        self.run_start = self._descend(np.arange(self.top), np.zeros(self.top, np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[rows]
            rows = np.where((symbols >> bit) & 1 == 1, zeros + before, rows - before)
        return rows

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start with ``symbols`` followed by what stands before ``rows``."""
        return self.first_row[symbols] + self._descend(symbols, rows) - self.run_start[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of all ``phrases`` (one per line, padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[live, lengths[live] - back]
            known = (symbols > 0) & (symbols < self.top)
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live], high[live] = self.step(symbols, low[live]), self.step(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1, np.int64)
        live = np.arange(len(rows))
        while live.size:
            here = self.stored[rows[live]]
            done = live[here]
            found[done] = self.positions[rows[done]] + steps[done]
            live = live[~here]
            rows[live] = self.step(self.last_column[rows[live]], rows[live])
            steps[live] += 1
        return found
