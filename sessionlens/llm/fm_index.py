"""A word-level FM-index: finds phrases in a sequence of symbols.

The sequence holds symbols from 1 up, and 0 as a separator that no phrase
crosses.  Its Burrows-Wheeler transform is kept as a wavelet matrix (one bit
vector per symbol bit, with running counts), which tells how often a symbol
occurs before a row in one step per bit.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; separators sort first, by position."""
    n = len(symbols)
    breaks = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    step = 1
    while True:
        pair = rank * (int(rank.max()) + 2)
        pair[: max(n - step, 0)] += rank[step:] + 1
        order = np.argsort(pair)
        pair = pair[order]
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of one non-empty symbol sequence that ends with a separator."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        before = symbols[order - 1]
        counts = np.bincount(symbols)
        self.size = len(counts)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []
        for bit in range((self.size - 1).bit_length() - 1, -1, -1):
            ones = (before >> bit) & 1
            running = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            zeros = len(symbols) - int(running[-1])
            self.levels.append((bit, running, zeros))
            before = np.concatenate([before[ones == 0], before[ones == 1]])
        self.origin = self._descend(np.arange(self.size), np.zeros(self.size, np.int64))
        # Every sixteenth position and every first word after a separator: a walk back never meets a separator.
        sampled = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.sampled_rows = np.flatnonzero(sampled)
        self.sampled_positions = order[self.sampled_rows]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, running, zeros in self.levels:
            ones = running[row]
            row = np.where((symbol >> bit) & 1, zeros + ones, row - ones)
        return row

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one position earlier."""
        symbol = np.zeros(len(row), np.int64)
        for _, running, zeros in self.levels:
            ones = running[row]
            one = running[row + 1] - ones
            symbol = symbol * 2 + one
            row = np.where(one, zeros + ones, row - ones)
        return self.smaller[symbol] + row - self.origin[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search phrases (one per row, padded on the right): first and end row of their matches."""
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), self.smaller[-1])
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (first < end))
            symbol = phrases[live, lengths[live] - 1 - step]
            known = (symbol > 0) & (symbol < self.size)
            end[live[~known]] = first[live[~known]]
            live, symbol = live[known], symbol[known]
            shift = self.smaller[symbol] - self.origin[symbol]
            first[live] = self._descend(symbol, first[live]) + shift
            end[live] = self._descend(symbol, end[live]) + shift
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in ``rows``."""
        positions = np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        rows = rows.copy()
        walked = 0
        while len(left):
            at = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            found = self.sampled_rows[at] == rows
            positions[left[found]] = self.sampled_positions[at[found]] + walked
            left, rows = left[~found], self._previous(rows[~found])
            walked += 1
        return positions
