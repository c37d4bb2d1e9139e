"""An FM-index over a sequence of integers: count and locate patterns without
scanning the sequence.  All patterns advance together as arrays."""

from __future__ import annotations

import numpy as np

SAMPLE = 8     # every eighth position is kept, and where each piece begins


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by prefix doubling."""
    rank, reach = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(key), dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == len(new) - 1:
            return order
        rank, reach = new, 2 * reach


class WaveletMatrix:
    """How often a symbol occurs before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        begin = np.zeros(len(symbol), dtype=np.int64)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            begin = np.where(one, zeros + before[begin], begin - before[begin])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - begin


class FMIndex:
    """Symbols are 0 to ``largest``; 0 separates pieces and ends the sequence,
    and no pattern holds it."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, largest)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.known = (order % SAMPLE == 0) | (self.last == 0)     # no step crosses a separator
        self.number = np.cumsum(self.known) - 1
        self.places = order[self.known]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows of each pattern, one pattern per line."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last), dtype=np.int64)
        open_ = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[open_, column]
            low[open_] = self.begin[symbol] + self.ranks.rank(symbol, low[open_])
            high[open_] = self.begin[symbol] + self.ranks.rank(symbol, high[open_])
            open_ = open_[low[open_] < high[open_]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of these rows begin: step back
        until a sampled position."""
        place, open_, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.known[rows]
            place[open_[known]] = self.places[self.number[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.begin[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return place
