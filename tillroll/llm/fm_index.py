"""An FM-index over short integer sequences, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there; each 0 is an end of its own.

    Prefix doubling: ranks over twice the length come from pairs of ranks, and
    only suffixes that still tie are ranked again.
    """
    ends = symbols == 0
    n, n_ends = len(symbols), int(ends.sum())
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + n_ends)
    order = np.argsort(rank, kind="stable")
    ordered = rank[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 1
    while True:
        tied = ~(new & np.concatenate((new[1:], [True])))
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        group, following = rank[at], rank[np.minimum(at + length, n - 1)]
        again = np.lexsort((following, group))
        at, group, following = at[again], group[again], following[again]
        order[slots] = at
        first = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        new[slots] = first
        rank[at] = np.maximum.accumulate(np.where(first, slots, 0))
        length *= 2


class WaveletRanks:
    """Rank of any symbol at any position, by one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ((symbol >> bit) & 1).astype(bool)
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return at - start


class FMIndex:
    """Sequences of symbols from 1 up, each closed by a 0, in one searchable index."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        order = _suffix_order(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletRanks(self.last, largest)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        # A walk towards the front meets a sampled position before it could leave its sequence.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.position = sampled, np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search; rows of ``phrases`` are padded with 0 on the left. Gives row ranges."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbol = phrases[live, column]
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every occurrence in the ranges: which range, and the position in the text."""
        size = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(low)), size)
        row = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        steps = np.zeros(len(row), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            at = row[walking]
            symbol = self.last[at]
            row[walking] = self.smaller[symbol] + self.ranks.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return which, self.position[row] + steps
