"""A run-length grammar of a sequence, by recompression, for exact extensions.

Rounds of two steps shorten the sequence: every block of one repeated symbol
becomes a symbol, then symbols are split into left and right ones, and each
left one followed by a right one becomes a symbol with it. What a symbol
becomes depends on its neighbours only, so equal stretches end up under equal
symbols but for their edges. How far two positions agree is then found by
comparing few symbols of each round, going up while they agree and down where
they do not. No suffix is ever sorted.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 60


class Grammar:
    def __init__(self, sequence: np.ndarray):
        self.size = len(sequence)
        symbol, start = np.unique(sequence, return_inverse=True)[1].astype(np.int64), np.arange(self.size)
        levels = []
        while True:
            new = np.flatnonzero(np.diff(symbol, prepend=-1))  # where blocks begin
            count = np.diff(new, append=len(symbol))
            place = np.arange(len(symbol)) - np.repeat(new, count)
            levels.append((start, symbol, np.diff(start, append=self.size), np.repeat(count, count) - place, place + 1))
            if len(symbol) < 2 or len(levels) > ROUNDS:
                break
            block = np.unique(symbol[new] * (self.size + 1) + count, return_inverse=True)[1].astype(np.int64)
            left = ((block + len(levels)) * 0x2545F4914F6CDD1D >> 40) & 1 == 1
            paired = np.append(left[:-1] & ~left[1:], False)
            head = np.flatnonzero(~np.insert(paired[:-1], 0, False))
            follower = np.where(paired[head], block[np.minimum(head + 1, len(block) - 1)] + 1, 0)
            symbol = np.unique(block[head] * (len(block) + 2) + follower, return_inverse=True)[1].astype(np.int64)
            start = start[new][head]
        self.top = len(levels) - 1
        # All rounds in a row, each closed by a symbol of its own at the end.
        close = ([self.size], [-1], [0], [0], [0])
        self.start, self.symbol, self.length, self.ahead, self.behind = (
            np.concatenate([np.append(level[i], close[i]) for level in levels]) for i in range(5)
        )
        sizes = [len(level[0]) + 1 for level in levels]
        self.keys = self.start + np.repeat(np.arange(len(levels)), sizes) * (self.size + 1)

    def agree(self, one: np.ndarray, other: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each pair of different positions, how many symbols from there on
        (or before there) are equal."""
        at, to = one.astype(np.int64), other.astype(np.int64)
        level, live = np.zeros(len(at), np.int64), np.arange(len(at))
        same_in_block = self.behind if backward else self.ahead
        while len(live):
            base = level[live] * (self.size + 1)
            a, b = (np.searchsorted(self.keys, base + p[live]) for p in (at, to))
            equal = (self.keys[a] == base + at[live]) & (self.keys[b] == base + to[live])
            if backward:
                equal &= (at[live] > 0) & (to[live] > 0)
                a, b = a - 1, b - 1
            equal &= self.symbol[a] == self.symbol[b]
            step = np.where(equal, np.minimum(same_in_block[a], same_in_block[b]) * self.length[a], 0)
            at[live] += -step if backward else step
            to[live] += -step if backward else step
            level[live] = np.where(equal, np.minimum(level[live] + 1, self.top), level[live] - 1)
            live = live[level[live] >= 0]
        return np.abs(at - one)
