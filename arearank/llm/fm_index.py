"""A full-text index of one shard of word numbers: suffix order, wavelet ranks, samples."""

from __future__ import annotations

import numpy as np

#: Three fields of 21 bits are sorted as one number, so a shard and its vocabulary may each
#: have this many entries at most.
MOST = 1 << 20
SAMPLE_EVERY = 8


def suffix_order(first: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Sorts by 2, 4, 8... symbols until no two
    suffixes are equal; ``first`` ranks single symbols."""
    n, reach = len(first), 1
    rank, place = first.astype(np.int64), np.arange(n, dtype=np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - reach, 0)] = rank[reach:] + 1
        key = np.sort((rank << 42) | (following << 21) | place)
        order = key & ((1 << 21) - 1)
        key >>= 21
        new = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        if new[-1] == n - 1:
            return order
        rank[order] = new
        reach *= 2


class FmIndex:
    """Finds word sequences in ``symbols``: numbers from 1, with 0 between stretches and at
    the end. Zeros never match, and each ends the comparison of suffixes."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        breaks = symbols == 0
        n_breaks = int(breaks.sum())
        order = suffix_order(np.where(breaks, np.cumsum(breaks) - 1, n_breaks - 1 + symbols))
        before = symbols[order - 1]
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.r_[0, np.cumsum(sampled, dtype=np.int32)]
        self.samples = order[sampled]
        self.size = n
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        level = before
        for bit in range(self.bits - 1, -1, -1):
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.r_[np.int32(0), np.cumsum(one, dtype=np.int32)])
            self.zeros.append(n - int(self.ones[-1][-1]))
            level = np.concatenate([level[~one], level[one]])
        every = np.arange(1 << self.bits)
        self.base = np.zeros(len(every), np.int64)
        counts = np.bincount(symbols, minlength=len(every))
        self.base = np.cumsum(counts) - counts - self._down(every, np.zeros(len(every), np.int64))

    def _down(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = ones[row]
            row = np.where(symbol >> (self.bits - 1 - k) & 1, zeros + one, row - one)
        return row

    def _step_back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol = np.zeros(len(row), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[row]
            bit = ones[row + 1] - one
            symbol = symbol << 1 | bit
            row = np.where(bit, zeros + one, row - one)
        return self.base[symbol] + row

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: phrase number and start position. ``phrases``
        has a row for each, aligned right and filled up with zeros on the left."""
        which = np.flatnonzero((phrases[:, -1] > 0) & (phrases.max(1) < len(self.base)))
        lo, hi = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, column]
            go = symbol > 0
            lo[go] = self.base[symbol[go]] + self._down(symbol[go], lo[go])
            hi[go] = self.base[symbol[go]] + self._down(symbol[go], hi[go])
            found = lo < hi
            which, lo, hi = which[found], lo[found], hi[found]
        count = hi - lo
        found = np.repeat(which, count)
        row = np.arange(len(found)) - np.repeat(np.cumsum(count) - count - lo, count)
        return found, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position, open_, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(open_):
            known = self.sample_rank[row + 1] > self.sample_rank[row]
            position[open_[known]] = self.samples[self.sample_rank[row[known]]] + steps
            open_, row = open_[~known], self._step_back(row[~known])
            steps += 1
        return position
