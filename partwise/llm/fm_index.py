"""A full-text index of numbered symbols that answers many searches at once.

The suffixes of a sequence are sorted, the symbols before them are kept in a
wavelet matrix, and phrases are found from their last symbol backwards by
counting symbols. Every search step is done for all phrases together.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """First places of the sorted suffixes, by doubling the length that is compared.

    Only suffixes that are still tied are sorted again.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    bits = max(int(symbols.max(initial=0)).bit_length(), 1)
    known = max(62 // (bits + 1), 1)
    keys = np.zeros(n, np.int64)
    for k in range(known):
        keys <<= bits + 1
        keys[: max(n - k, 0)] += symbols[k:].astype(np.int64) + 1
    tied, base = np.arange(n), np.zeros(n, np.int64)
    rank = np.zeros(n, np.int64)
    while True:
        order = np.argsort(keys, kind="stable")
        tied, keys, base = tied[order], keys[order], base[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        outer = np.r_[True, base[1:] != base[:-1]]
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = base + first - np.maximum.accumulate(np.where(outer, place, 0))
        again = ~(new & np.r_[new[1:], True])
        tied = tied[again]
        if not len(tied):
            break
        base = rank[tied]
        ahead = tied + known
        keys = base * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        known *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


class FMIndex:
    """Index of a sequence of symbols 0 to ``top``. The last suffix wraps around to an end mark of its own."""

    #: Every so many places of the sequence are stored; others are reached from them.
    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, top: int) -> None:
        # 0 is the end mark, so symbols count from 1
        text = np.r_[symbols.astype(np.int64) + 1, 0]
        self.n = len(text)
        order = np.r_[self.n - 1, suffix_order(symbols)] if len(symbols) else np.zeros(1, np.int64)
        before = text[order - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=top + 2))]
        self.levels = []
        self.bits = max(int(top + 1).bit_length(), 1)
        for level in range(self.bits - 1, -1, -1):
            ones = ((before >> level) & 1).astype(bool)
            count = np.zeros(self.n + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((level, count))
            before = np.r_[before[~ones], before[ones]]
        kept = order % self.SAMPLE == 0
        self.sampled = np.where(kept, order, -1).astype(np.int32)

    def rank(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the given row."""
        start = np.zeros_like(rows)
        for level, ones in self.levels:
            zeros = self.n - int(ones[-1])
            up = ((symbol >> level) & 1).astype(bool)
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return rows - start

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one place earlier."""
        symbol, at, start = np.zeros_like(rows), rows, np.zeros_like(rows)
        for level, ones in self.levels:
            zeros = self.n - int(ones[-1])
            up = ones[at + 1] > ones[at]
            symbol |= up.astype(np.int64) << level
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.first[symbol] + at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: the phrase's row and the first place.

        ``phrases`` has a phrase in each row, aligned to the right.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for back in range(phrases.shape[1]):
            going = np.flatnonzero(lengths[which] > back)
            if not len(going):
                break
            symbol = phrases[which[going], phrases.shape[1] - 1 - back].astype(np.int64) + 1
            low[going] = self.first[symbol] + self.rank(symbol, low[going])
            high[going] = self.first[symbol] + self.rank(symbol, high[going])
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places = np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        steps = 0
        while len(open_):
            known = self.sampled[rows]
            done = known >= 0
            places[open_[done]] = known[done] + steps
            open_, rows = open_[~done], self._step_back(rows[~done])
            steps += 1
        return places
