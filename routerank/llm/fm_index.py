"""An FM-index over sequences of whole numbers: find patterns by backward search, then locate them.

Symbol 0 separates sequences and is never part of a pattern. Each separator sorts before every other
symbol and before the separators after it, so equal stretches between separators keep their order.
All queries take arrays and work on many patterns at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_order(symbols: np.ndarray, bits: int) -> np.ndarray:
    """The start positions of all suffixes in sorted order; the last symbol must be a separator.

    The first sort compares as many symbols as fit into 63 bits. Later ones double that length and
    touch only suffixes that still tie.
    """
    size, width = len(symbols), 63 // bits
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)])
    key, going = np.zeros(size, np.int64), np.ones(size, bool)
    for k in range(width):
        part = padded[k : k + size]
        key <<= bits
        key += part * going
        going &= part != 0
    order = np.argsort(key, kind="stable")
    key = key[order]
    rows = np.arange(size)
    # A suffix that meets a separator inside the key is placed already.
    first = np.concatenate([[True], (key[1:] != key[:-1]) | ~going[order[1:]]])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, rows, 0))
    tied = rows[~(first & np.concatenate([first[1:], [True]]))]
    while len(tied):
        at = order[tied]
        key = rank[at] * size + rank[at + width]
        by_key = np.argsort(key, kind="stable")
        key, at = key[by_key], at[by_key]
        order[tied] = at
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.concatenate([first[1:], [True]]))]
        width *= 2
    return order


class _Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view("<u8")
        ones = np.bitwise_count(self.words)
        self.before = np.concatenate([[0], np.cumsum(ones[:-1], dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, inside = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << inside) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class FmIndex:
    """Index of ``symbols``, which starts and ends with a separator."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.top = top = int(symbols.max())
        bits = max(1, top.bit_length())
        order = suffix_order(symbols, bits)
        counts = np.bincount(symbols, minlength=top + 1)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        separators = np.flatnonzero(symbols == 0)
        inside = np.arange(self.size) - np.repeat(separators, np.diff(np.append(separators, self.size)))
        # Whatever follows a separator is sampled, so a walk back never has to cross one.
        self._sampled = _Bits((inside % SAMPLE_STEP == 1)[order])
        self._positions = order[(inside % SAMPLE_STEP == 1)[order]]
        # The wavelet tree, one level a bit: symbols with a 0 go to the front of the next level.
        level = symbols[order - 1]
        self._levels: list[tuple[int, _Bits, int]] = []
        for shift in reversed(range(bits)):
            ones = (level >> shift & 1).astype(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            self._levels.append((shift, _Bits(ones), zeros))
            level = np.concatenate([level[~ones], level[ones]])
        every = np.arange(top + 1)
        self._shift = self.starts[:-1] - self._descend(every, np.zeros(top + 1, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in self._levels:
            before = ones.rank(row)
            row = np.where(symbol >> shift & 1, zeros + before, row - before)
        return row

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the rows of suffixes that start with a pattern to those with ``symbol`` before it."""
        shift = self._shift[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)

    def before(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol before each row's suffix, and the row of the suffix that starts with it."""
        symbol = np.zeros(len(row), np.int64)
        for shift, ones, zeros in self._levels:
            one, before = ones.get(row), ones.rank(row)
            symbol += one.astype(np.int64) << shift
            row = np.where(one, zeros + before, row - before)
        return symbol, self._shift[symbol] + row

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each pattern; one pattern a line."""
        last = patterns[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            found = np.flatnonzero(low < high)
            low[found], high[found] = self.extend(patterns[found, column], low[found], high[found])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start; none may start with a separator."""
        position = np.empty(len(row), np.int64)
        waiting, steps = np.arange(len(row)), 0
        while len(waiting):
            sampled = self._sampled.get(row)
            position[waiting[sampled]] = self._positions[self._sampled.rank(row[sampled])] + steps
            waiting, row = waiting[~sampled], row[~sampled]
            row, steps = self.before(row)[1], steps + 1
        return position


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges ``low`` to ``high`` (exclusive), and which range it is from."""
    sizes = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner], owner
