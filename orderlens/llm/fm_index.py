"""A word-level FM-index: exact phrase search in a shard of text.

The suffixes of the shard's words are sorted once. The words before them, held
in a wavelet matrix, then lead from the last word of a phrase back to its first.
All phrases move a step at a time together, as NumPy arrays.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16
GAP = 0
"""Symbol that ends a piece of text; no phrase holds it."""


class RankedBits:
    """Bits with fast counts of the ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class FMIndex:
    """Index over `symbols`, where every piece of text ends in GAP."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = _sort_suffixes(symbols)
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.depth))])
        starts = np.ones(len(symbols), bool)
        starts[1:] = symbols[:-1] == GAP
        kept = starts[order] | (order % SAMPLE_EVERY == 0)
        self.sampled, self.samples = RankedBits(kept), order[kept]
        self.levels, column = [], symbols[order - 1]
        for shift in reversed(range(self.depth)):
            bit = (column >> shift) & 1
            self.levels.append((RankedBits(bit), len(bit) - int(bit.sum())))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        alphabet = np.arange(1 << self.depth)
        self.base = self._descend(alphabet, np.zeros_like(alphabet))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Follow the bits of the symbols through the wavelet matrix."""
        for shift, (bits, zeros) in zip(reversed(range(self.depth)), self.levels, strict=True):
            ones = bits.ones(rows)
            rows = np.where((symbols >> shift) & 1, zeros + ones, rows - ones)
        return rows

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Suffixes that begin with the symbol, up to the one that continues in `rows`."""
        return self.first[symbols] + self._descend(symbols, rows) - self.base[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; one phrase a row, all of one length."""
        last = phrases[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for place in range(phrases.shape[1] - 2, -1, -1):
            low, high = self._step(phrases[:, place], low), self._step(phrases[:, place], high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one and count the steps."""
        found, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.samples[self.sampled.ones(rows[done])] + steps
            left, rows = left[~done], rows[~done]
            rows, steps = self._step(self._before(rows), rows), steps + 1
        return found

    def _before(self, rows: np.ndarray) -> np.ndarray:
        """The symbol before each suffix."""
        symbols = np.zeros(len(rows), np.int64)
        for bits, zeros in self.levels:
            bit, ones = bits[rows], bits.ones(rows)
            rows = np.where(bit, zeros + ones, rows - ones)
            symbols = symbols * 2 + bit
        return symbols


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; each GAP counts as a symbol of its own.

    Only suffixes that still tie are sorted again, so a shard full of copies
    costs one more round for each doubling of their length.
    """
    size, gaps = len(symbols), symbols == GAP
    rank = symbols.astype(np.int64) + size
    rank[gaps] = np.arange(np.count_nonzero(gaps))
    order = np.argsort(rank, kind="stable")
    rank = _ranks(order, rank[order])
    width, tied = 1, np.arange(size)
    while True:
        shared = np.bincount(rank, minlength=size)[rank[order[tied]]] > 1
        tied = tied[shared]
        if not len(tied):
            return order
        rows = order[tied]
        keys = rank[rows] * (size + 1) + rank[rows + width]
        sort = np.argsort(keys, kind="stable")
        order[tied] = rows[sort]
        keys = keys[sort]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        width *= 2


def _ranks(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank of each suffix: the first place in the order that holds its key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return ranks
