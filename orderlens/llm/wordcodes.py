"""Words of Arrow text columns as 64-bit codes, found by NumPy over whole batches.

A word is a run of ASCII letters and digits or non-ASCII characters. Its code
depends on its letters alone, with A-Z read as a-z, so codes can be compared
between tasks, runs and tables. Code arithmetic wraps at 64 bits on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
"""Texts are taken together up to this size; a longer text makes a chunk alone."""

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _letters(digits: bool) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    if digits:
        table[48:58] = np.arange(48, 58)
    return table


WORD_BYTES = _letters(digits=True)
LETTER_BYTES = _letters(digits=False)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread codes over all 64 bits (the splitmix64 finaliser)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass
class Words:
    """The words of a chunk of texts, in order."""

    starts: np.ndarray
    """First byte of each word in the chunk."""
    ends: np.ndarray
    """Byte behind each word."""
    bounds: np.ndarray
    """Text i holds the words bounds[i] to bounds[i + 1]."""
    offsets: np.ndarray
    """Text i holds the bytes offsets[i] to offsets[i + 1]."""
    data: np.ndarray
    """The bytes, lower-cased, with 0 for those outside words."""
    sums: np.ndarray
    inverse: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def codes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Codes of the words, or of any byte ranges inside words."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about CHUNK_BYTES each."""
    offsets = _buffers(column)[0]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


class WordFinder:
    """Finds the words of text columns; one per task, as it keeps its tables of powers."""

    def __init__(self, letters: np.ndarray = WORD_BYTES) -> None:
        self.letters = letters
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, column: pa.Array) -> Words:
        """The words of a text column; a null text has none."""
        column = column.fill_null("") if column.null_count else column
        offsets, data = _buffers(column)
        data = self.letters[data[offsets[0] : offsets[-1]]]
        offsets = offsets - offsets[0]
        inside = data != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=sums[1:])
        return Words(starts, ends, np.searchsorted(starts, offsets), offsets, data, sums, self.inverse)

    def _grow(self, size: int) -> None:
        if size >= len(self.powers):
            steps = np.ones((2, max(CHUNK_BYTES, 1 << size.bit_length()) + 1), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, INVERSE
            self.powers, self.inverse = np.cumprod(steps[0]), np.cumprod(steps[1])


def shingles(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of `width` words and the text each is in.

    A text of fewer words, but at least one, has one shingle made of all of them.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    firsts = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[texts]
    ends = bounds[texts + 1]
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    out = np.zeros(len(texts), np.uint64)
    for step in range(width):
        at = firsts + step
        out = out * np.uint64(BASE) + np.where(at < ends, padded[at], np.uint64(0))
    return mix(out), texts
