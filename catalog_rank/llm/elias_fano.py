"""Elias-Fano coding of sorted integers, searched in numpy without decoding them.

Of each value the low bits are packed as they are. The high parts, which repeat
or grow by little, are counted in unary: a one for each value, a zero wherever
the high part goes up by one. Both together take about two bits more per value
than the width of the average gap.
"""

from __future__ import annotations

import tempfile

import numpy as np

ONE = np.uint64(1)


def _mask(bits: np.ndarray | int) -> np.ndarray:
    return (ONE << np.asarray(bits, np.uint64)) - ONE


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that vanishes with it."""
    if not len(array):
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class EliasFano:
    """Sorted 64-bit values; for ``find`` all different."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = n = len(values)
        span = int(values[-1]) if n else 0
        self.width = min(max((span // max(n, 1)).bit_length() - 1, 0), 62)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        self.last_high = int(high[-1]) if n else -1
        at = high + np.arange(n)
        unary = np.zeros((n + self.last_high + 2) // 64 + 1, np.uint64)
        np.bitwise_or.at(unary, at >> 6, ONE << (at & 63).astype(np.uint64))
        low = np.zeros(n * self.width // 64 + 2, np.uint64)
        rest = values & _mask(self.width)
        start = np.arange(n) * self.width
        shift = (start & 63).astype(np.uint64)
        np.bitwise_or.at(low, start >> 6, rest << shift)
        over = (start & 63) + self.width > 64
        np.bitwise_or.at(low, (start[over] >> 6) + 1, rest[over] >> (np.uint64(64) - shift[over]))
        self.unary, self.low = mapped(unary), mapped(low)
        self.ones = np.r_[0, np.cumsum(np.bitwise_count(unary).astype(np.int64))]
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Where the zero number ``k`` of the unary part is, counted from 0."""
        word = np.searchsorted(self.zeros, k, "right") - 1
        return self._bit(word, k - self.zeros[word], ~self.unary[word])

    def _one(self, k: np.ndarray) -> np.ndarray:
        """The same for ones."""
        word = np.searchsorted(self.ones, k, "right") - 1
        return self._bit(word, k - self.ones[word], self.unary[word])

    @staticmethod
    def _bit(word: np.ndarray, left: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Where the set bit with ``left`` others before it is, in words with these bits."""
        at = np.zeros(len(word), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & _mask(half)).astype(np.int64)
            up = left >= here
            left -= here * up
            at += half * up
            bits = np.where(up, bits >> np.uint64(half), bits)
        return word * 64 + at

    def _low(self, i: np.ndarray) -> np.ndarray:
        start = i * self.width
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        # Two shifts, as one by 64 bits would do nothing.
        above = (self.low[word + 1] << (np.uint64(63) - shift)) << ONE
        return ((self.low[word] >> shift) | above) & _mask(self.width)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at these places."""
        high = (self._one(i) - i).astype(np.uint64)
        return ((high << np.uint64(self.width)) | self._low(i)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: a search for its successor among the values of its high part."""
        if not self.size:
            return np.full(len(values), -1)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        inside = high <= self.last_high
        high = np.minimum(high, self.last_high)
        end = self._zero(high) - high
        first = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        wanted = values & _mask(self.width)
        low, up = first, end
        while (open_ := low < up).any():
            middle = (low + up) // 2
            below = open_ & (self._low(np.minimum(middle, self.size - 1)) < wanted)
            low = np.where(below, middle + 1, low)
            up = np.where(open_ & ~below, middle, up)
        found = inside & (low < end)
        found &= self._low(np.minimum(low, self.size - 1)) == wanted
        return np.where(found, low, -1)
