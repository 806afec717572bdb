"""A grid of numbers as a compressed quadtree that knows the greatest number of every cell.

Each level halves the grid both ways. Of every cell only the quarters that hold
anything are kept: four bits say which, and the number of bits set before them
is the place of a quarter among the cells of the next level. Following one row
down the levels gives ever narrower ranges of columns, each with a bound on
what the row holds there.
"""

from __future__ import annotations

import numpy as np


class Treap:
    """The non-empty cells of a grid with ``2 ** levels`` rows and columns.

    A cell of level ``k`` covers ``2 ** k`` rows and columns. The place after
    the last cell of a level stands for an empty one, whose greatest number is 0.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: int):
        key = np.zeros(len(rows), np.int64)
        for bit in range(levels):
            key |= ((rows >> bit & 1) * 2 + (columns >> bit & 1)) << 2 * bit
        order = np.argsort(key)
        key, values = key[order], values[order]
        self.levels = levels
        self.greatest, self.words, self.before = [np.r_[values, 0]], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _ in range(levels):
            quarter, key = key & 3, key >> 2
            first = np.r_[True, key[1:] != key[:-1]][: len(key)]
            held = np.zeros((first.sum() // 16 + 1) * 64, bool)
            held[4 * (np.cumsum(first) - 1) + quarter] = True
            words = np.packbits(held, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            starts = np.flatnonzero(first)
            key, values = key[starts], np.maximum.reduceat(values, starts) if len(starts) else values
            self.greatest.append(np.r_[values, 0])
            self.words.append(words)
            self.before.append(np.cumsum(counts) - counts)

    def quarter(self, level: int, cells: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Places, one level down, of quarters of cells: 0 and 1 in the lower row half, 2 and 3 in the upper."""
        bit = 4 * cells + which
        word, shift = self.words[level][bit >> 6], (bit & 63).astype(np.uint64)
        place = self.before[level][bit >> 6] + np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
        return np.where(word >> shift & np.uint64(1), place, len(self.greatest[level - 1]) - 1)
