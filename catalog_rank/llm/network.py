"""A small convolutional network over bytes, trained and applied in numpy.

The network slides filters of several widths over a window of bytes, keeps
each filter's strongest answer, and turns these into the probabilities of the
classes by softmax. A filter over bytes picks one weight per offset and byte
value, so it is a sum of table look-ups. Two neighbouring offsets share one
table of byte pairs when the network is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTHS = (2, 3, 4)
FILTERS = 12


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class ByteNetwork:
    """``filters[k]`` has one weight per offset, byte and filter of width ``WIDTHS[k]``."""

    classes: list[str]
    filters: list[np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, classes: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        features = FILTERS * len(WIDTHS)
        return cls(
            classes,
            [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(features, np.float32),
            rng.normal(0, features**-0.5, (features, len(classes))).astype(np.float32),
            np.zeros(len(classes), np.float32),
        )

    def answers(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer of each filter in each window, and where it was."""
        best, where = [], []
        for f in self.filters:
            n = x.shape[1] - len(f) + 1
            out = sum(f[i][x[:, i : i + n]] for i in range(len(f)))
            at = out.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(out, at[:, None], 1)[:, 0])
        return np.hstack(best), where

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of windows ``x`` with classes ``y``."""
        rng = np.random.default_rng(1)
        parts = [*self.filters, self.shift, self.weights, self.bias]
        means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                rows = order[i : i + batch]
                best, where = self.answers(x[rows])
                active = np.maximum(best + self.shift, 0)
                error = np.exp(log_softmax(active @ self.weights + self.bias))
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (active > 0)
                slopes = []
                for k, (f, at) in enumerate(zip(self.filters, where, strict=True)):
                    slope = np.zeros_like(f)
                    for offset in range(len(f)):
                        seen = np.take_along_axis(x[rows], at + offset, 1)
                        np.add.at(slope[offset], (seen, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
                    slopes.append(slope)
                slopes += [back.sum(0), active.T @ error, error.sum(0)]
                step += 1
                for p, g, m, s in zip(parts, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def paired(self) -> list[list[tuple[int, np.ndarray]]]:
        """Each width's filters as tables of byte pairs, and of single bytes for an odd offset left over."""
        tables = []
        for f in self.filters:
            pairs = [(i, (f[i][:, None] + f[i + 1][None]).reshape(-1, FILTERS)) for i in range(0, len(f) - 1, 2)]
            tables.append(pairs + [(len(f) - 1, f[-1])] * (len(f) % 2))
        return tables

    def log_probabilities(self, x: np.ndarray, tables: list[list[tuple[int, np.ndarray]]]) -> np.ndarray:
        """Natural logarithms of the classes' probabilities for each window."""
        found = []
        for i in range(0, len(x), 256):
            one = x[i : i + 256]
            two = one[:, :-1].astype(np.uint16) * 256 + one[:, 1:]
            best = []
            for f, parts in zip(self.filters, tables, strict=True):
                n = x.shape[1] - len(f) + 1
                out = None
                for offset, table in parts:
                    part = table.take((two if len(table) > 256 else one)[:, offset : offset + n], axis=0)
                    out = part if out is None else np.add(out, part, out=out)
                best.append(out.max(axis=1))
            found.append(log_softmax(np.maximum(np.hstack(best) + self.shift, 0) @ self.weights + self.bias))
        return np.vstack(found)
