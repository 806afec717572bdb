"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one. The components
come from the QR factors of the centred vectors, a matrix with one row per
vector that is never held in one place. Each pass over it sums the products of
its columns (as many numbers as a vector has, squared), takes the Cholesky
factor of that sum, and from then on sees the rows multiplied by the factor's
inverse. The sum is shifted by a little more than its rounding error, so that
the factor exists however dependent the columns are; repeated passes make the
columns orthogonal. The product of the factors, corrected by what the last pass
measured, has the singular values and directions of the centred vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored
from catalog_rank.llm.vectors import finite, matrix, of_usual_length

#: Passes over the vectors: the last one measures how orthogonal the others made the columns.
PASSES = 3
#: Spread along a direction, as a share of the greatest, that is taken for rounding error.
NO_SPREAD = 1e-10
#: Sums estimated below this are exact in 64-bit integers.
EXACT = 2.0**61


@dataclass
class Whitening:
    """What was learned from ``rows`` distinct vectors with the exact ``sums`` of their entries.

    ``components`` has a unit vector in each column and ``variances`` the
    variance along it; ``total_variance`` is that of all entries together.
    ``identity_error`` is the largest entry of the difference between the
    covariance of the whitened vectors and the identity.
    """

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.sums, self.rows) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the entries of ``(rows * x - sum) ** 2``, exact; ``None`` beyond a 64-bit integer."""
        farthest = self.rows * np.abs(x.astype(float)).max(initial=0) + max(map(abs, self.sums))
        kind = np.int64 if farthest**2 * x.shape[1] < EXACT else object
        apart = self.rows * x.astype(kind) - np.array(self.sums, kind)
        return [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]


def centred(x: np.ndarray, sums: list[int], rows: int) -> np.ndarray:
    return x - np.array([s / rows for s in sums])


def in_steps(vector: Column, steps: int = 256) -> Column:
    """The vector's entries as whole numbers of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _sums(rows: DataFrame, entries: int, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors ``x`` of the array that ``of_batch`` gives for some of them, flattened.

    Every task adds up its own rows first, so the shuffle and the driver only
    see arrays whose size the length of a vector bounds. Empty without vectors.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (of_batch(matrix(b.column("x"), entries)).ravel() for b in batches if b.num_rows)
        total = next(parts, np.zeros(0))
        for part in parts:
            total = total + part
        values = pa.array(total) if kind == "double" else pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    parts = rows.select("x").mapInArrow(of_task, f"place long, value {kind}")
    return [r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    small = np.abs(x.astype(float)).max() * len(x) < EXACT
    return np.r_[len(x), x.astype(np.int64 if small else object).sum(axis=0)].astype(object)


def fit_whitening(vectors: DataFrame, entries: int, most: int) -> Whitening | None:
    """The ``most`` components of greatest variance of ``x``, arrays of ``entries`` long.

    Equal vectors count once. A direction in which the vectors don't spread is
    no component, so there may be fewer, or none. ``None`` without vectors.
    """
    fitted = stored(vectors.select("x").distinct(), "whitening-vectors")
    counted = _sums(fitted, entries, _count_and_sums, "decimal(38,0)")
    if not counted:
        return None
    rows, *sums = map(int, counted)

    factor, inverse = np.eye(entries), np.eye(entries)
    for last in [False] * (PASSES - 1) + [True]:

        def products(x: np.ndarray, inverse: np.ndarray = inverse) -> np.ndarray:
            seen = centred(x, sums, rows) @ inverse
            return seen.T @ seen

        gram = np.reshape(_sums(fitted, entries, products, "double"), (entries, entries))
        if not last:
            r = shifted_cholesky(gram)
            factor, inverse = r @ factor, inverse @ np.linalg.inv(r)
    size, turn = np.linalg.eigh(gram)
    _, spread, directions = np.linalg.svd(np.sqrt(np.maximum(size, 0))[:, None] * (turn.T @ factor))
    variances = spread**2 / rows
    real = min(most, int((spread > NO_SPREAD * spread[0]).sum()))
    found = Whitening(rows, sums, directions[:real].T, variances[:real], float(variances.sum()))
    if real:

        def whitened_products(x: np.ndarray) -> np.ndarray:
            seen = found.whiten(x)
            return seen.T @ seen

        covariance = np.reshape(_sums(fitted, entries, whitened_products, "double"), (real, real)) / rows
        found.identity_error = float(np.abs(covariance - np.eye(real)).max())
    return found


def shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper triangular ``r`` with ``r.T @ r`` equal to ``gram`` plus a shift as small as rounding allows."""
    n = len(gram)
    shift = 11 * n * (n + 1) * np.finfo(float).eps * (np.trace(gram) or 1.0)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(n)).T
        except np.linalg.LinAlgError:
            shift *= 10


def whitened(embeddings: DataFrame, most: int = 4, steps: int = 256) -> DataFrame:
    """The first ``most`` whitened components of every embedding, one row for each.

    Takes ``vec_id`` and ``embedding``. Entries are rounded down to whole
    ``1 / steps`` first, which makes sums exact and equal vectors plain; equal
    vectors weigh as one in what is learned, and each of their rows gets its
    components. Returns ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (squared distance of ``n`` times the
    rounded vector from the sum of all; null if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error``.

    Rows whose vector is null, empty, of another length than most, or holds
    null, NaN or infinite entries give no result. Null and repeated ids are kept
    as they are. If all vectors are equal there are no components and no rows.
    """
    usable, entries = of_usual_length(embeddings.where(finite(F.col("embedding"))), "embedding")
    vectors = usable.select("vec_id", in_steps(F.col("embedding"), steps).alias("x"))
    fit = fit_whitening(vectors, entries, most)

    def of_batch(x: pa.Array) -> pa.Array:
        rows = matrix(x, entries)
        values = [pa.array(fit.deviations(rows), pa.int64()), pa.array(list(fit.whiten(rows)), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(values, ["deviation", "whitened"])

    if fit is None or not len(fit.variances):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(v) / fit.total_variance) for v in fit.variances))
    found = vectors.select("vec_id", F.arrow_udf(of_batch, "deviation long, whitened array<double>")("x").alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
