"""Operators on embeddings, against plain numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_rank.llm import neighbours, whitening

VECTORS = "vec_id long, embedding array<float>, component int"


def table(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else float(c) for c in v], 0) for i, v in rows], VECTORS)


def expected_components(x):
    """Mean, components by falling variance, variances and total variance of the distinct rows."""
    fitted = np.unique(x, axis=0).astype(float)
    apart = fitted - fitted.mean(axis=0)
    e, w = np.linalg.eigh(apart.T @ apart / len(fitted))
    return len(fitted), fitted.mean(axis=0), w[:, ::-1], e[::-1], e.sum()


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 7)) * [9, 5, 3, 2, 1, 0.5, 0.1] + 4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(1000, None), (1001, []), (1002, [1.0, 2.0]), (1003, [float("nan")] * 7), (1004, [float("inf")] + [0.0] * 6), (1005, [None] * 7)]
    found = whitening.whitened(table(spark, [*rows, *odd, (None, vectors[5].tolist())]).repartition(5)).collect()
    x = np.floor(256 * np.array([v for _, v in rows], float)).astype(int)
    n, mean, directions, variances, total = expected_components(x)
    assert len(found) == 4 * 341 and {r.n for r in found} == {n} and {r.vec_id for r in found} == {i for i, _ in rows} | {None}
    by_place = {(r.vec_id, r.component): r for r in found}
    sums = np.unique(x, axis=0).sum(axis=0)
    for k in range(4):
        wanted = (x - mean) @ directions[:, k] / np.sqrt(variances[k])
        got = np.array([by_place[i, k + 1].whitened for i, _ in rows])
        assert np.allclose(got, wanted, atol=1e-8) or np.allclose(got, -wanted, atol=1e-8)
        assert by_place[0, k + 1].explained == pytest.approx(variances[k] / total, rel=1e-9)
    assert all(by_place[i, 1].deviation == int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(rows, x, strict=True))
    assert found[0].identity_error < 1e-9


def test_whitening_of_dependent_and_huge_entries(spark):
    rng = np.random.default_rng(5)
    plane = rng.normal(size=(60, 2)).round(2) @ [[1, 0, 1, 0], [0, 1, 1, 0]]
    found = whitening.whitened(table(spark, enumerate(plane.tolist())), steps=100_000_000)
    assert {r.component for r in found.collect()} >= {1, 2}
    assert found.agg(F.max("identity_error")).first()[0] < 1e-6
    exact = whitening.whitened(table(spark, [(i, [i % 3, i % 5, i % 3]) for i in range(30)]))
    assert {r.component for r in exact.collect()} == {1, 2}
    huge = whitening.whitened(table(spark, [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 3.0])]))
    assert {r.deviation for r in huge.where("vec_id = 1").collect()} == {None}


def test_whitening_without_spread(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def true_neighbours(rows, queries, most):
    """Each query's nearest ids with their cosines, by comparing it with every row."""
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    lengths = np.sqrt((x * x).sum(axis=1))
    found = {}
    for q in queries:
        at = np.flatnonzero(ids == q)[0]
        scores = (x * x[at]).sum(axis=1) / (lengths * lengths[at])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:most]
        found[q] = [(int(ids[i]), scores[i]) for i in order]
    return found


@pytest.mark.parametrize("block", [700, 100_000])
def test_nearest_neighbours_are_found(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    spread = np.vstack([centres[i % 40] + rng.normal(size=32) * 0.5 for i in range(1500)] + [rng.normal(size=(1500, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(spread)]
    found = {}
    for r in neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0, block=block).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wanted = true_neighbours(rows, range(0, 3000, 20), 5)
    assert found.keys() == wanted.keys() and all(len(f) == 5 for f in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.95 * 5 * len(wanted)
    scores = {(q, i): s for q, near in true_neighbours(rows, wanted, 3000).items() for i, s in near}
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q, near in found.items() for i, s in near)


def test_neighbours_of_copies_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    usable = [(0, [1, 0]), (1, [2, 0]), (2, [1, 0]), (3, [0, 1]), (4, [-1e30, 1e30]), (5, [1, 0]), (5, [1, 0]), (6, [1, 0]), (7, [1, 0])]
    odd = [(10, None), (20, []), (30, [0, 0]), (40, [nan, 1]), (50, [inf, 1]), (60, [None, 1]), (70, [1, 2, 3]), (None, [1, 0])]
    found = neighbours.nearest_neighbours(table(spark, usable + odd), F.col("vec_id") % 10 == 0)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(0, i + 1, v, 1.0) for i, v in enumerate([1, 2, 5, 6, 7])]
    few = neighbours.nearest_neighbours(table(spark, usable[3:5] + odd + usable[:1]), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 9)) for r in few] == [(3, 0.0), (4, -0.707106781)]
    assert neighbours.nearest_neighbours(table(spark, []), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest_neighbours(table(spark, usable[:1]), F.col("vec_id") == 0).count() == 0
