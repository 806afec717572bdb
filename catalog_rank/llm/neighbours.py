"""Nearest neighbours of embeddings by multi-index hashing.

A rotation learned from a sample turns every vector into a binary code, one bit
for the sign of each rotated entry; vectors at a small angle differ in few
bits. Codes are cut into bytes and indexed by each of them. Two codes that
differ in fewer than ``(s + 1) * bytes`` bits differ in at most ``s`` bits in
one byte at least, so looking up all bytes within 0, 1, 2, ... bits of the
query's finds every code within a growing radius. What is found is ranked by
the cosine of the vectors themselves. The search ends when the radius passes
the one in which codes of vectors as near as the last neighbour found so far
lie, bar chance deviations of ``MARGIN`` standard deviations.

Rows and queries are dealt by hash to blocks of bounded size, and Spark brings
every block of queries together with every block of rows. A task passes on the
best neighbours it has found for its queries, never the pairs it has looked at.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.vectors import finite, matrix, of_usual_length

#: Distinct vectors, at most, from which the rotation is learned.
SAMPLE = 10_000
#: Rows or queries of a block.
BLOCK = 100_000
#: Standard deviations that are allowed for chance in the number of differing bits.
MARGIN = 2.0
#: Byte values by the number of bits set.
BYTES = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) == bits).astype(np.uint8) for bits in range(9)]


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The rotation whose signs lose least of the vectors' directions, by iterative quantisation."""
    entries = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(entries, entries)))[0]
    for _ in range(rounds if len(vectors) else 0):
        signs = np.where(vectors @ rotation > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(vectors.T @ signs)
        rotation = u @ v
    return rotation


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision times powers of two, so that no square is too large or small."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])


class MultiIndex:
    """A block of vectors, found by the bytes of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.codes = self.encoded(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable").T.ravel()
        counts = np.stack([np.bincount(c, minlength=256) for c in self.codes.T])
        self.starts = np.cumsum(counts).reshape(counts.shape) - counts
        self.counts = counts
        self.tables = np.arange(len(counts))[:, None]

    def encoded(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)

    def with_byte_at(self, code: np.ndarray, bits: int) -> np.ndarray:
        """Places of the rows that have a byte differing from the code's in ``bits`` bits, some repeatedly."""
        values = code[:, None] ^ BYTES[bits]
        starts, counts = self.starts[self.tables, values].ravel(), self.counts[self.tables, values].ravel()
        before = np.cumsum(counts) - counts
        return self.order[np.repeat(starts - before, counts) + np.arange(counts.sum())]

    def nearest(self, own: int, vector: np.ndarray, code: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``most`` nearest rows of other ids, equal cosines by id."""
        bits, length = len(self.rotation), math.sqrt((vector * vector).sum())
        open_rows = self.ids != own
        ids, scores, radius = np.zeros(0, np.int64), np.zeros(0), bits
        for step in range(9):
            fresh = np.zeros(len(self.ids), bool)
            fresh[self.with_byte_at(code, step)] = True
            fresh &= open_rows
            open_rows &= ~fresh
            rows = np.flatnonzero(fresh)
            rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]
            found = (self.vectors[rows] * vector).sum(axis=1) / (self.lengths[rows] * length)
            if len(ids) == most:
                near = found >= scores[-1]
                rows, found = rows[near], found[near]
            ids, scores = best(np.r_[ids, self.ids[rows]], np.r_[scores, found], most)
            if len(ids) == most:
                share = math.acos(min(max(scores[-1], -1.0), 1.0)) / math.pi
                radius = bits * share + MARGIN * math.sqrt(bits * share * (1 - share))
            if len(self.codes[0]) * (step + 1) > radius:
                break
        return ids, scores


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` different ids of highest score, equal scores by id."""
    order = np.lexsort((ids, -scores))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:most]
    return ids[order][first], scores[order][first]


def _search(cell: pa.Table, rotation: np.ndarray, most: int) -> pa.Table:
    """The neighbours that the queries of a cell have among its rows."""
    asks = cell.column("asks").to_numpy()
    ids = cell.column("vec_id").to_numpy()
    vectors = scaled(matrix(cell.column("embedding").combine_chunks(), len(rotation)))
    queries, query_ids = vectors[asks], ids[asks]
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    if not asks.all():
        index = MultiIndex(ids[~asks], vectors[~asks], rotation)
        for own, vector, code in zip(query_ids, queries, index.encoded(queries), strict=True):
            near, scores = index.nearest(own, vector, code, most)
            found.append((np.full(len(near), own), near, scores))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def nearest_neighbours(embeddings: DataFrame, is_query: Column, most: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``most`` nearest other rows of every row for which ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``; nearness is the cosine in double
    precision. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    equal scores by smaller ``vec_id``; all other rows if there are fewer.

    Rows take no part if their id is null or their vector is null, all zero, of
    another length than most, or holds null, NaN or infinite entries. Repeated
    rows count once; an id with several vectors is as near as the nearest.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    some = F.exists("embedding", lambda c: c != 0)
    rows, entries = of_usual_length(rows.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & some), "embedding")
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks = max(math.ceil(count / block), spark.sparkContext.defaultParallelism)
    query_blocks = max(math.ceil(asked / block), 1)

    draw = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30))
    drawn = rows.select("embedding", draw.alias("draw")).where(F.col("draw") < (1 << 31) * SAMPLE / max(count, 1))
    sample = drawn.distinct().orderBy("draw", "embedding").limit(SAMPLE).select("embedding").toArrow()
    vectors = scaled(matrix(sample.column("embedding").combine_chunks(), entries))
    rotation = learn_rotation(vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None])

    def one_of(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")

    def each_of(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def of_cell(cell: pa.Table) -> pa.Table:
        return _search(cell, rotation, most)

    own = ["vec_id", "embedding"]
    index = rows.select(*own, F.lit(False).alias("asks"), one_of(row_blocks).alias("i"), each_of(query_blocks).alias("j"))
    queries = rows.where("asks").select(*own, "asks", each_of(row_blocks).alias("i"), one_of(query_blocks).alias("j"))
    cells = index.union(queries).groupBy("i", "j")
    found = cells.applyInArrow(of_cell, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    together = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
