"""Ranked word search: the documents that best match each of a set of items.

Each task lays its documents out as a grid of terms and documents that holds
how much every term counts in every document, kept as a quadtree of greatest
values (:mod:`catalog_rank.llm.treap`). An item's terms go down the tree
together, one row each: for a range of documents, the sum of their bounds is a
bound on every score in it. The ranges of highest bound are split first, and
the search ends when none can hold a document better than those found. The best
documents found carry over to the task's next ones, so that most of these are
ruled out in large ranges.

Items are taken a bounded number at a time; for each such set the documents are
read twice, to count how common its terms are and to search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.treap import Treap

#: Items whose terms travel to the tasks together.
ITEMS_AT_ONCE = 1000
#: Ranges of documents that are split at once.
SPLIT = 128
#: Every byte as it counts in a term: letters and digits, with small letters, and all beyond ASCII; others as space.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(LETTERS).split()


@dataclass
class Statistics:
    """Documents with a term, all their terms, and how many documents hold each searched term."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        """How much each searched term tells: more, the fewer documents hold it."""
        shares = ((2 * self.documents + 2) / (2 * int(h) + 1) for h in self.holders)
        return np.array([math.floor(1000 * math.log(s)) for s in shares], np.int64)

    def impacts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much a term counts that occurs so many times in documents of these lengths."""
        return 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * lengths * self.documents // self.terms))


def searched_terms(texts: pa.Array, places: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Number of terms of each text, and for each searched term in it: the term's place, the text's and the count."""
    lengths, which, where, times = [], [], [], []
    for i, text in enumerate(texts.cast(pa.binary())):
        words = terms(text.as_py())
        found = Counter(map(places.get, words))
        found.pop(None, None)
        lengths.append(len(words))
        which.extend(found)
        where.extend([i] * len(found))
        times.extend(found.values())
    return tuple(np.array(x, np.int64) for x in (lengths, which, where, times))


def count_terms(docs: DataFrame, places: dict[bytes, int]) -> Statistics:
    """What weighing needs to know of all documents; each task sums up its own."""
    size = len(places)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            lengths, which, _, _ = searched_terms(batch.column("text"), places)
            total[:size] += np.bincount(which, minlength=size)
            total[size:] += (lengths > 0).sum(), lengths.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "count"])

    total = np.zeros(size + 2, np.int64)
    counts = docs.select(F.col("text").cast("string")).mapInArrow(of_task, "place long, count long")
    for place, count in counts.groupBy("place").agg(F.sum("count")).collect():
        total[place] = count
    return Statistics(int(total[size]), int(total[size + 1]), total[:size])


@dataclass
class Found:
    """The best documents so far, best first; of equal scores the smaller id is better."""

    most: int
    ids: np.ndarray
    scores: np.ndarray

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]

    def could_enter(self, bounds: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.most:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (bounds > 0) & (first_ids < self.ids[-1])


def search(grid: Treap, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, found: Found) -> None:
    """Add to ``found`` the documents that score best for the terms in ``rows`` of the grid.

    ``ids`` are the documents' ids in rising order, one for each column.
    """
    top = np.zeros((1, len(rows)), np.int64)
    waiting = [[] for _ in range(grid.levels)] + [[(np.zeros(1, np.int64), top, grid.greatest[-1][top] @ weights)]]
    highest = np.array([-1] * grid.levels + [int(waiting[-1][0][2][0])])
    while True:
        level = int(highest.argmax())
        if not waiting[level]:
            return
        columns, cells, bounds = (np.concatenate(x) for x in zip(*waiting[level], strict=True))
        order = np.argsort(-bounds, kind="stable")
        now, later = order[:SPLIT], order[SPLIT:]
        waiting[level] = [(columns[later], cells[later], bounds[later])] if len(later) else []
        highest[level] = bounds[later[0]] if len(later) else -1
        now = now[found.could_enter(bounds[now], ids[columns[now] << level])]
        if not len(now):
            if bounds[order[0]] < found.scores[-1]:
                return
            continue
        if level == 0:
            found.add(ids[columns[now]], bounds[now])
            continue
        upper = (rows >> level - 1 & 1) * 2
        for half in (0, 1):
            below = grid.quarter(level, cells[now], upper + half)
            bound = grid.greatest[level - 1][below] @ weights
            column = columns[now] * 2 + half
            real = np.flatnonzero(bound)
            real = real[found.could_enter(bound[real], ids[column[real] << level - 1])]
            if len(real):
                waiting[level - 1].append((column[real], below[real], bound[real]))
                highest[level - 1] = max(highest[level - 1], bound[real].max())


def best_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` highest-scoring documents of every item.

    Takes documents (``doc_id``, ``text``) and items (``item_id``, ``text``).
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores
    by smaller ``doc_id``. A document scores by the terms that it shares with the
    item, rare ones, frequent ones within it and short documents counting more;
    a term that the item repeats counts each time. Documents that share none
    aren't returned.

    A null text has no terms. Repeated documents are ranked each; one without
    an id can't be named and isn't, but counts in how common terms are. If an
    ``item_id`` has several texts, their terms count together, equal texts once.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [_best_in_each_task(docs, list(some), schema, most) for some in batched(texts.toLocalIterator(), ITEMS_AT_ONCE)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    together = reduce(DataFrame.union, found or [docs.sparkSession.createDataFrame([], schema)])
    ranked = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best_in_each_task(docs: DataFrame, items: list, schema: str, most: int) -> DataFrame:
    """The ``most`` best documents for each item among those of every task."""
    asked = [Counter(terms(item["text"].encode())) for item in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    statistics = count_terms(docs, places)
    # Frequent terms lie next to one another in the grid, so that the cells of rare ones stay empty.
    row = np.argsort(np.argsort(-statistics.holders, kind="stable"))
    weights = statistics.weights()
    queries = []
    for item, counts in zip(items, asked, strict=True):
        which = np.array([places[t] for t in counts], np.int64)
        queries.append((item["item_id"], row[which], weights[which] * np.array(list(counts.values()), np.int64)))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Found(most, np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid()).sort_by("doc_id")
            lengths, which, where, times = searched_terms(batch.column("text"), places)
            if len(which):
                levels = max(len(places) - 1, len(lengths) - 1, 1).bit_length()
                grid = Treap(row[which], where, statistics.impacts(times, lengths[where]), levels)
                for (_, rows, weight), found in zip(queries, best, strict=True):
                    if len(rows):
                        search(grid, batch.column("doc_id").to_numpy(), rows, weight, found)
        columns = [np.concatenate([getattr(b, x) for b in best]) for x in ("ids", "scores")]
        names = [name for (name, _, _), b in zip(queries, best, strict=True) for _ in b.ids]
        yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(of_task, schema)
