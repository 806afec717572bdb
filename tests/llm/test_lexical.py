"""Ranked word search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from catalog_rank.llm import lexical
from catalog_rank.llm.treap import Treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, most):
    """Every item's best documents by scoring them all."""
    counts = [(i, Counter(words(t)), len(words(t))) for i, t in docs]
    n, length = sum(c > 0 for _, _, c in counts), sum(c for _, _, c in counts)
    found = {}
    for item, text in items:
        scores = []
        for doc, tf, size in counts:
            score = 0
            for t in words(text):
                df = sum(t in other for _, other, _ in counts)
                m = 75 + 25 * size * n // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) if tf[t] else 0
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found[item] = [(d, -s) for s, d in sorted(scores)[:most]]
    return {k: v for k, v in found.items() if v}


def rows(found):
    out = {}
    for r in found.orderBy("rank").collect():
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


@pytest.mark.parametrize("split", [2, 128])
def test_best_documents_equal_scoring_all(spark, split, monkeypatch):
    monkeypatch.setattr(lexical, "SPLIT", split)
    rng = random.Random(5)
    vocabulary = [f"{'É' * (i % 3 == 0)}w{i}" for i in range(120)]
    shares = [1 / (i + 1) for i in range(120)]
    docs = [(i, " ".join(rng.choices(vocabulary, shares, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(500 + i, docs[7][1].upper()) for i in range(60)] + [(600, None), (601, ""), (602, "--!"), (603, "w1\x00w2_w3-É" * 3000), (None, "w9 w9")]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(25)] + [(30, None), (31, "nowhere"), (32, ""), (33, docs[7][1])]
    schema = "{} long, text string, rank int, score long".format
    found = lexical.best_documents(
        spark.createDataFrame([(*d, 0, 0) for d in docs], schema("doc_id")).repartition(3),
        spark.createDataFrame([(*i, 0, 0) for i in [*items, items[0]]], schema("item_id")),
    )
    assert rows(found) == ranked(docs, items, 20)


def test_items_in_several_sets_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 2)
    docs = [(1, "a b c"), (1, "a b c"), (2, "b d"), (3, "e")]
    items = [("x", "a"), ("y", "b b"), ("z", "d e"), (None, "e"), ("v", "c")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id string, text string")
    assert rows(lexical.best_documents(table, asked)) == ranked(docs, items, 20)
    assert lexical.best_documents(table.limit(0), asked).count() == 0
    assert lexical.best_documents(table, asked.limit(0)).count() == 0


def test_quarters_lead_to_every_value():
    rng = np.random.default_rng(0)
    cells = np.unique(rng.integers(0, 50, (300, 2)), axis=0)
    values = rng.integers(1, 1000, len(cells))
    grid = Treap(cells[:, 0], cells[:, 1], values, 6)
    full = np.zeros((64, 64), int)
    full[cells[:, 0], cells[:, 1]] = values
    rows, columns = (x.ravel() for x in np.indices((64, 64)))
    place = np.zeros(64 * 64, int)
    for level in range(6, 0, -1):
        size = 1 << level
        greatest = full.reshape(64 // size, size, 64 // size, size).max(axis=(1, 3))
        assert (grid.greatest[level][place] == greatest[rows >> level, columns >> level]).all()
        place = grid.quarter(level, place, (rows >> level - 1 & 1) * 2 + (columns >> level - 1 & 1))
    assert (grid.greatest[0][place] == full.ravel()).all()
