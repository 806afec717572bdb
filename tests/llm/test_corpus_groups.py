"""Operators that compare or share out documents, against brute force on small tables."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_rank.llm import decontamination, lines, mixing, sharding, simhash
from catalog_rank.llm.components import components

DOCS = "doc_id long, text string, lang string, source string"


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    wanted = smallest_reachable({n for link in links for n in link}, links)
    assert found == {n: r for n, r in wanted.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("cell_limit", [40, 20_000])
def test_links_connect_all_close_fingerprints(spark, cell_limit):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 64, 30, dtype=np.uint64)
    prints = set(centres.tolist())
    for _ in range(400):
        flipped = int(rng.choice(centres[:6]))
        for bit in rng.choice(64, rng.integers(1, 7), replace=False):
            flipped ^= 1 << int(bit)
        prints.add(flipped)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, cell_limit)
    close = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    linked = [(r.a % (1 << 64), r.b % (1 << 64)) for r in found.collect()]
    assert smallest_reachable(prints, linked) == smallest_reachable(prints, close)


def test_near_duplicates_of_odd_rows(spark):
    rng = random.Random(8)
    long = [f"w{rng.randrange(500)}" for _ in range(800)]
    changed = [*long[:400], "other", *long[401:]]
    rows = [(7, " ".join(long)), (3, " ".join(changed).upper()), (9, "a b"), (5, None), (4, ""), (4, ""), (None, "a  b"), (8, "c d e f g")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS).withColumn("near_id", F.lit(1))
    groups = defaultdict(list)
    for r in simhash.near_duplicates(docs).collect():
        groups[r.component_id].append(r.doc_id)
    assert {k: sorted(v, key=str) for k, v in groups.items()} == {3: [3, 7], 4: [4, 4, 5], 8: [8], 9: [9, None]}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 8, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_one_id_stay_if_they_have_no_copy(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(1, b), (7, a), (7, b), (9, c), (9, d), (None, d), (None, "x y z"), (None, "x y z")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").withColumn("near_id", F.lit(0)))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, b), (7, a), (9, c), (9, d), (None, "x y z")], key=str)


def test_fingerprint_is_a_majority_vote():
    import xxhash

    text = "The cat sat on the mat and the cat sat on it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) == wanted
    assert simhash.fingerprint(b" \n", 4) == 0


def test_leaks_are_found_by_containment(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    item, other = words(30), words(12)
    partly = [*item[:27], "x", "y", "z"]  # 23 of 26 shingles
    less = [*item[:20], *words(10)]  # 16 of 26
    texts = [
        " ".join(words(3000) + item + words(3000)),
        "— ".join(words(50) + item + words(9)).upper(),
        " ".join(partly),
        " ".join(less),
        " ".join(words(500)),
        None,
        "",
        "short item",
        "a short item here",
    ]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, texts[0], None, None)], DOCS)
    items = [(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "Short item!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 1.0, (2, 1): pytest.approx(23 / 26), (7, 5): 1.0}
    clean = decontamination.without_leaks(docs.withColumn("leaked_id", F.lit(0)), benchmark)
    assert sorted((r.doc_id for r in clean.collect()), key=str) == [3, 4, 5, 6, 8, None]
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_equal_comparing_every_pair(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    opening = rng.choices(vocabulary, k=8)  # a phrase that many items begin with
    items = [(i, opening + rng.choices(vocabulary, k=rng.randrange(5, 40))) for i in range(60)]
    items += [(100 + i, items[0][1]) for i in range(20)] + [(200, ["only", "three", "words"])]
    texts = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(60)) + opening
        held = list(rng.choice(items)[1])
        if i % 3 == 0:
            held[rng.randrange(len(held))] = "changed"
        texts.append((i, text + held[: rng.choice([99, 99, len(held) * 3 // 4])]))

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    wanted = {}
    for doc, text in texts:
        for item, words in items:
            share = len(shingles(words) & shingles(text)) / len(shingles(words))
            if share >= 0.8:
                wanted[doc, item] = share
    docs, asked = ([(i, " ".join(w)) for i, w in rows] for rows in (texts, items))
    docs, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.leaked_items(docs, asked).collect()}
    # A document may hold a shorter item's words without these being a shingle of its own.
    assert {k: v for k, v in found.items() if k[1] != 200} == {k: pytest.approx(v) for k, v in wanted.items() if k[1] != 200}
    worded = spark.createDataFrame(items, "item long, words array<string>")
    opening_hash = {r.shingle for r in decontamination._hashed(spark.createDataFrame([(1, opening)], "item long, words array<string>"), "item").collect()}
    assert not opening_hash & {r.shingle for r in decontamination.sketches(worded.where("item < 60")).collect()}


def test_targets_are_shared_by_weight_within_bounds(spark):
    sizes = spark.createDataFrame([("a", 600), ("a", 400), ("b", 10), ("c", 500), (None, 90), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30, d at 0, and the last, without a name, weighs 2; a, c and it share 1570 by 1, 3 and 2, but it stops at 270.
    assert found == {"a": pytest.approx(325), "b": 30, "c": pytest.approx(975), "d": 0, None: 270}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), None, rng.choice(["big"] * 8 + ["a", "b", "", None])) for i in range(3000)]
    rows += [(9000, None, None, "a"), (9001, "", None, None), (9002, "w w", None, "b"), (9002, "w w", None, "b")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(taken.values()) <= sum(r.size for r in found)
    assert all(abs(taken[s] - target[s]) <= 120 for s in target)
    assert sorted(found, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id < 9000").count() == sum(r.copies for r in found if r.doc_id < 9000)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_without_id_are_mixed_too(spark):
    rows = [(i if i % 3 else None, f"w{i} " * (5 + i % 4), None, "a") for i in range(60)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, mixed), key=str) == sorted(rows, key=str)
    assert mixing.mixed_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_fit_their_limit(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randint(0, 900), None, None) for i in range(400)]
    rows += [(500, "y" * 9000, None, None), (501, None, None, None)] + [(600, "z" * 700, None, None)] * 30 + [(None, "q", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.assign_shards(docs.withColumn("place", F.lit(1)), 4000).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted((r[:2] for r in rows), key=str)
    held = defaultdict(list)
    for r in found:
        held[r.shard].append(r)
    for shard in held.values():
        size = sum(len(r.text or "") for r in shard)
        assert shard[0].shard_bytes == size
        assert size <= 4000 or len(shard) == 1
    names = [s for s in held if set(s) <= {"0", "1"}]
    assert len(names) > 30 and not any(a != b and b.startswith(a) for a in names for b in names)
    assert {r.shard for r in sharding.assign_shards(docs.where("doc_id < 3")).collect()} == {"all"}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_later_repeats_are_cut(spark):
    def line(i, n):
        return " ".join(f"{i}.{k}" for k in range(n))

    passage = [line("p", 20), "", line("q", 25), line("r", 10), line("s", 3)]
    long = line("long", 60)
    rows = [
        (1, "\n".join(["one", *passage, "end"])),
        (2, "\n".join(["two", line("t", 70), *passage, "fin", long])),
        (3, "\n".join([passage[0], "three", long, "", "x", long])),
        (4, "\n".join(passage[:2])),
        (5, None),
        (6, ""),
        (7, "\n".join(["one", *passage, "end"])),
        (7, "\n".join(["one", *passage, "end"])),
        (8, f"put {' '.join(passage).upper()}\ninside {long} a line"),
        (8, f"another text of the same id {long}"),
        (None, long),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("repeats_id", F.lit(1))
    found = defaultdict(set)
    for r in lines.without_repeated_passages(docs).collect():
        found[r.doc_id].add((r.text, r.removed_words))
    assert dict(found) == {
        1: {(rows[0][1], 0)},
        2: {("\n".join(["two", line("t", 70), "fin", long]), 58)},
        3: {("\n".join([passage[0], "three", "x"]), 120)},
        4: {(rows[3][1], 0)},
        5: {(None, 0)},
        6: {("", 0)},
        7: {("", 60)},
        8: {("put\ninside a line", 118), ("another text of the same id", 60)},
        None: {(long, 0)},
    }
    assert lines.without_repeated_passages(docs.limit(0)).count() == 0


def test_no_repeat_of_fifty_words_stays(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(80):
        text = rng.choices(words, k=rng.randrange(120))
        for _ in range(rng.randrange(3) if texts else 0):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            text[rng.randrange(len(text) + 1) :] = source[start : start + rng.randrange(20, 90)] + ["same"] * rng.choice([0, 0, 70])
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    kept = {r.doc_id: r for r in lines.without_repeated_passages(docs).collect()}

    def runs(text, n):
        return {tuple(text[i : i + n]) for i in range(len(text) - n + 1)}

    fifty, short = set(), set()
    for i, text in enumerate(texts):
        left = kept[i].text.split()
        assert len(left) + kept[i].removed_words == len(text)
        assert not runs(left, 50) & fifty
        if not runs(text, lines.LINE_WORDS) & short and len(runs(text, lines.LINE_WORDS)) == max(len(text) - lines.LINE_WORDS + 1, 0):
            assert left == text
        fifty |= runs(text, 50)
        short |= runs(text, lines.LINE_WORDS)
    assert sum(r.removed_words for r in kept.values()) > 500
