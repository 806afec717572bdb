"""Word search, rating history and similar movies, against plain Python on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from handmade import MOVIE_SCHEMA

from catalog_rank.operators import similarity
from catalog_rank.operators.rating_history import before_each_rating, trending_movies
from catalog_rank.operators.similarity import similar_movies, twin_movies
from catalog_rank.operators.text_search import text_search
from catalog_rank.sources.raw import MOVIE_META_COLUMNS

EVENTS = "userId long, movieId long, rating double, ts timestamp"
START = datetime(2020, 1, 1)


def movie(mid, title, overview, tagline=None, rating="5.0"):
    row = dict.fromkeys(MOVIE_META_COLUMNS) | {"id": mid, "title": title, "overview": overview, "tagline": tagline, "vote_average": rating}
    return tuple(row[c] for c in MOVIE_META_COLUMNS)


def test_words_find_movies(spark):
    rows = [
        movie("1", "Isle", "A SECRET island.", "Secret!"),
        movie("2", "Case", "The murder on the island, and one more murder"),
        movie("3", "Else", "nothing of that kind"),
        movie("3", "Else", None, "secret"),
        movie("4", "Dropped", "secret island murder", rating="11"),
        movie("x", "No id", "murder"),
        movie("5", "Empty", None),
    ]
    found = text_search(spark.createDataFrame(rows, MOVIE_SCHEMA), "Murder, secret-island; SECRET", k=3).collect()
    lengths = [4, 9, 4, 1, 0]
    mean = sum(lengths) / 5

    def part(holders, times, length):
        return math.log(1 + (5 - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)

    wanted = {1: part(2, 2, 4) + part(2, 1, 4), 2: part(1, 2, 9) + part(2, 1, 9), 3: part(2, 1, 1)}
    order = sorted(wanted, key=lambda m: -wanted[m])
    assert [(r.rank, r.movieId) for r in found] == list(enumerate(order, 1))
    assert all(r.score == pytest.approx(wanted[r.movieId]) for r in found)
    for words in ("", "absent", "?!"):
        assert text_search(spark.createDataFrame(rows, MOVIE_SCHEMA), words).count() == 0
    assert text_search(spark.createDataFrame([], MOVIE_SCHEMA), "secret").count() == 0


def events(n, users, movies, days, seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        m = 5 if rng.random() < 0.3 else rng.randrange(movies)
        at = START + timedelta(hours=rng.randrange(days * 24), minutes=rng.choice([0, 0, 30]))
        rows.append((rng.randrange(users), m, rng.randrange(1, 11) / 2, at))
    return rows


def test_earlier_ratings_count(spark):
    rows = events(600, 40, 12, 3)
    odd = [(1, None, 3.0, START), (1, 5, None, START), (1, 5, math.nan, START), (1, 5, math.inf, START), (1, 5, 3.0, None)]
    rows += [rows[0], (None, 5, 2.0, START + timedelta(hours=5))]
    found = before_each_rating(spark.createDataFrame(rows + odd, EVENTS)).collect()
    wanted = []
    for u, m, r, t in rows:
        earlier = [x for _, n, x, s in rows if n == m and s < t]
        wanted.append((u, m, r, t, len(earlier), sum(earlier) / len(earlier) if earlier else None))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize(("n", "movies", "days", "half_life"), [(900, 40, 30, 2), (60, 15, 900, 7), (40, 30, 4000, 3)])
def test_heat_of_every_day(spark, n, movies, days, half_life):
    rows = events(n, 9, movies, days, seed=n)
    found = defaultdict(list)
    for r in trending_movies(spark.createDataFrame([*rows, (1, 1, math.nan, START), (1, 1, 1.0, None)], EVENTS), 4, half_life).orderBy("rank").collect():
        found[r.day].append((r.movieId, round(r.heat, 6)))
        assert r.rank == len(found[r.day])
    wanted = {}
    for day in sorted({t.date() for *_, t in rows}):
        heat = defaultdict(float)
        for _, m, _, t in rows:
            if t.date() <= day:
                heat[m] += 2 ** (-(day - t.date()).days / half_life)
        best = sorted((-round(h, 6), m) for m, h in heat.items() if round(h, 6) > 0)[:4]
        wanted[day] = [(m, -h) for h, m in best]
    assert isinstance(next(iter(wanted)), date) and {d: [m for m, _ in f] for d, f in found.items()} == {d: [m for m, _ in w] for d, w in wanted.items()}
    assert all(h == pytest.approx(g, abs=2e-6) for d in wanted for (_, h), (_, g) in zip(found[d], wanted[d], strict=True))


def test_movies_rated_alike(spark):
    rows = events(1500, 30, 25, 40, seed=4) + [(None, 5, 1.0, START), (70, 1, 4.0, START), (71, None, 4.0, START)]
    last = {}
    for u, m, r, t in sorted((r for r in rows if None not in r), key=lambda r: (r[3], r[2])):
        last[u, m] = r
    by_user, by_movie = defaultdict(dict), defaultdict(dict)
    for (u, m), r in last.items():
        by_user[u][m] = r
    for u, rated in by_user.items():
        for m, r in rated.items():
            by_movie[m][u] = r - sum(rated.values()) / len(rated)
    wanted = {}
    for a, x in by_movie.items():
        near = []
        for b, y in by_movie.items():
            both = x.keys() & y.keys()
            if a != b and len(both) >= 5:
                s = sum(x[u] * y[u] for u in both) / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
                if round(s, 6) > 0:
                    near.append((-round(s, 6), b, len(both)))
        wanted |= {(a, i): (b, n) for i, (_, b, n) in enumerate(sorted(near)[:3], 1)}
    found = {(r.movieId, r.rank): (r.similar_id, r.n_users) for r in similar_movies(spark.createDataFrame(rows, EVENTS), 3).collect()}
    assert found == wanted and len(found) > 30


def test_pairs_of_movies_are_not_shuffled(spark):
    """One user's list makes pairs by the square of its length, so no exchange may hold them before they are counted."""
    rows = [(u, m, float((u * m) % 7), START) for u in range(6) for m in range(400)]
    taken = similar_movies(spark.createDataFrame(rows, EVENTS), 2)
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and not re.search(r"hashpartitioning\(movieId#\w+, other_id", plan)
    assert taken.where("n_users = 6").count() == taken.count() > 400


@pytest.mark.parametrize("at_once", [1, 7, 50])
def test_lists_of_users_in_small_parts(spark, monkeypatch, at_once):
    """However few ratings are paired at once, the sums are those of all."""
    rated = [[(5, 1.0), (3, 4.0), (8, 2.5)], [(3, 1.0), (8, 5.0)], [(5, 2.0), (8, 3.0), (9, 1.0), (3, 0.5)]]
    means = [sum(r for _, r in user) / len(user) for user in rated]
    kind = pa.list_(pa.struct([("movieId", pa.int64()), ("rating", pa.float64())]))
    lists = pa.array([[{"movieId": m, "rating": r} for m, r in user] for user in rated], kind)
    monkeypatch.setattr(similarity, "SENT", at_once)
    monkeypatch.setattr(similarity, "PAIRED", at_once)
    sent = [r for b in similarity._send(2)(iter([pa.RecordBatch.from_arrays([lists, pa.array(means)], ["rated", "mean"])])) for r in b.to_pylist()]
    batch = pa.RecordBatch.from_pylist(sorted(sent, key=lambda r: r["group"]), similarity.RATED_SCHEMA)
    found = {(r["movieId"], r["other_id"]): (r["n_users"], r["product"]) for b in similarity._pair(2, 1)(iter([batch])) for r in b.to_pylist()}
    wanted = defaultdict(lambda: (0, 0.0))
    for user, mean in zip(rated, means, strict=True):
        for i, (a, x) in enumerate(user):
            for b, y in user[i + 1 :]:
                wanted[a, b] = (wanted[a, b][0] + 1, wanted[a, b][1] + (x - mean) * (y - mean))
    assert found == {k: (n, pytest.approx(p)) for k, (n, p) in wanted.items() if p > 0} and found


def test_nearly_equal_casts(spark):
    rng = random.Random(9)
    casts = {i: set(rng.sample(range(60), rng.randrange(3, 14))) for i in range(120)}
    for i in range(120, 200):
        like = casts[rng.randrange(120)]
        casts[i] = set(rng.sample(sorted(like), max(len(like) - rng.randrange(3), 1))) | set(rng.sample(range(60), rng.randrange(2)))
    rows = [(i, f"n{n}") for i, names in casts.items() for n in names]
    found = twin_movies(spark.createDataFrame([*rows, rows[0], (None, "n1"), (1, None)], "movieId long, name_key string"))
    wanted = set()
    for a, x in casts.items():
        for b, y in casts.items():
            if a < b and min(len(x), len(y)) >= 5 and len(x & y) >= 0.8 * len(x | y):
                wanted.add((a, b, len(x & y), len(x & y) / len(x | y)))
    assert {tuple(r) for r in found.collect()} == wanted and len(wanted) > 20
