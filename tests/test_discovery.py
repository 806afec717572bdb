"""Browsing, suggestions and arrival reports, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from handmade import raw_tables

from catalog_rank.operators.arrivals import late_rating_share, predict_latest_ratings
from catalog_rank.operators.clean import clean_items
from catalog_rank.operators.discovery import collaborators, suggest_names, top_rated_by_genre


def test_few_votes_stay_near_the_mean(spark):
    movies, _ = raw_tables(spark)
    items = clean_items(movies.unionAll(movies))
    found = {(r.genre, r.rank): (r.title, round(r.score, 4)) for r in top_rated_by_genre(items).collect()}
    assert found == {
        ("Drama", 1): ("Alpha", 7.5),
        ("Drama", 2): ("Beta", 6.6667),
        ("Romance", 1): ("Alpha", 7.5),
        ("Comedy", 1): ("Gamma", 7.0909),
    }
    assert top_rated_by_genre(items, k=0).count() == 0


def test_closest_collaborators(spark):
    credits = [("ann", 1), ("ann", 2), ("bo", 1), ("bo", 2), ("bo", 2), ("cy", 1), ("di", 3), ("ed", None)]
    found = collaborators(spark.createDataFrame(credits, "name_key string, movieId long"), k=1)
    assert sorted(map(tuple, found.collect())) == [("ann", 1, "bo", 2), ("bo", 1, "ann", 2), ("cy", 1, "ann", 1)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    names = ["", "a", "bo", "ann lee", "ann leigh", "anne lee", "zoë ray", "zoe rays", "max", "maximilian ode"]
    terms = ["ann lee", "b", "xyz", "an lee", "nn leee", "zoe ray", "axm", "maximilianode", "mxaimilian ode", "aximilian od", "no one near"]
    index = spark.createDataFrame(
        [(n, n, i, True, False) for n in names for i in range(1 + len(n) % 3)],
        "name_key string, name string, movieId long, is_cast boolean, is_crew boolean",
    )
    asked = spark.createDataFrame([(i, "name", t) for t in terms for i in (1, 2)], "request_id long, kind string, term string")
    expected = {}
    for term in set(terms) - set(names):
        distance, _, name = min((edits(term, n), -(1 + len(n) % 3), n) for n in names if n)
        expected[term] = (2, name, distance) if distance <= 2 else (2, None, None)
    assert {r.term: tuple(r)[1:] for r in suggest_names(asked, index).collect()} == expected


def test_late_events_by_day(spark):
    day = 86_400_000
    rows = [(1000, "10"), (1000, "5"), (2000, "7"), (3000, "x"), (day + 1, "10"), (day + 2, "9"), (3 * day, None)]
    found = late_rating_share(spark.createDataFrame(rows, "arrived_ms long, timestamp string")).collect()
    assert sorted(map(tuple, found)) == [(date(1970, 1, 1), 3, 1, pytest.approx(1 / 3)), (date(1970, 1, 2), 2, 1, 0.5)]


def test_latest_rating_is_foretold_from_the_others(spark):
    a, b = datetime(2020, 1, 1), datetime(2021, 1, 1)
    rows = [(1, 1, 4.0, a), (1, 1, 4.0, a), (1, 2, 2.0, b), (2, 1, 5.0, a), (None, 1, 1.0, a), (3, 1, float("inf"), a)]
    found = predict_latest_ratings(spark.createDataFrame(rows, "userId long, movieId long, rating double, ts timestamp"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2.0, pytest.approx(4.5 - 0.5 / 11))]
