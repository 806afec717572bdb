"""A hand-worked catalog: four movies, three people, scores computable by hand.

All rows are made up for the tests. Ratings have mean 7 and deviation 1; years
span 1990-2010. Ann Lee acts in movie 1 and directs and writes movie 2; Cy Poe
plays two characters in movie 3 and produces it.
"""

from __future__ import annotations

from catalog_rank.sources.raw import MOVIE_META_COLUMNS


def _movie(mid, title, date, genres, rating, votes):
    row = dict.fromkeys(MOVIE_META_COLUMNS)
    row.update(id=mid, title=title, release_date=date, genres=genres, vote_average=rating, vote_count=votes)
    return tuple(row[c] for c in MOVIE_META_COLUMNS)


MOVIES = [
    _movie("1", "Alpha", "1990-05-01", "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'romance'}]", "8.0", "100"),
    _movie("2", "Beta", "2000", "[{'id': 1, 'name': ' Drama '}]", "6.0", "50"),
    _movie("3", "Gamma", "2010-01-01", "[{'id': 3, 'name': 'Comedy'}]", "8.0", "10"),
    _movie("4", "Delta", "10/30/1995", "[]", "6", None),
    _movie("5", "Rejected", "2001-01-01", "[{'id': 1, 'name': 'Drama'}]", "10.1", "3"),
]


def _cast(pid, name, character, order):
    return (
        f"{{'cast_id': {order}, 'character': '{character}', 'credit_id': 'c{pid}{order}', 'gender': 1, "
        f"'id': {pid}, 'name': '{name}', 'order': {order}, 'profile_path': None}}"
    )


def _crew(pid, name, job, department):
    return (
        f"{{'credit_id': 'k{pid}{job}', 'department': '{department}', 'gender': 2, 'id': {pid}, "
        f"'job': '{job}', 'name': '{name}', 'profile_path': None}}"
    )


CREDITS = [
    ("1", "[" + _cast(10, "Ann Lee", "Sam", 0) + ", " + _cast(11, "bo KIM", "Max", 1) + "]", "[]"),
    ("2", "[]", "[" + _crew(10, "Ann Lee", "Director", "Directing") + ", " + _crew(10, "Ann Lee", "Writer", "Writing") + "]"),
    (
        "3",
        "[" + _cast(12, "Cy Poe", "A", 0) + ", " + _cast(12, "Cy Poe", "B", 1) + "]",
        "[" + _crew(12, "Cy Poe", "Producer", "Production") + "]",
    ),
]

MOVIE_SCHEMA = ", ".join(f"{c} string" for c in MOVIE_META_COLUMNS)
CREDIT_SCHEMA = "id string, cast string, crew string"


def raw_tables(spark):
    return (
        spark.createDataFrame(MOVIES, MOVIE_SCHEMA),
        spark.createDataFrame(CREDITS, CREDIT_SCHEMA),
    )
