"""Quality reports on small hand-built tables, including repeated and odd rows."""

from __future__ import annotations

from catalog_rank.operators.clean import clean_ratings, credit_rejects
from catalog_rank.operators.profile import duplicate_movie_ids, namesakes, orphan_credits, person_credits
from catalog_rank.operators.ratings import rating_orphans

ITEMS_SCHEMA = "movieId long, title string, year int, genres array<string>, vote_average double, vote_count long"
ROLES_SCHEMA = "movieId long, personId long, name string, role string, character string, job string, department string"
NAME_INDEX_SCHEMA = "name string, name_key string, movieId long, character string, is_cast boolean, is_crew boolean"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_duplicate_movie_ids(spark):
    items = spark.createDataFrame(
        [
            (1, "A", 2000, ["Drama"], 5.0, 1),
            (1, "A", 2000, ["Drama"], 5.0, 1),
            (2, "B", 2001, None, 6.0, None),
            (2, "B2", 2001, None, 6.0, None),
            (2, None, 2001, None, 6.0, None),
            (3, "C", 2002, [], 7.0, 3),
            (None, "D", None, None, 1.0, None),
            (None, "D", None, None, 1.0, None),
        ],
        ITEMS_SCHEMA,
    )
    assert as_set(duplicate_movie_ids(items)) == {(1, 2, 1, True), (2, 3, 2, False)}


def test_namesakes_and_person_credits(spark):
    roles = spark.createDataFrame(
        [
            (1, 10, "Ann Lee", "actor", "X", None, None),
            (2, 11, "Ann  Lee", "crew", None, "Director", "Directing"),
            (2, 10, "Ann Lee", "actor", "Y", None, None),
            (3, 12, "Ánn Lee", "actor", "Z", None, None),
        ],
        ROLES_SCHEMA,
    )
    assert as_set(namesakes(roles)) == {("ann lee", 2, 2)}
    index = spark.createDataFrame(
        [
            ("Ann Lee", "ann lee", 1, "X", True, False),
            ("Ann  Lee", "ann lee", 2, "Y", True, True),
            ("Ánn Lee", "ánn lee", 3, "Z", True, False),
        ],
        NAME_INDEX_SCHEMA,
    )
    assert as_set(person_credits(index)) == {("ann lee", "Ann  Lee", 2, 2, 1), ("ánn lee", "Ánn Lee", 1, 1, 0)}


def test_orphan_credits_and_ratings(spark):
    items = spark.createDataFrame([(1, "A", 2000, [], 5.0, 1), (None, "B", None, None, 5.0, None)], ITEMS_SCHEMA)
    roles = spark.createDataFrame(
        [
            (1, 10, "Ann Lee", "actor", "X", None, None),
            (9, 10, "Ann Lee", "actor", "X", None, None),
            (9, 11, "Bo Kim", "crew", None, "Editor", "Editing"),
            (9, 11, "Bo Kim", "actor", "Q", None, None),
        ],
        ROLES_SCHEMA,
    )
    assert as_set(orphan_credits(roles, items)) == {(9, 3, 2)}
    raw = spark.createDataFrame(
        [("1", "1", "4.0", "1"), ("2", "9", "NaN", "2"), ("2", "9", "3.0", "3"), (None, "9", None, None), ("3", "x", "1", "4")],
        "userId string, movieId string, rating string, timestamp string",
    )
    assert as_set(rating_orphans(clean_ratings(raw), items)) == {(9, 3, 1)}


def test_credit_rejects(spark):
    # made up for the test: null, malformed and incomplete credit cells
    credits = spark.createDataFrame(
        [
            ("1", None, "[{'id': 5, 'name': 'A'}, {'id': None, 'name': 'B'}]"),
            ("2", "[{'id': 1, 'name': 'C'", "[{'id': 6, 'name': None}]"),
            ("1997-08-20", "[{'id': 7, 'name': 'D'}, {'id': 8, 'name': 'E'}]", None),
        ],
        "id string, cast string, crew string",
    )
    got = {(r.kind, r.reason): r.n for r in credit_rejects(credits).collect()}
    assert got == {
        ("cast", "null_cell"): 1,
        ("cast", "malformed_cell"): 1,
        ("cast", "bad_movie_id"): 2,
        ("crew", "null_cell"): 1,
        ("crew", "missing_person"): 2,
    }


def test_dedupe_by_key_survivor_rules(spark):
    from catalog_rank.operators.clean import dedupe_by_key

    rows = spark.createDataFrame(
        [
            ("1", "b", None),
            ("1", "a", "z"),
            ("1", "a", None),
            (None, "x", "1"),
            (None, "x", "1"),
            (" 1", "q", "q"),
        ],
        "id string, title string, note string",
    )
    got = as_set(dedupe_by_key(rows, ["id"]))
    assert got == {("1", "a", "z"), (None, "x", "1"), (" 1", "q", "q")}


def test_index_first_rows_and_flags(spark):
    from catalog_rank.operators.index import crew_index, name_index

    roles = spark.createDataFrame(
        [
            (1, 10, "Ann Lee", "actor", "Zed", None, None),
            (1, 10, "Ann Lee", "actor", "Amy", None, None),
            (1, 11, "ANN LEE", "crew", None, "Writer", "Writing"),
            (1, 11, "ANN LEE", "crew", None, "Director", "Directing"),
            (2, 12, "Bo Kim", "crew", None, None, "Sound"),
        ],
        ROLES_SCHEMA,
    )
    assert as_set(name_index(roles)) == {
        ("ANN LEE", "ann lee", 1, None, True, True),
        ("Bo Kim", "bo kim", 2, None, False, True),
    }
    assert as_set(crew_index(roles)) == {
        ("ANN LEE", "ann lee", 1, "Director", "Directing"),
        ("Bo Kim", "bo kim", 2, None, "Sound"),
    }
