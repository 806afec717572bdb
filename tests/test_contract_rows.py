"""Results worked out by hand for rows that exports rarely hold."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from catalog_rank.functions.nested import GENRE_SCHEMA, parse_records
from catalog_rank.functions.numbers import epoch_seconds_to_timestamp
from catalog_rank.operators.clean import credit_rejects
from catalog_rank.operators.profile import person_genre_profile
from catalog_rank.operators.rank import rating_stats
from catalog_rank.operators.ratings import user_rating_activity


def test_text_after_a_nested_list_is_bad_syntax(spark):
    cells = ["[{'id': 1, 'name': 'A]'}]", "[{'id': 1, 'name': 'A'}][{'id': 2, 'name': 'B'}]", "[{'id': 1, 'name': 'A'}] junk]"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_records(F.col("c"), GENRE_SCHEMA).alias("r"))
    assert [r.r and [tuple(x) for x in r.r] for r in rows.collect()] == [[(1, "A]")], None, None]


def test_other_types_in_text_fields_are_null(spark):
    cells = [
        "[{'id': 1, 'name': 7}, {'id': 2, 'name': 'B'}, {'name': -1.5e3, 'id': 3}]",
        """[{'id': 1, 'name': {'a': "}"}}, {'id': 2, 'name': ['x', 2]}, {'id': 3, 'name': true}]""",
        """[{'id': 1, 'name': "'name': 7, "}, {'id': 2, 'name' : None}]""",
        "[{'id': 1, 'name': 7x}]",
    ]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_records(F.col("c"), GENRE_SCHEMA).alias("r"))
    assert [r.r and [tuple(x) for x in r.r] for r in rows.collect()] == [
        [(1, None), (2, "B"), (3, None)],
        [(1, None), (2, None), (3, None)],
        [(1, "'name': 7, "), (2, None)],
        None,
    ]


def test_epoch_milliseconds_are_a_late_but_valid_instant(spark):
    seconds = spark.createDataFrame([(1234567890000,), (2**62,), (None,)], "s long")
    back = seconds.select(F.unix_micros(epoch_seconds_to_timestamp(F.col("s"))).alias("u")).collect()
    assert [r.u for r in back] == [1234567890000 * 10**6, None, None]


@pytest.mark.parametrize("rating", [6.1, 8.7])
def test_equal_ratings_do_not_deviate(spark, rating):
    items = spark.createDataFrame([(rating, 2000)] * 7, "vote_average double, year int")
    assert rating_stats(items).first().sigma == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_cells_of_a_bad_id_count_nothing(spark, ansi):
    record = "[{'id': 1, 'name': 'A'}]"
    rows = spark.createDataFrame([("x", None, record), ("y", None, None)], "id string, cast string, crew string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = {tuple(r) for r in credit_rejects(rows).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == {("cast", "null_cell", 2), ("crew", "null_cell", 1), ("crew", "bad_movie_id", 1)}


def test_user_activity(spark):
    a, b = datetime(2020, 1, 1), datetime(2021, 1, 1)
    rows = [(1, 5, 3.0, a), (1, 5, 3.0, a), (1, 6, 1.0, b), (1, None, 2.0, None), (2, 5, float("nan"), a), (None, 5, 1.0, a), (3, None, 1.0, None)]
    found = user_rating_activity(spark.createDataFrame(rows, "userId long, movieId long, rating double, ts timestamp"))
    assert sorted(map(tuple, found.collect())) == [(1, 4, 2, a, b), (3, 1, 0, None, None)]


def test_person_genres(spark):
    names = spark.createDataFrame([("ann", 1), ("ann", 1), ("ann", 2), ("bo", 3)], "name_key string, movieId long")
    genres = spark.createDataFrame([("Drama", 1), ("Drama", 1), ("Drama", 2), ("War", 2), (None, 3)], "genre string, movieId long")
    assert sorted(map(tuple, person_genre_profile(names, genres).collect())) == [("ann", "Drama", 2), ("ann", "War", 1)]
