"""Publishing, reading back and profiling the catalog in storage."""

from __future__ import annotations

import os

import pytest
from handmade import raw_tables
from pyspark.sql import functions as F

from catalog_rank.operators.index import genre_index
from catalog_rank.operators.match import Request
from catalog_rank.operators.rank import search
from catalog_rank.plans.catalog_job import catalog_in_memory, publish_catalog, table_counts, table_preview
from catalog_rank.sources.catalog import TABLE_NAMES, read_catalog, read_genre_index, write_genre_index, write_movies
from catalog_rank.sources.raw import input_cap, read_csv_lines, read_csv_multiline


def counts(df):
    return {r.table: r.rows for r in df.collect()}


def test_publish_then_read_back_equals_memory(spark, scratch):
    movie_meta, credit_rows = raw_tables(spark)
    got = counts(publish_catalog(spark, movie_meta, credit_rows, scratch))
    assert got == {"Movies": 4, "Roles": 6, "GenreIndex": 5, "ActorIndex": 4, "CrewIndex": 2}
    stored, memory = read_catalog(spark, scratch), catalog_in_memory(movie_meta, credit_rows)
    for name in TABLE_NAMES:
        a, b = stored.table(name), memory.table(name)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_search_over_storage_equals_search_in_memory(spark, scratch):
    movie_meta, credit_rows = raw_tables(spark)
    publish_catalog(spark, movie_meta, credit_rows, scratch)
    request = Request.parse("Ann Lee, Bo Kim", "Drama, Romance")
    stored = [tuple(r) for r in search(read_catalog(spark, scratch), request, 10).collect()]
    memory = [tuple(r) for r in search(catalog_in_memory(movie_meta, credit_rows), request, 10).collect()]
    assert stored == memory


@pytest.mark.parametrize("request_text", [("Ann Lee, Bo Kim", "Drama, Romance"), (None, None), ("Nobody", "Noir")])
def test_stored_search_equals_search_in_memory(spark, scratch, request_text):
    movie_meta, credit_rows = raw_tables(spark)
    publish_catalog(spark, movie_meta, credit_rows, scratch)
    request = Request.parse(*request_text)
    memory = [tuple(r) for r in search(catalog_in_memory(movie_meta, credit_rows), request, 3).collect()]
    stored = [tuple(r) for r in search(read_catalog(spark, scratch), request, 3).collect()]
    assert stored == memory


def test_tables_in_a_fixed_number_of_files(spark, scratch):
    publish_catalog(spark, *raw_tables(spark), scratch, partitions=3)
    for name, rows in {"Movies": 4, "Roles": 6}.items():
        table = read_catalog(spark, scratch).table(name)
        assert table.count() == rows and 1 < len(table.inputFiles()) <= 3
        files = table.select("movieId", F.input_file_name().alias("file")).distinct()
        assert files.count() == table.select("movieId").distinct().count()


def test_rerun_replaces_earlier_output(spark, scratch):
    movie_meta, credit_rows = raw_tables(spark)
    capped = counts(publish_catalog(spark, movie_meta, credit_rows, scratch, cap=1))
    assert capped["Movies"] <= 1 and capped["Roles"] <= 6
    full = counts(publish_catalog(spark, movie_meta, credit_rows, scratch))
    assert full["Movies"] == 4 and full["GenreIndex"] == 5


def test_input_cap(spark):
    movie_meta, _ = raw_tables(spark)
    assert input_cap(movie_meta, 0).count() == 5
    assert input_cap(movie_meta, None).count() == 5
    assert input_cap(movie_meta, 2).count() == 2
    assert input_cap(movie_meta, 50).count() == 5
    with pytest.raises(ValueError):
        input_cap(movie_meta, -1)


def test_partitioned_genre_index_round_trip(spark, scratch):
    items = spark.createDataFrame(
        [(1, ["Action & Adventure", "Sci/Fi"]), (2, [""]), (3, None), (4, []), (5, ["Drama", "Drama"]), (None, ["Drama"])],
        "movieId long, genres array<string>",
    )
    path = os.path.join(scratch, "genres")
    write_genre_index(genre_index(items), path)
    back = sorted((r.genre or "", r.movieId or 0) for r in read_genre_index(spark, path).collect())
    expected = sorted(
        [("Action & Adventure", 1), ("Sci/Fi", 1), ("", 2), ("", 3), ("", 4), ("Drama", 5), ("Drama", 5), ("Drama", 0)]
    )
    assert back == expected
    assert {r.genre for r in read_genre_index(spark, path).where("genre IS NULL").collect()} == {None}


def test_profile_skips_missing_tables(spark, scratch):
    movie_meta, _ = raw_tables(spark)
    from catalog_rank.operators.clean import clean_items

    write_movies(clean_items(movie_meta), scratch)
    assert counts(table_counts(spark, scratch)) == {"Movies": 4}
    assert table_counts(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_profile_fails_on_unreadable_table(spark, scratch):
    os.makedirs(os.path.join(scratch, "Roles"))
    with open(os.path.join(scratch, "Roles", "part-0.parquet"), "w") as f:
        f.write("not parquet")  # made up for the test: a corrupt table file
    with pytest.raises(Exception):
        table_counts(spark, scratch).collect()


def test_preview_shows_first_rows(spark, scratch):
    movie_meta, credit_rows = raw_tables(spark)
    publish_catalog(spark, movie_meta, credit_rows, scratch)
    preview = table_preview(spark, scratch, 2).collect()
    assert {r.table for r in preview} == set(TABLE_NAMES)
    assert all(r.position in (1, 2) for r in preview)


def test_csv_readers(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    with open(path, "w", newline="") as f:
        # made up for the test: quoted cells with a line break, commas and doubled quotes
        f.write('id,title,vote_average\n1,"say ""hi"", ok",7.0\n2,"two\nlines",\n3,,""\n')
    got = sorted(tuple(r) for r in read_csv_multiline(spark, path).collect())
    assert got == [("1", 'say "hi", ok', "7.0"), ("2", "two\nlines", None), ("3", None, None)]

    ratings = os.path.join(scratch, "ratings.csv")
    with open(ratings, "w", newline="") as f:
        f.write('userId,movieId,rating,timestamp\n1,5,"3,5",1234567890.0\n2,5,,\n')
    got = sorted(tuple(r) for r in read_csv_lines(spark, ratings).collect())
    assert got == [("1", "5", "3,5", "1234567890.0"), ("2", "5", None, None)]
