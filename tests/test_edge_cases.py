"""Edge cases of ingest and ranking on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalog_rank.operators.clean import build_roles, flatten_credits
from catalog_rank.operators.match import Request
from catalog_rank.operators.rank import population_stats, search, with_features
from catalog_rank.plans.catalog_job import catalog_in_memory
from catalog_rank.sources.raw import MOVIE_META_COLUMNS

MOVIE_SCHEMA = ", ".join(f"{c} string" for c in MOVIE_META_COLUMNS)


def movie(mid, date, genres, rating):
    row = dict.fromkeys(MOVIE_META_COLUMNS)
    row.update(id=mid, title=f"Title {mid}", release_date=date, genres=genres, vote_average=rating, vote_count="1")
    return tuple(row[c] for c in MOVIE_META_COLUMNS)


def test_null_cast_cell_keeps_crew_rows(spark):
    credits = spark.createDataFrame(
        [("7", None, "[{'id': 3, 'name': 'Dee Roe', 'job': 'Editor', 'department': 'Editing'}]")],
        "id string, cast string, crew string",
    )
    rows = [(r.movieId, r.personId, r.role, r.job) for r in flatten_credits(credits).collect()]
    assert rows == [(7, 3, "crew", "Editor")]


def test_spacing_and_spelling_variants_match(spark):
    # made up for the test: a stored name with a doubled inner space and a
    # lower-case hyphenated genre
    movies = spark.createDataFrame(
        [movie("1", "2000-01-01", "[{'id': 1, 'name': 'sci-fi'}]", "5.0")], MOVIE_SCHEMA
    )
    credits = spark.createDataFrame(
        [("1", "[{'id': 9, 'name': 'Ann  Lee', 'character': 'X'}]", "[]")], "id string, cast string, crew string"
    )
    catalog = catalog_in_memory(movies, credits)
    assert [r.name for r in build_roles(credits).collect()] == ["Ann  Lee"]
    got = search(catalog, Request.parse("ann lee", "SCI-FI"), 1).collect()
    assert got[0].explanation.startswith("Matches 1/1 names (actor/crew), 1/1 genres")


def test_constant_ratings_over_partitions_give_zero_z(spark):
    items = (
        spark.range(1000)
        .select(F.col("id").alias("movieId"), F.lit(0.1).alias("vote_average"), F.lit(2000).alias("year"))
        .repartition(3)
    )
    z = {r.rating_z for r in with_features(items, population_stats(items)).collect()}
    r = {r.recency for r in with_features(items, population_stats(items)).collect()}
    assert z == {0.0} and r == {0.0}


def test_all_years_missing_give_zero_recency(spark):
    movies = spark.createDataFrame(
        [movie("1", None, "[]", "4.0"), movie("2", "n/a", "[]", "6.0")], MOVIE_SCHEMA
    )
    credits = spark.createDataFrame([], "id string, cast string, crew string")
    got = search(catalog_in_memory(movies, credits), Request.parse(None, None), 5).collect()
    assert [(r.movieId, round(r.score, 9)) for r in got] == [(2, 0.15), (1, -0.15)]
