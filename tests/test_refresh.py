"""A refreshed catalog equals one built from the updated inputs."""

from __future__ import annotations

from collections import Counter

from handmade import raw_tables
from pyspark.sql import functions as F

from catalog_rank.plans.catalog_job import catalog_in_memory, publish_catalog, refresh_catalog
from catalog_rank.sources.catalog import TABLE_NAMES, read_catalog


def rows(df) -> Counter:
    return Counter(str(r) for r in df.select(*sorted(df.columns)).collect())


def test_refresh_replaces_only_the_named_movies(spark, tmp_path):
    movies, credits = raw_tables(spark)
    old, new, again = (str(tmp_path / name) for name in ("old", "new", "again"))
    publish_catalog(spark, movies, credits, old)
    # The later export makes movie 1 invalid, gives movies 2 and 3 another genre,
    # has no credits for movie 2, and no cast for movie 3.
    later = movies.where("id in ('1', '2', '3')").withColumns(
        {
            "vote_average": F.when(F.col("id") == "1", "11").otherwise(F.col("vote_average")),
            "genres": F.lit("[{'id': 3, 'name': 'Comedy'}]"),
        }
    )
    later_credits = credits.where("id = '3'").withColumn("cast", F.lit("[]"))
    counts = {r.table: tuple(r)[1:] for r in refresh_catalog(spark, old, new, later, later_credits).collect()}
    assert counts["Movies"] == (4, 3, 2, 3)
    assert counts["GenreIndex"] == (5, 4, 2, 3)
    assert counts["Roles"] == (6, 6, 1, 1)

    refresh_catalog(spark, new, again, later, later_credits)
    expected = catalog_in_memory(movies.where("id not in ('1', '2', '3')").union(later), later_credits)
    for name in TABLE_NAMES:
        assert rows(read_catalog(spark, new).table(name)) == rows(expected.table(name))
        assert rows(read_catalog(spark, again).table(name)) == rows(expected.table(name))
