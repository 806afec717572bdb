"""Inverted indexes from tags and names to catalog items.

Each index is one aggregation or one generator over a cleaned table. The name
indexes are keyed by (movieId, name_key), so their groups are as small as one
movie's credits; the aggregate combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_rank.functions.text import name_key
from catalog_rank.operators.clean import first_by


def genre_index(items: DataFrame) -> DataFrame:
    """One (genre, movieId) row per tag of each item; an untagged item gets a null genre.

    Nothing is deduplicated: a repeated item row gives repeated index rows.
    """
    return items.select(F.explode_outer("genres").alias("genre"), "movieId")


def name_index(roles: DataFrame) -> DataFrame:
    """Name-to-item index over cast and crew, with flags for each kind of credit.

    One row per (movieId, name_key). Name and character come from the group's
    first row by name, then character, nulls last. Namesakes on one movie share
    a row, which is how name matching treats them.
    """
    keyed = roles.withColumn("name_key", name_key(F.col("name")))
    grouped = keyed.groupBy("movieId", "name_key").agg(
        first_by(["name", "character"]).alias("_first"),
        F.bool_or(F.col("role") == "actor").alias("is_cast"),
        F.bool_or(F.col("role") == "crew").alias("is_crew"),
    )
    return grouped.select(
        F.col("_first.v0").alias("name"),
        "name_key",
        "movieId",
        F.col("_first.v1").alias("character"),
        "is_cast",
        "is_crew",
    )


def crew_index(roles: DataFrame) -> DataFrame:
    """Name-to-item index over crew roles, with the first job and department."""
    keyed = roles.where(F.col("role") == "crew").withColumn("name_key", name_key(F.col("name")))
    grouped = keyed.groupBy("movieId", "name_key").agg(
        first_by(["name", "job", "department"]).alias("_first")
    )
    return grouped.select(
        F.col("_first.v0").alias("name"),
        "name_key",
        "movieId",
        F.col("_first.v1").alias("job"),
        F.col("_first.v2").alias("department"),
    )
