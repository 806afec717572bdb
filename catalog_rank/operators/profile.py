"""Data-quality and coverage reports over the cleaned catalog.

Each report is a grouped aggregation. Distinct counts inside a group are
computed as two aggregations (first by the distinct pair, then by the group),
which Spark plans with partial aggregation at each level, so a hot group such
as a very prolific person never has its rows gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_rank.functions.text import name_key


def genre_counts(genre_index: DataFrame) -> DataFrame:
    """Per genre value (null included): index rows and distinct items."""
    return genre_index.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movieId").alias("n_items"),
    )


def person_genre_profile(name_index: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Per name key and genre, the distinct movies that credit the name and carry the genre."""
    credited = name_index.select("movieId", "name_key").distinct()
    tagged = genre_index.where(F.col("genre").isNotNull()).select("movieId", "genre").distinct()
    return credited.join(tagged, "movieId").groupBy("name_key", "genre").agg(F.count(F.lit(1)).alias("n_items"))


def person_credits(name_index: DataFrame) -> DataFrame:
    """Per name key: items crediting it in any role, in cast, in crew; smallest display name."""
    return name_index.groupBy("name_key").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("is_cast")).alias("n_cast"),
        F.count_if(F.col("is_crew")).alias("n_crew"),
    ).select("name_key", "name", "n_items", "n_cast", "n_crew")


def orphan_credits(roles: DataFrame, items: DataFrame) -> DataFrame:
    """Credited movie ids with no cleaned item, with their role and people counts."""
    known = items.where(F.col("movieId").isNotNull()).select("movieId")
    per_movie = roles.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_roles"),
        F.count_distinct("personId").alias("n_people"),
    )
    return per_movie.join(known, "movieId", "left_anti")


def duplicate_movie_ids(items: DataFrame) -> DataFrame:
    """Ids occurring in several item rows: row count, distinct titles, exact copies."""
    rows = items.where(F.col("movieId").isNotNull())
    # Exact copies: one distinct full row per id. Null array elements and null
    # fields compare equal in grouping, as the report requires.
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("movieId").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.count_distinct("title").alias("n_titles"),
    )
    return (
        per_id.where(F.col("n_rows") >= 2)
        .select(
            "movieId",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_titles",
            (F.col("_versions") == 1).alias("exact"),
        )
    )


def namesakes(roles: DataFrame) -> DataFrame:
    """Name keys held by two or more person ids, with their people and movies."""
    keyed = roles.withColumn("name_key", name_key(F.col("name")))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count_distinct("personId").alias("n_people"),
            F.count_distinct("movieId").alias("n_movies"),
        )
        .where(F.col("n_people") >= 2)
    )
