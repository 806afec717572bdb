"""Per-movie analytics over typed rating events.

Rating volume is the largest input and heavily skewed: one movie can hold a
large share of all events. Every aggregate here is algebraic (count, sum,
min, max, sketches), so Spark combines it on each map task and the shuffle
carries one partial row per movie and task, however hot the movie is. Exact
distinct raters are counted from distinct (movie, user) pairs, again combined
partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers. 4,096 of them keep about 95% of
# estimates within 3.3% of the exact count.
SKETCH_LOG_REGISTERS = 12


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Events with a movie id and a rating that is neither null nor NaN."""
    return ratings.where(
        F.col("movieId").isNotNull() & F.col("rating").isNotNull() & ~F.isnan(F.col("rating"))
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: ratings, distinct raters, mean rating, first and last rating time.

    Two aggregation levels over one scan: per (movie, user) pair, then per
    movie. Distinct raters are the pairs with a user id, so no second pass
    over the events and no row expansion is needed for the distinct count.
    """
    pairs = valid_ratings(ratings).groupBy("movieId", "userId").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.groupBy("movieId").agg(
        F.sum("n").alias("n_ratings"),
        F.count("userId").alias("n_users"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, first and last rating time.

    Aggregated per (user, movie) pair first, so a very active user's events
    are combined before they meet.
    """
    rated = ratings.where(F.col("userId").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    pairs = rated.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return pairs.groupBy("userId").agg(
        F.sum("n").alias("n_ratings"),
        F.count("movieId").alias("n_movies"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def approx_item_raters(ratings: DataFrame, log_registers: int = SKETCH_LOG_REGISTERS) -> DataFrame:
    """Per movie, an estimate of its distinct raters from a mergeable sketch.

    A sketch lists its users until they are many, so the many movies with few
    raters send a few bytes each through the shuffle.
    """
    rows = ratings.where(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    return rows.groupBy("movieId").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_registers)), F.lit(1))
        .cast("bigint")
        .alias("approx_users")
    )


def rating_orphans(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Rating events naming a movie absent from the cleaned catalog, per movie id.

    Events are aggregated per movie before the anti-join, so the join sees one
    row per movie instead of every event of a hot movie.
    """
    known = items.where(F.col("movieId").isNotNull()).select("movieId")
    per_movie = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId", "userId")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("movieId")
        .agg(F.sum("n").alias("n_ratings"), F.count("userId").alias("n_users"))
    )
    return per_movie.join(known, "movieId", "left_anti")
