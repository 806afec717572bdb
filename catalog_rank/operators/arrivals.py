"""Rating events as they arrive: how late they come, and what they foretell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.functions.numbers import lenient_long
from catalog_rank.operators.ratings import valid_ratings

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

#: Ratings at the mean that are added to those of each movie and user.
PRIOR_RATINGS = 10


def late_rating_share(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of arrival, how many events are older than one that arrived before.

    Takes ``arrived_ms`` and ``timestamp`` (text of epoch seconds). The latest
    event time so far is a running maximum over hours, then over the instants
    of an hour, so no task orders more than an hour's instants, however many
    events share one.
    """
    events = arrivals.select("arrived_ms", lenient_long(F.col("timestamp")).alias("seconds")).where(
        "arrived_ms is not null and seconds is not null"
    )
    hour = F.floor(F.col("arrived_ms") / HOUR_MS)
    instants = events.groupBy("arrived_ms").agg(F.max("seconds").alias("latest")).withColumn("hour", hour)
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("hour").agg(F.max("latest").alias("latest"))
    hours = hours.select("hour", F.max("latest").over(before).alias("hours_before"))
    in_hour = Window.partitionBy("hour").orderBy("arrived_ms").rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        instants.withColumn("hour_before", F.max("latest").over(in_hour))
        .join(hours, "hour")
        .select("arrived_ms", F.greatest("hour_before", "hours_before").alias("seen"))
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("arrived_ms") / DAY_MS).cast("int"))
    return (
        events.join(seen, "arrived_ms")
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("seconds") < F.col("seen")).alias("n_late"))
        .withColumn("late_share", F.col("n_late") / F.col("n_events"))
    )


def predict_latest_ratings(ratings: DataFrame, prior: int = PRIOR_RATINGS) -> DataFrame:
    """Each user's latest rating beside the one expected from all other ratings.

    The expectation is the mean rating, plus how far the movie's ratings lie
    from it, plus how far the user's lie from those of the movies they rated;
    ``prior`` ratings without any leaning are added to both. A user with a
    single rating has nothing to foretell it from and gives no row.
    """
    rows = (
        valid_ratings(ratings)
        .where("userId is not null and ts is not null and abs(rating) < double('infinity')")
        .select("userId", "movieId", "rating", "ts")
        .distinct()
    )
    event = F.struct("ts", "movieId", "rating")
    users = rows.groupBy("userId").agg(F.max(event).alias("last"), F.count(F.lit(1)).alias("n"))
    latest = users.where("n > 1").select("userId", "last")
    learned = rows.join(latest, "userId", "left").where(F.col("last").isNull() | (event != F.col("last")))

    mean = learned.agg(F.avg("rating")).scalar()
    movies = learned.groupBy("movieId").agg(
        (F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + prior)).alias("movie_leaning")
    )
    leanings = (
        learned.join(movies, "movieId")
        .groupBy("userId")
        .agg((F.sum(F.col("rating") - mean - F.col("movie_leaning")) / (F.count(F.lit(1)) + prior)).alias("user_leaning"))
    )
    leaning = F.coalesce("movie_leaning", F.lit(0.0)) + F.coalesce("user_leaning", F.lit(0.0))
    return (
        latest.select("userId", "last.movieId", "last.rating")
        .join(movies, "movieId", "left")
        .join(leanings, "userId", "left")
        .select("userId", "movieId", "rating", (mean + leaning).alias("predicted"))
    )
