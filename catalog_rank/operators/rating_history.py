"""What was known of the movies at any time: earlier ratings, and what was rated most of late.

Running sums go over slices of time first and within a slice after that, so
that a movie with a large share of all ratings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.operators.ratings import valid_ratings

HOUR, DAY = 3_600_000_000, 86_400_000_000
#: Half-lives after which what is left of a rating doesn't show in a double any more.
FORGOTTEN = 100
#: Heats are compared at six decimals. Where the last place goes to less than this, that may decide.
COLD = 1e-3


def before_each_rating(ratings: DataFrame) -> DataFrame:
    """Every rating with the number and mean of the movie's ratings before it.

    Takes typed events (``userId``, ``movieId``, ``rating``, ``ts``) and adds
    ``n_before`` and ``mean_before``, which is null for a movie's first ones.
    Ratings of the same instant don't count for each other. Events without
    movie, time or finite rating are left out; repeated ones stay.
    """
    rows = valid_ratings(ratings).where("ts is not null and abs(rating) < double('infinity')")
    rows = rows.select("userId", "movieId", "rating", "ts", F.unix_micros("ts").alias("at"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / HOUR))
    earlier_slices = Window.partitionBy("movieId").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("movieId", "slice").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    slices = slices.select("movieId", "slice", *(F.coalesce(F.sum(c).over(earlier_slices), F.lit(0)).alias(f"{c}_slices") for c in ("n", "total")))
    earlier = Window.partitionBy("movieId", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = rows.withColumns({"n": F.count("*").over(earlier), "total": F.coalesce(F.sum("rating").over(earlier), F.lit(0.0))})
    n_before = F.col("n") + F.col("n_slices")
    return known.join(slices, ["movieId", "slice"]).select(
        "userId", "movieId", "rating", "ts", n_before.alias("n_before"),
        F.try_divide(F.col("total") + F.col("total_slices"), n_before).alias("mean_before"),
    )


def _heats(ratings: DataFrame, half_life: int) -> DataFrame:
    """``movieId``, ``day``, ``heat`` and ``next_day`` for every day on which a movie is rated.

    Within a period of ``FORGOTTEN`` half-lives ratings weigh more the later
    they are, which turns decay into a plain running sum.
    """
    period = half_life * FORGOTTEN
    day = F.floor(F.unix_micros("ts") / DAY).cast("int")
    days = ratings.groupBy("movieId", day.alias("day")).count().withColumn("period", F.floor(F.col("day") / period))

    def grown(since: Column) -> Column:
        return F.pow(F.lit(2.0), (F.col("day") - since * period) / half_life)

    weight = F.col("count") * grown(F.col("period"))
    so_far = Window.partitionBy("movieId", "period").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.groupBy("movieId", (F.col("period") + 1).alias("period")).agg(F.sum(weight).alias("carried"))
    heat = F.sum(weight).over(so_far) / grown(F.col("period"))
    carried = F.coalesce(F.col("carried") / grown(F.col("period") - 1), F.lit(0.0))
    next_day = F.lead("day").over(Window.partitionBy("movieId").orderBy("day"))
    return (
        days.withColumn("own", heat)
        .join(totals, ["movieId", "period"], "left")
        .select("movieId", "day", (F.col("own") + carried).alias("heat"), next_day.alias("next_day"))
    )


def trending_movies(ratings: DataFrame, k: int = 10, half_life: int = 7) -> DataFrame:
    """Per day with ratings, the ``k`` movies of greatest heat: ``day``, ``rank``, ``movieId``, ``heat``.

    A rating counts one on its own UTC day and half after each ``half_life``
    days. Heats are compared at six decimals; those that round to 0 are left out.

    A movie keeps its heat, decaying, until it is rated again. It needn't be
    followed through all these days: if on its last rated day ``k`` others were
    hotter, they stay hotter. The exception are days on which so little is
    rated that rounding decides; there all movies are compared.
    """
    if k < 0 or half_life <= 0:
        raise ValueError("k must be >= 0 and half_life > 0")
    rated = valid_ratings(ratings).where("ts is not null and not isnan(rating)")
    heats = _heats(rated, half_life)
    by_heat = Window.partitionBy("day").orderBy(F.desc("heat"))
    last_places = heats.withColumn("place", F.row_number().over(by_heat)).where(F.col("place") <= max(k, 1))
    last_places = last_places.groupBy("day").agg(F.max(F.when(F.col("place") == k, F.log2("heat") + F.col("day") / half_life)).alias("level"))
    # There are few days, however many ratings.
    level = F.max("level").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    days = last_places.select("day", F.coalesce(F.pow(F.lit(2.0), level - F.col("day") / half_life), F.lit(0.0)).alias("least"))
    cold = days.where(F.col("least") <= COLD).agg(F.array_sort(F.collect_list("day"))).scalar()

    lasts = F.greatest(F.log2(F.col("heat") / 4e-7) * half_life, F.lit(0)).cast("int")
    until = F.least(F.col("day") + lasts, F.coalesce(F.col("next_day") - 1, F.lit(2**31 - 1)))
    through = F.when(F.col("heat") >= F.col("least") * (1 - COLD), F.sequence("day", "until"))
    through = through.otherwise(F.filter("cold", lambda d: d.between(F.col("day"), F.col("until"))))
    followed = heats.join(days, "day").withColumns({"until": until, "cold": cold}).select("movieId", "heat", F.col("day").alias("since"), F.explode(through).alias("day"))
    now = F.col("heat") * F.pow(F.lit(2.0), (F.col("since") - F.col("day")) / half_life)
    current = followed.join(days.select("day"), "day").select("day", "movieId", now.alias("heat")).where(F.round("heat", 6) > 0)
    order = Window.partitionBy("day").orderBy(F.desc(F.round("heat", 6)), "movieId")
    ranked = current.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), "rank", "movieId", "heat")
