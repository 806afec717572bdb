"""Scoring and top-k ranking of candidates for one request.

The population statistics (rating mean and deviation, year bounds) form one
row. A published catalog stores that row, so a search reads it instead of
scanning every item a second time; for an in-memory catalog, or the survivors
of a strict search, it is an aggregate used as a scalar subquery, which Spark
runs once with partial aggregation. Neither needs a join with the statistics.
The top k uses ``orderBy(...).limit(k)``, which Spark executes as a
per-partition top k followed by one merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.functions.scoring import (
    DEFAULT_MAX_YEAR,
    DEFAULT_MIN_YEAR,
    DEFAULT_WEIGHTS,
    Weights,
    explanation,
    match_fraction,
    rating_z,
    recency,
    result_order,
    weighted_score,
)
from catalog_rank.operators.match import (
    COUNT_COLUMNS,
    Request,
    candidates,
    population,
    strict_candidates,
)
from catalog_rank.sources.catalog import Catalog

RESULT_COLUMNS = ("score", "movieId", "title", "year", "explanation")
RANKED_COLUMNS = ("rank", *RESULT_COLUMNS)
ITEM_COLUMNS = ("movieId", "title", "year", "genres", "vote_average", "vote_count")


def rating_stats(items: DataFrame) -> DataFrame:
    """One row: count, mean, population deviation, least and greatest rating."""
    return ranking_stats(items).select("n", "mu", "sigma", "lo", "hi")


def year_bounds(items: DataFrame) -> DataFrame:
    """One row: earliest and latest year with their defaults, and the span."""
    raw = items.agg(F.min("year").alias("ymin"), F.max("year").alias("ymax"))
    ymin = F.coalesce(F.col("ymin"), F.lit(DEFAULT_MIN_YEAR))
    ymax = F.coalesce(F.col("ymax"), F.lit(DEFAULT_MAX_YEAR))
    return raw.select(
        ymin.cast("int").alias("ymin"),
        ymax.cast("int").alias("ymax"),
        F.when(ymax > ymin, ymax - ymin).otherwise(F.lit(1)).cast("int").alias("span"),
    )


# Ratings are summed as decimals with this many fractional digits: decimal sums
# are exact, so the statistics do not depend on how rows are partitioned or
# ordered, as a floating-point sum would.
STATS_SCALE = 10


def exact_rating_moments(rows: DataFrame) -> DataFrame:
    """One row: n, exact decimal sum and sum of squares of the ratings, bounds, years."""
    x = F.col("vote_average").cast(f"decimal({10 + STATS_SCALE},{STATS_SCALE})")
    return rows.agg(
        F.count("vote_average").alias("n"),
        F.sum(x).alias("s1"),
        F.sum(x * x).alias("s2"),
        F.min("vote_average").alias("lo"),
        F.max("vote_average").alias("hi"),
        F.min("year").alias("ymin"),
        F.max("year").alias("ymax"),
    )


def _mean_and_deviation(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    mu = (s1 / n).cast("double")
    variance = (s2 / n).cast("double") - mu * mu
    return mu, F.sqrt(F.greatest(variance, F.lit(0.0)))


STATS_FIELDS = ("mu", "sigma", "lo", "hi", "ymin", "ymax")


def ranking_stats(rows: DataFrame) -> DataFrame:
    """One row: count, mean, deviation, rating bounds and year bounds of ``rows``."""
    moments = exact_rating_moments(rows)
    mu, sigma = _mean_and_deviation(F.col("n"), F.col("s1"), F.col("s2"))
    return moments.select(
        "n",
        F.when(F.col("n") > 0, mu).alias("mu"),
        # Equal ratings deviate by exactly 0, which rounded doubles may miss.
        F.when(F.col("n") > 0, F.when(F.col("lo") == F.col("hi"), 0.0).otherwise(sigma)).alias("sigma"),
        "lo",
        "hi",
        "ymin",
        "ymax",
    )


def population_stats(rows: DataFrame) -> Column:
    """The ranking statistics of ``rows`` as one struct-valued scalar subquery."""
    stats = ranking_stats(rows).select(F.struct(*STATS_FIELDS).alias("stats"))
    return stats.scalar()


def catalog_stats(catalog: Catalog) -> Column:
    """The ranking statistics of a catalog's whole population.

    A published catalog stores them as one row, read here as literals; an
    in-memory catalog computes them as a scalar subquery over its items.
    """
    if catalog.stats is None:
        return population_stats(population(catalog.movies))
    row = catalog.stats.first()
    types = {"mu": "double", "sigma": "double", "lo": "double", "hi": "double", "ymin": "int", "ymax": "int"}
    return F.struct(*(F.lit(row[f] if row else None).cast(types[f]).alias(f) for f in STATS_FIELDS))


def _year_terms(stats: Column) -> tuple[Column, Column]:
    ymin = F.coalesce(stats.getField("ymin"), F.lit(DEFAULT_MIN_YEAR))
    ymax = F.coalesce(stats.getField("ymax"), F.lit(DEFAULT_MAX_YEAR))
    span = F.when(ymax > ymin, ymax - ymin).otherwise(F.lit(1))
    return ymin, span


def with_features(rows: DataFrame, stats: Column) -> DataFrame:
    """Add ``rating_z`` and ``recency`` against the given population statistics."""
    ymin, span = _year_terms(stats)
    return rows.withColumns(
        {
            "rating_z": rating_z(
                F.col("vote_average"),
                stats.getField("mu"),
                stats.getField("sigma"),
                stats.getField("lo"),
                stats.getField("hi"),
            ),
            "recency": recency(F.col("year"), ymin, span),
        }
    )


def score_candidates(
    cands: DataFrame,
    n_names: Column,
    n_genres: Column,
    stats: Column,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Candidates with fractions, features, score and explanation."""
    featured = with_features(cands, stats).withColumns(
        {
            "name_match": match_fraction(F.col("matched_names"), n_names),
            "genre_match": match_fraction(F.col("matched_genres"), n_genres),
        }
    )
    return featured.withColumns(
        {
            "score": weighted_score(
                F.col("name_match"), F.col("genre_match"), F.col("rating_z"), F.col("recency"), weights
            ),
            "explanation": explanation(
                F.col("matched_names"),
                n_names,
                F.col("matched_genres"),
                n_genres,
                F.col("vote_average"),
                F.col("vote_count"),
                F.col("year"),
                F.col("matched_actors"),
                F.col("matched_crew"),
            ),
        }
    )


def top_k(scored: DataFrame, k: int) -> DataFrame:
    """The k best rows under the total result order."""
    if k < 0:
        raise ValueError("k must be >= 0")
    return scored.select(*RESULT_COLUMNS).orderBy(*result_order()).limit(k)


def rank_results(top: DataFrame) -> DataFrame:
    """Number rows 1..k in result order; ties get distinct numbers.

    Applied after the limit, so the window sees at most k rows.
    """
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*result_order())))
    return ranked.select(*RANKED_COLUMNS)


def scored_candidates(
    catalog: Catalog,
    request: Request,
    strict: bool = False,
    cast_only: bool = False,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Every candidate of the request with its score and explanation."""
    if strict:
        cands = strict_candidates(catalog, request, cast_only)
        stats = population_stats(cands)
    else:
        cands = candidates(catalog, request, cast_only)
        # Soft matching keeps every item, so the statistics are those of the
        # whole catalog and do not depend on the request.
        stats = catalog_stats(catalog)
    return score_candidates(cands, F.lit(request.n_names), F.lit(request.n_genres), stats, weights)


def zero_counts() -> list[Column]:
    zero = F.lit(0).cast("bigint")
    return [zero.alias(c) for c in COUNT_COLUMNS]


def base_top_list(items: DataFrame, stats: Column, k: int, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """The k best item rows by base score (no term matched), numbered by ``base_rank``.

    Among rows that match nothing, a request's result order is this order:
    their scores are the base scores, and their explanations differ only
    after the request's shared prefix. Spark computes it as a per-partition
    top k and one merge; the numbering window sees at most k rows.
    """
    scored = score_candidates(
        items.select(*ITEM_COLUMNS, *zero_counts()).withColumn("matched_actors", F.col("matched_names")),
        F.lit(0),
        F.lit(0),
        stats,
        weights,
    )
    return (
        scored.select(*ITEM_COLUMNS, "score", "explanation")
        .orderBy(*result_order())
        .limit(k)
        .withColumn("base_rank", F.row_number().over(Window.orderBy(*result_order())))
        .select(*ITEM_COLUMNS, "base_rank")
    )


def search(
    catalog: Catalog,
    request: Request,
    k: int = 10,
    strict: bool = False,
    cast_only: bool = False,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank every candidate for one request and return the best k, numbered from 1.

    ``strict=True`` ranks only items matching every requested term, with the
    statistics taken over those survivors. ``cast_only=True`` makes the
    explanation's actor figure count cast roles only.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    scored = scored_candidates(catalog, request, strict, cast_only, weights)
    return rank_results(top_k(scored, k))


# ------------------------------------------------- single steps as relations


def zscores(catalog: Catalog) -> DataFrame:
    """Rating z-score of each candidate row against all candidates."""
    pop = population(catalog.movies)
    featured = with_features(pop, catalog_stats(catalog))
    return featured.select("movieId", "vote_average", "rating_z")


def recencies(catalog: Catalog) -> DataFrame:
    """Recency of each candidate row between the population's year bounds."""
    pop = population(catalog.movies)
    featured = with_features(pop, catalog_stats(catalog))
    return featured.select("movieId", "year", "recency")


def match_fractions(catalog: Catalog, request: Request) -> DataFrame:
    scored = scored_candidates(catalog, request)
    return scored.select("movieId", "name_match", "genre_match")


def weighted_scores(catalog: Catalog, request: Request, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    return scored_candidates(catalog, request, weights=weights).select("movieId", "score")


def explanations(catalog: Catalog, request: Request) -> DataFrame:
    return scored_candidates(catalog, request).select("movieId", "explanation")


def ranked_positions(catalog: Catalog, request: Request, k: int = 10) -> DataFrame:
    """Rank, id and score of the returned results."""
    return search(catalog, request, k).select("rank", "movieId", "score")
