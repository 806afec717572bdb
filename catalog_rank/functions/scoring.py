"""Scoring, explanation and result-order expressions of the ranked search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    """Weights of the four score features; they are never rescaled."""

    name: float = 0.45
    genre: float = 0.35
    rating: float = 0.15
    recency: float = 0.05


DEFAULT_WEIGHTS = Weights()

# Defaults of the ranking statistics when the population gives none.
DEFAULT_MEAN = 5.0
DEFAULT_DEVIATION = 1.0
DEFAULT_MIN_YEAR = 1888
DEFAULT_MAX_YEAR = 2020

EXPLANATION_FORMAT = (
    "Matches %s/%s names (actor/crew), %s/%s genres; rating %s (%s votes); %s"
    " | hits: actors=%s crew=%s"
)

# Scores are compared at this many decimals, so sums that differ only in the
# last bits (partition order) cannot swap two results.
SCORE_DECIMALS = 6


def match_fraction(matched: Column, n_terms: Column) -> Column:
    """Share of the requested terms matched; 0.0 when nothing is requested."""
    share = F.try_divide(matched.cast("double"), n_terms.cast("double"))
    return F.coalesce(share, F.lit(0.0))


def rating_z(vote_average: Column, mu: Column, sigma: Column, lo: Column, hi: Column) -> Column:
    """Z-score of a rating; 0 when every rating of the population is equal."""
    mean = F.coalesce(mu, F.lit(DEFAULT_MEAN))
    deviation = F.when(sigma.isNull() | (sigma == 0.0), F.lit(DEFAULT_DEVIATION)).otherwise(sigma)
    return F.when(lo == hi, F.lit(0.0)).otherwise((vote_average - mean) / deviation)


def recency(year: Column, ymin: Column, span: Column) -> Column:
    """Year scaled into [0, 1] between the population's bounds; 0.0 for no year."""
    scaled = (year - ymin).cast("double") / span.cast("double")
    return F.when(year.isNotNull(), scaled).otherwise(F.lit(0.0))


def weighted_score(
    name_match: Column,
    genre_match: Column,
    z: Column,
    rec: Column,
    weights: Weights = DEFAULT_WEIGHTS,
) -> Column:
    """Fixed weighted sum, added in the order name, genre, rating, recency."""
    return (
        F.lit(weights.name) * name_match
        + F.lit(weights.genre) * genre_match
        + F.lit(weights.rating) * z
        + F.lit(weights.recency) * rec
    )


def explanation(
    matched_names: Column,
    n_names: Column,
    matched_genres: Column,
    n_genres: Column,
    vote_average: Column,
    vote_count: Column,
    year: Column,
    matched_actors: Column,
    matched_crew: Column,
) -> Column:
    """Human-readable line of a result; a null value prints as ``null``."""
    return F.format_string(
        EXPLANATION_FORMAT,
        matched_names,
        n_names,
        matched_genres,
        n_genres,
        F.round(vote_average, 1),
        vote_count,
        year,
        matched_actors,
        matched_crew,
    )


def result_order(score: str = "score") -> list[Column]:
    """Total order of results: rounded score descending, then the row's columns."""
    return [
        F.round(F.col(score), SCORE_DECIMALS).desc_nulls_last(),
        F.col("movieId").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("explanation").asc_nulls_last(),
    ]
