"""Rating analytics: the distinct-rater sketch against exact counts."""

from __future__ import annotations

from data_location import data_dir
from pyspark.sql import functions as F

from catalog_rank.operators.clean import clean_ratings
from catalog_rank.operators.ratings import approx_item_raters, item_rating_stats
from catalog_rank.sources.raw import read_raw_table


def test_approx_raters_within_bounds(spark):
    ratings = clean_ratings(read_raw_table(spark, data_dir("sf0.1"), "rating_rows"))
    approx = {r.movieId: r.approx_users for r in approx_item_raters(ratings).collect()}
    exact = {
        r.movieId: r.n
        for r in ratings.where("movieId IS NOT NULL AND userId IS NOT NULL")
        .groupBy("movieId")
        .agg(F.count_distinct("userId").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    within = sum(abs(approx[m] - n) <= 0.05 * n for m, n in exact.items())
    assert within >= 0.95 * len(exact)
    assert min(approx.values()) >= 1


def test_hot_movie_statistics(spark):
    ratings = clean_ratings(read_raw_table(spark, data_dir("sf0.01"), "rating_rows"))
    stats = {r.movieId: r for r in item_rating_stats(ratings).collect()}
    hot = max(stats.values(), key=lambda r: r.n_ratings)
    total = sum(r.n_ratings for r in stats.values())
    assert hot.n_ratings > 0.05 * total
    assert hot.n_users <= hot.n_ratings
    assert hot.first_ts <= hot.last_ts
