"""Search for free words in what is written about the movies.

Ranks movies by BM25 over overview and tagline: a word counts more the fewer
movies it occurs in, and more in a short text than in a long one.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.functions.numbers import lenient_long
from catalog_rank.operators.clean import range_filter

#: A word is a run of letters, marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def text_search(movie_meta: DataFrame, words: str, k: int = 10) -> DataFrame:
    """The ``k`` movies whose overview and tagline match ``words`` best: ``rank``, ``score``, ``movieId``, ``title``.

    Takes raw movie rows; those that cleaning drops, or without an id, don't
    take part. Case, punctuation, order and repeats in the request make no
    difference, and movies without any of its words are left out. Of several
    rows of one movie the best counts. The texts are read twice, once for the
    numbers that weigh the words and once to score; only counts leave the scan.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    terms = movie_meta.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(words))).alias("terms")).first()["terms"]
    found = words_of(F.concat_ws(" ", "overview", "tagline"))
    counts = [F.size("words") - F.size(F.array_remove("words", t)) for t in terms]
    documents = (
        range_filter(movie_meta)
        .select(lenient_long(F.col("id")).alias("movieId"), "title", found.alias("words"))
        .where("movieId is not null")
        .select("movieId", "title", F.size("words").alias("n_words"), F.array(*counts).cast("array<int>").alias("counts"))
    )
    holders = [F.count_if(F.get("counts", F.lit(i)) > 0) for i in range(len(terms))]
    total, mean_words, *held = documents.agg(F.count("*"), F.avg("n_words"), *holders).first()
    score = F.lit(0.0)
    for i, n in enumerate(held):
        times = F.get("counts", F.lit(i))
        weight = log(1 + (total - n + 0.5) / (n + 0.5))
        score += weight * 2.2 * times / (times + 0.3 + 0.9 * F.col("n_words") / F.lit(mean_words or 1.0))
    order = [F.desc(F.round("score", 6)), F.col("movieId"), F.col("title").asc_nulls_last()]
    scored = documents.where(F.exists("counts", lambda c: c > 0)).select("movieId", "title", score.alias("score"))
    best_row = F.row_number().over(Window.partitionBy("movieId").orderBy(*order))
    best = scored.withColumn("version", best_row).where("version = 1").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "score", "movieId", "title")
