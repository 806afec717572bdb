"""Browsing and suggestions: what to show or offer without an exact request.

The best movies of every genre, the people who work together most, and the
nearest known name for a requested one that the catalog doesn't hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.operators.match import population
from catalog_rank.operators.profile import person_credits
from catalog_rank.operators.rank import population_stats


def top_rated_by_genre(items: DataFrame, k: int = 10, prior_votes: int = 100) -> DataFrame:
    """Per genre, the ``k`` best movies by a rating weighted by its votes.

    ``prior_votes`` votes for the mean rating of all items are added to each
    movie's own, so a few enthusiasts don't lift a movie to the top. Of several
    rows of one movie the best counts. Spark limits both rankings before the
    shuffle, so a genre that most movies carry sends ``k`` rows a task only.
    """
    if k < 0 or prior_votes <= 0:
        raise ValueError("k must be >= 0 and prior_votes > 0")
    rows = population(items)
    votes = F.greatest(F.coalesce("vote_count", F.lit(0)), F.lit(0))
    mean = population_stats(rows).getField("mu")
    score = (votes * F.col("vote_average") + prior_votes * mean) / (votes + prior_votes)
    ties = [F.col(c).asc_nulls_last() for c in ("movieId", "title", "year", "vote_average", "vote_count")]
    order = [F.round("score", 6).desc(), *ties]
    tagged = rows.withColumn("score", score).select(
        F.explode(F.array_distinct("genres")).alias("genre"),
        "movieId", "title", "year", "score", "vote_average", "vote_count",
    )
    in_movie = Window.partitionBy("genre", "movieId").orderBy(*order)
    in_genre = Window.partitionBy("genre").orderBy(*order)
    return (
        tagged.where(F.col("genre").isNotNull())
        .withColumn("version", F.row_number().over(in_movie))
        .where("version = 1")
        .withColumn("rank", F.row_number().over(in_genre))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movieId", "title", "year", "score", "vote_average", "vote_count")
    )


def collaborators(name_index: DataFrame, k: int = 10) -> DataFrame:
    """Per name key, the ``k`` others credited on the most movies with it.

    Pairs are formed within a movie's credits only, each once, and counted
    before they are read from both sides.
    """
    credits = name_index.where(F.col("movieId").isNotNull()).select("movieId", "name_key").distinct()
    shared = (
        credits.join(credits.withColumnRenamed("name_key", "partner"), "movieId")
        .where(F.col("name_key") < F.col("partner"))
        .groupBy("name_key", "partner")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    sides = F.array(
        F.struct("name_key", "partner"), F.struct(F.col("partner").alias("name_key"), F.col("name_key").alias("partner"))
    )
    order = Window.partitionBy("name_key").orderBy(F.desc("n_items"), "partner")
    return (
        shared.select(F.inline(sides), "n_items")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("name_key", "rank", "partner", "n_items")
    )


def _piece(text: Column, length: Column, number: int, pieces: int, shift: int = 0) -> Column:
    """Piece ``number`` of a text of ``length`` cut into ``pieces``, read ``shift`` characters later."""
    start = F.floor(length * number / pieces).cast("int")
    end = F.floor(length * (number + 1) / pieces).cast("int")
    return F.when(start + shift >= 0, F.substring(text, start + shift + 1, end - start))


def suggest_names(terms: DataFrame, name_index: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each requested name that no credit has, the closest name that some credit has.

    Takes request terms (``request_id``, ``kind``, ``term``). ``most_edits``
    edits spoil as many pieces of a name at most, so a known name cut into one
    piece more shares a piece with every term that close, shifted by no more
    than the edits. Terms meet known names on such pieces, never all of them,
    and the edit distance decides. Ties go to the name with more movies.
    """
    known = person_credits(name_index).select("name_key", "n_items")
    unknown = (
        terms.where("kind = 'name'").groupBy("term").agg(F.count_distinct("request_id").alias("n_requests"))
        .join(known, F.col("term") == F.col("name_key"), "left_anti")
    )
    pieces = most_edits + 1
    length = F.length("name_key")
    cut = F.array(*(F.struct(F.lit(i).alias("number"), _piece(F.col("name_key"), length, i, pieces).alias("piece")) for i in range(pieces)))
    indexed = known.where("name_key <> ''").select("name_key", "n_items", length.alias("length"), F.inline(cut))
    wanted = F.array(
        *(
            F.struct(
                (F.length("term") + longer).alias("length"),
                F.lit(i).alias("number"),
                _piece(F.col("term"), F.length("term") + longer, i, pieces, shift).alias("piece"),
            )
            for longer in range(-most_edits, most_edits + 1)
            for i in range(pieces)
            for shift in range(-most_edits, most_edits + 1)
        )
    )
    distance = F.levenshtein("term", "name_key")
    closest = (
        unknown.select("term", F.inline(F.array_distinct(wanted)))
        .join(indexed, ["length", "number", "piece"])
        .withColumn("distance", distance)
        .where(F.col("distance") <= most_edits)
        .groupBy("term")
        .agg(F.min(F.struct("distance", (-F.col("n_items")).alias("fewer"), "name_key")).alias("best"))
    )
    return unknown.join(closest, "term", "left").select(
        "term", "n_requests", F.col("best.name_key").alias("suggestion"), F.col("best.distance").alias("distance")
    )
