"""Term matching of one request against the catalog indexes.

A request's terms are literals, so the index scans filter with ``IN``: on the
genre index that prunes whole genre directories, on the name indexes it is a
pushed Parquet filter that skips row groups of the name-sorted files. The hits
are aggregated per ``movieId`` (partially on the map side) and left-joined to
the items, so every item stays a candidate whether it matches or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_rank.functions.text import split_terms_py
from catalog_rank.sources.catalog import Catalog

COUNT_COLUMNS = ("matched_genres", "matched_names", "matched_crew", "matched_cast_only")

@dataclass(frozen=True)
class Request:
    """Normalized, deduplicated terms of one search request."""

    names: tuple[str, ...] = ()
    genres: tuple[str, ...] = ()

    @classmethod
    def parse(cls, names: str | None = None, genres: str | None = None) -> Request:
        """From comma-separated text: case, spacing, blanks and repeats don't matter."""
        return cls(tuple(split_terms_py(names, "name")), tuple(split_terms_py(genres, "genre")))

    @property
    def n_names(self) -> int:
        return len(self.names)

    @property
    def n_genres(self) -> int:
        return len(self.genres)


def population(items: DataFrame) -> DataFrame:
    """Items that can rank: every row with an id; repeated ids stay separate rows."""
    return items.where(F.col("movieId").isNotNull())


def item_ids(items: DataFrame) -> DataFrame:
    return population(items).select("movieId").distinct()


def genre_hits(genre_index: DataFrame, genres: tuple[str, ...]) -> DataFrame:
    """Per matched item, the number of distinct requested genres it carries.

    The set of matched genres per item is bounded by the number of requested
    genres, so it aggregates in one pass with map-side partial sets.
    """
    return (
        genre_index.where(F.col("genre").isin(list(genres)))
        .groupBy("movieId")
        .agg(F.size(F.collect_set("genre")).cast("bigint").alias("matched_genres"))
    )


def name_hits(name_index: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per matched item, distinct requested name keys in any role, in crew, in cast.

    The index has one row per (movieId, name_key), so row counts are distinct
    counts; the crew and cast flags make one scan answer all three.
    """
    return (
        name_index.where(F.col("name_key").isin(list(names)) & F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("matched_names"),
            F.count_if(F.col("is_crew")).alias("matched_crew"),
            F.count_if(F.col("is_cast")).alias("matched_cast_only"),
        )
    )


def _genre_hit_rows(genre_index: DataFrame, genres: tuple[str, ...]) -> DataFrame:
    return genre_index.where(F.col("genre").isin(list(genres))).select(
        "movieId",
        F.col("genre").alias("genre_hit"),
        F.lit(None).cast("string").alias("name_hit"),
        F.lit(False).alias("is_crew"),
        F.lit(False).alias("is_cast"),
    )


def _name_hit_rows(name_index: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return name_index.where(F.col("name_key").isin(list(names))).select(
        "movieId",
        F.lit(None).cast("string").alias("genre_hit"),
        F.col("name_key").alias("name_hit"),
        "is_crew",
        "is_cast",
    )


def hit_counts(hits: DataFrame, keys: list[str]) -> DataFrame:
    """The four match counts per key from tagged genre and name hit rows.

    Genre and name hits are unioned and aggregated once, so all counts come
    from a single shuffle of the hits. A name hit is one (movieId, name_key)
    index row, so counting rows counts distinct names; genre hits may repeat
    with repeated item rows and are counted as a set.
    """
    return hits.groupBy(*keys).agg(
        F.size(F.collect_set("genre_hit")).cast("bigint").alias("matched_genres"),
        F.count("name_hit").alias("matched_names"),
        F.count_if(F.col("is_crew") & F.col("name_hit").isNotNull()).alias("matched_crew"),
        F.count_if(F.col("is_cast") & F.col("name_hit").isNotNull()).alias("matched_cast_only"),
    )


def request_hits(catalog: Catalog, request: Request) -> DataFrame | None:
    """All match counts of the items hit by at least one term; None without terms."""
    parts: list[DataFrame] = []
    if request.genres:
        parts.append(_genre_hit_rows(catalog.genre_index, request.genres))
    if request.names:
        parts.append(_name_hit_rows(catalog.name_index, request.names))
    if not parts:
        return None
    hits = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return hit_counts(hits.where(F.col("movieId").isNotNull()), ["movieId"])


def with_match_counts(df: DataFrame, hits: DataFrame | None) -> DataFrame:
    """Attach the four counts to rows keyed by movieId; 0 for no hit."""
    if hits is None:
        return df.select("*", *(F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS))
    joined = df.join(hits, "movieId", "left")
    return joined.select(
        *df.columns, *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS)
    )


def match_genres(catalog: Catalog, request: Request) -> DataFrame:
    """Every item id with the number of distinct requested genres it carries."""
    ids = item_ids(catalog.movies)
    if not request.genres:
        return ids.select("movieId", F.lit(0).cast("bigint").alias("matched_genres"))
    hits = genre_hits(catalog.genre_index, request.genres)
    return ids.join(hits, "movieId", "left").select(
        "movieId", F.coalesce("matched_genres", F.lit(0)).cast("bigint").alias("matched_genres")
    )


def match_names(catalog: Catalog, request: Request) -> DataFrame:
    """Every item id with the number of distinct requested names in cast or crew."""
    return role_hits(catalog, request).select("movieId", F.col("matched_actors").alias("matched_names"))


def role_hits(catalog: Catalog, request: Request) -> DataFrame:
    """Every item id with requested names found in any role, in crew, in cast only."""
    ids = item_ids(catalog.movies)
    if not request.names:
        zero = F.lit(0).cast("bigint")
        return ids.select(
            "movieId", zero.alias("matched_actors"), zero.alias("matched_crew"), zero.alias("matched_cast_only")
        )
    hits = name_hits(catalog.name_index, request.names)
    joined = ids.join(hits, "movieId", "left")
    return joined.select(
        "movieId",
        F.coalesce("matched_names", F.lit(0)).cast("bigint").alias("matched_actors"),
        F.coalesce("matched_crew", F.lit(0)).cast("bigint").alias("matched_crew"),
        F.coalesce("matched_cast_only", F.lit(0)).cast("bigint").alias("matched_cast_only"),
    )


def match_all_genres(catalog: Catalog, request: Request) -> DataFrame:
    """Item ids carrying every requested genre (relational division)."""
    ids = item_ids(catalog.movies)
    if not request.genres:
        return ids
    full = genre_hits(catalog.genre_index, request.genres).where(
        F.col("matched_genres") == F.lit(request.n_genres)
    )
    return ids.join(full, "movieId", "left_semi")


def match_all_names(catalog: Catalog, request: Request) -> DataFrame:
    """Item ids whose cast or crew credits every requested name."""
    ids = item_ids(catalog.movies)
    if not request.names:
        return ids
    full = name_hits(catalog.name_index, request.names).where(
        F.col("matched_names") == F.lit(request.n_names)
    )
    return ids.join(full, "movieId", "left_semi")


def candidates(catalog: Catalog, request: Request, cast_only: bool = False) -> DataFrame:
    """Every item row with an id, its four match counts and its metadata.

    ``matched_actors`` counts names found in any role, as the name index covers
    cast and crew alike; ``cast_only=True`` counts cast roles only.
    """
    counted = with_match_counts(population(catalog.movies), request_hits(catalog, request))
    actors = "matched_cast_only" if cast_only else "matched_names"
    return counted.select(
        "movieId",
        "matched_genres",
        "matched_names",
        F.col(actors).alias("matched_actors"),
        "matched_crew",
        "title",
        "year",
        "genres",
        "vote_average",
        "vote_count",
    )


def strict_candidates(catalog: Catalog, request: Request, cast_only: bool = False) -> DataFrame:
    """Candidates matching every requested name and every requested genre."""
    cands = candidates(catalog, request, cast_only)
    cond = F.lit(True)
    if request.names:
        cond = cond & (F.col("matched_names") == F.lit(request.n_names))
    if request.genres:
        cond = cond & (F.col("matched_genres") == F.lit(request.n_genres))
    return cands.where(cond)
