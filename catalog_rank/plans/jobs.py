"""Runnable jobs over a folder of raw inputs.

Every job takes a Spark session and the folder holding the raw tables as
``<name>.parquet`` (``movie_meta``, ``credit_rows``, ``rating_rows``,
``search_requests``) and returns a lazy DataFrame. Jobs that must store their
output write it under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back.

Searches default to one example request; pass ``names``, ``genres`` and ``k``
to ask anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_rank.functions.text import tag_name_py
from catalog_rank.operators import (
    arrivals,
    batch,
    clean,
    discovery,
    index,
    match,
    profile,
    rank,
    rating_history,
    ratings,
    similarity,
    text_search,
)
from catalog_rank.operators.match import Request
from catalog_rank.plans.example import EXAMPLE_CAP, EXAMPLE_GENRE, EXAMPLE_GENRES, EXAMPLE_K, EXAMPLE_NAMES
from catalog_rank.plans.catalog_job import catalog_in_memory, publish_catalog, table_counts, table_preview
from catalog_rank.sources.catalog import (
    Catalog,
    read_catalog,
    read_genre_index,
    write_genre_index,
    write_sorted,
    write_table,
)
from catalog_rank.sources.raw import input_cap, read_raw_table
from catalog_rank.sources.workspace import fresh_location


def _movie_meta(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, "movie_meta")


def _credit_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, "credit_rows")


def _rating_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, "rating_rows")


def _search_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, "search_requests")


def _catalog(spark: SparkSession, raw_dir: str) -> Catalog:
    return catalog_in_memory(_movie_meta(spark, raw_dir), _credit_rows(spark, raw_dir))


def _items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_items(_movie_meta(spark, raw_dir))


def _roles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.build_roles(_credit_rows(spark, raw_dir))


def _ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.clean_ratings(_rating_rows(spark, raw_dir))


def published_catalog(spark: SparkSession, raw_dir: str, location: str | None = None) -> Catalog:
    """Build and publish the catalog from ``raw_dir``, then open the stored tables."""
    location = location or fresh_location(spark, "catalog")
    publish_catalog(spark, _movie_meta(spark, raw_dir), _credit_rows(spark, raw_dir), location)
    return read_catalog(spark, location)


# ------------------------------------------------------------------- ingest


def clean_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog items typed from raw movie rows; ratings outside [0, 10] are dropped."""
    return _items(spark, raw_dir)


def lenient_cast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw id, rating and vote-count text beside their lenient numeric readings."""
    return clean.lenient_cast_report(_movie_meta(spark, raw_dir))


def range_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw movie rows whose rating reads as a number from 0 to 10, unchanged."""
    return clean.range_filter(_movie_meta(spark, raw_dir))


def extract_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Release date text and the year read from its four leading digits."""
    return clean.release_years(_movie_meta(spark, raw_dir))


def parse_nested(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credit rows with their cast and crew cells parsed into typed record arrays."""
    return clean.parse_credit_cells(_credit_rows(spark, raw_dir))


def tag_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw movie's genres cell as its ordered list of title-cased genre names."""
    return clean.tag_names(_movie_meta(spark, raw_dir))


def flatten_cast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One actor row per cast record with a movie id, a person id and a name."""
    return clean.flatten_cast(_credit_rows(spark, raw_dir))


def flatten_crew(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One crew row per crew record with a movie id, a person id and a name."""
    return clean.flatten_crew(_credit_rows(spark, raw_dir))


def build_roles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The Roles table: cast and crew merged, display names, one row per role key."""
    return _roles(spark, raw_dir)


def dedupe_movie_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw movie row per id text, the smallest version surviving."""
    return clean.dedupe_by_key(_movie_meta(spark, raw_dir), ["id"])


def display_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct credited name with its trimmed, title-cased display form."""
    return clean.display_names(_credit_rows(spark, raw_dir))


def name_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct credited name with the key that name matching uses."""
    return clean.name_keys(_credit_rows(spark, raw_dir))


def clean_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed rating events (user, movie, rating, exact instant), nothing written."""
    return _ratings(spark, raw_dir)


def epoch_to_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw timestamp text, the whole epoch seconds read from it, and the instant."""
    return clean.epoch_report(_rating_rows(spark, raw_dir))


def capped_inputs(spark: SparkSession, raw_dir: str, n: int | None = EXAMPLE_CAP) -> DataFrame:
    """Rows of each raw catalog input that pass a trial-run cap of ``n``."""
    parts = [
        input_cap(read_raw_table(spark, raw_dir, name), n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in ("movie_meta", "credit_rows")
    ]
    return parts[0].unionByName(parts[1])


def movie_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine the raw movie rows that cleaning drops, then read them back."""
    location = fresh_location(spark, "movie-rejects")
    write_table(clean.movie_rejects(_movie_meta(spark, raw_dir)), location)
    return spark.read.schema("id string, title string, vote_average string, reason string").parquet(location)


def credit_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many cast and crew cells and records ingest drops, by kind and cause."""
    return clean.credit_rejects(_credit_rows(spark, raw_dir))


def ingest_ratings(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Type the raw rating rows and write them as the Ratings table, replacing any earlier one."""
    location = location or fresh_location(spark, "ratings")
    write_sorted(_ratings(spark, raw_dir), location, ["movieId"])
    return spark.read.schema("userId bigint, movieId bigint, rating double, ts timestamp").parquet(location)


# ---------------------------------------------------------------- catalog


def genre_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The genre-to-item index; an untagged item gets one null-genre row."""
    return index.genre_index(_items(spark, raw_dir))


def name_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The name-to-item index over cast and crew, with cast and crew flags."""
    return index.name_index(_roles(spark, raw_dir))


def crew_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The name-to-item index over crew roles, with job and department."""
    return index.crew_index(_roles(spark, raw_dir))


def build_catalog(spark: SparkSession, raw_dir: str, cap: int | None = None) -> DataFrame:
    """Publish the five catalog tables under a fresh folder; their stored row counts."""
    location = fresh_location(spark, "catalog")
    return publish_catalog(spark, _movie_meta(spark, raw_dir), _credit_rows(spark, raw_dir), location, cap)


def profile_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the catalog, then count each stored table."""
    location = fresh_location(spark, "catalog")
    publish_catalog(spark, _movie_meta(spark, raw_dir), _credit_rows(spark, raw_dir), location)
    return table_counts(spark, location)


def preview_tables(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """Publish the catalog, then show the first rows of each stored table."""
    location = fresh_location(spark, "catalog")
    publish_catalog(spark, _movie_meta(spark, raw_dir), _credit_rows(spark, raw_dir), location)
    return table_preview(spark, location, n)


def partitioned_genre_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the genre index split by genre, and read it back."""
    path = fresh_location(spark, "genre-index")
    write_genre_index(index.genre_index(_items(spark, raw_dir)), path)
    return read_genre_index(spark, path)


def genre_lookup(spark: SparkSession, raw_dir: str, genre: str | None = EXAMPLE_GENRE) -> DataFrame:
    """Items tagged with one genre, read from that genre's directory only."""
    stored = partitioned_genre_index(spark, raw_dir)
    if genre is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("genre") == F.lit(tag_name_py(genre)))


def _type_names(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def parquet_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write four catalog tables, read them back, and compare schema and rows."""
    location = fresh_location(spark, "roundtrip")
    tables = {
        "clean_items": _items(spark, raw_dir),
        "build_roles": _roles(spark, raw_dir),
        "name_index": index.name_index(_roles(spark, raw_dir)),
        "crew_index": index.crew_index(_roles(spark, raw_dir)),
    }
    parts = []
    for name, written in tables.items():
        path = f"{location}/{name}"
        write_table(written, path)
        back = spark.read.schema(written.schema).parquet(path)
        same_schema = _type_names(spark.read.parquet(path)) == _type_names(written)
        # Each row weighs 1 where it was written and -1 where it was read: equal tables leave nothing.
        both = written.withColumn("_side", F.lit(1)).unionAll(back.withColumn("_side", F.lit(-1)))
        left = both.groupBy(*written.columns).agg(F.sum("_side").alias("_left")).where("_left <> 0")
        rows_equal = left.select((F.count(F.lit(1)) == 0).alias("equal")).scalar()
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", (rows_equal & F.lit(same_schema)).alias("same")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------- profiling


def genre_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Index rows and distinct items per genre tag: the size of each genre partition."""
    return profile.genre_counts(index.genre_index(_items(spark, raw_dir)))


def person_credits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per name key, items crediting it in any role, in cast and in crew."""
    return profile.person_credits(index.name_index(_roles(spark, raw_dir)))


def person_genre_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per credited name key, its number of items in each genre."""
    return profile.person_genre_profile(
        index.name_index(_roles(spark, raw_dir)), index.genre_index(_items(spark, raw_dir))
    )


def orphan_credits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credited movie ids with no catalog item, with their roles and people."""
    return profile.orphan_credits(_roles(spark, raw_dir), _items(spark, raw_dir))


def duplicate_movie_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Movie ids held by several item rows, which search returns repeatedly."""
    return profile.duplicate_movie_ids(_items(spark, raw_dir))


def namesakes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name keys held by several person ids, which name matching merges."""
    return profile.namesakes(_roles(spark, raw_dir))


# ----------------------------------------------------------------- ratings


def item_rating_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean rating, first and last rating time."""
    return ratings.item_rating_stats(_ratings(spark, raw_dir))


def user_rating_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, first and last rating time."""
    return ratings.user_rating_activity(_ratings(spark, raw_dir))


def approx_item_raters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per movie, a sketch estimate of its distinct raters, cheap at any volume."""
    return ratings.approx_item_raters(_ratings(spark, raw_dir))


def rating_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rating events whose movie is not in the catalog, counted per movie id."""
    return ratings.rating_orphans(_ratings(spark, raw_dir), _items(spark, raw_dir))


def late_rating_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day of arrival, the share of rating events older than one that arrived before."""
    return arrivals.late_rating_share(read_raw_table(spark, raw_dir, "rating_arrivals"))


def predict_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each user's latest rating beside the one expected from all other ratings."""
    return arrivals.predict_latest_ratings(clean.clean_ratings(read_raw_table(spark, raw_dir, "rating_arrivals")))


# --------------------------------------------------------------- discovery


def top_rated_by_genre(spark: SparkSession, raw_dir: str, k: int = 10, prior_votes: int = 100) -> DataFrame:
    """Per genre, the k best movies by a rating weighted by its votes."""
    return discovery.top_rated_by_genre(_items(spark, raw_dir), k, prior_votes)


def collaborators(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Per credited name key, the k others who share the most movies with it."""
    return discovery.collaborators(index.name_index(_roles(spark, raw_dir)), k)


def suggest_names(spark: SparkSession, raw_dir: str, most_edits: int = 2) -> DataFrame:
    """For each requested name that the catalog doesn't know, the closest known one."""
    terms = batch.request_terms(_search_requests(spark, raw_dir))
    return discovery.suggest_names(terms, index.name_index(_roles(spark, raw_dir)), most_edits)


def search_texts(spark: SparkSession, raw_dir: str, words: str = "secret island murder", k: int = 10) -> DataFrame:
    """The k movies whose overview and tagline match free words best."""
    return text_search.text_search(_movie_meta(spark, raw_dir), words, k)


def similar_movies(spark: SparkSession, raw_dir: str, k: int = 10, least_users: int = 5) -> DataFrame:
    """Per movie, the k movies that the same users rated most alike."""
    arrived = clean.clean_ratings(read_raw_table(spark, raw_dir, "rating_arrivals"))
    return similarity.similar_movies(arrived, k, least_users)


def trending_movies(spark: SparkSession, raw_dir: str, k: int = 10, half_life: int = 7) -> DataFrame:
    """Per day, the k movies rated most of late, recent ratings counting more."""
    return rating_history.trending_movies(_ratings(spark, raw_dir), k, half_life)


def rating_before_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each rating with the movie's number and mean of ratings just before it."""
    return rating_history.before_each_rating(_ratings(spark, raw_dir))


# ---------------------------------------------------------------- matching


def _request(names: str | None, genres: str | None) -> Request:
    return Request.parse(names, genres)


def match_genres(spark: SparkSession, raw_dir: str, genres: str | None = EXAMPLE_GENRES) -> DataFrame:
    """Every item id with the number of distinct requested genres it carries."""
    return match.match_genres(_catalog(spark, raw_dir), _request(None, genres))


def match_names(spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES) -> DataFrame:
    """Every item id with the number of distinct requested names in its credits."""
    return match.match_names(_catalog(spark, raw_dir), _request(names, None))


def role_hits(spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES) -> DataFrame:
    """Every item id with requested names found in any role, in crew, in cast only."""
    return match.role_hits(_catalog(spark, raw_dir), _request(names, None))


def match_all_genres(spark: SparkSession, raw_dir: str, genres: str | None = EXAMPLE_GENRES) -> DataFrame:
    """Item ids carrying every requested genre."""
    return match.match_all_genres(_catalog(spark, raw_dir), _request(None, genres))


def match_all_names(spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES) -> DataFrame:
    """Item ids whose cast or crew credits every requested name."""
    return match.match_all_names(_catalog(spark, raw_dir), _request(names, None))


def candidates(
    spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES, genres: str | None = EXAMPLE_GENRES
) -> DataFrame:
    """Every item row with an id, its four match counts and its metadata."""
    return match.candidates(_catalog(spark, raw_dir), _request(names, genres))


def candidate_count(
    spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES, genres: str | None = EXAMPLE_GENRES
) -> DataFrame:
    """Number of candidate rows one request produces before ranking."""
    cands = match.candidates(_catalog(spark, raw_dir), _request(names, genres))
    return cands.agg(F.count(F.lit(1)).alias("candidates"))


def match_fraction(
    spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES, genres: str | None = EXAMPLE_GENRES
) -> DataFrame:
    """Share of the requested names and genres each candidate matches."""
    return rank.match_fractions(_catalog(spark, raw_dir), _request(names, genres))


def rating_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, population deviation and bounds of item ratings."""
    return rank.rating_stats(match.population(_items(spark, raw_dir)))


def year_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest release year of the items, with their defaults."""
    return rank.year_bounds(match.population(_items(spark, raw_dir)))


def zscore(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each item row's rating z-score against all items."""
    return rank.zscores(_catalog(spark, raw_dir))


def minmax_scale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each item row's recency: its year scaled between the items' bounds."""
    return rank.recencies(_catalog(spark, raw_dir))


def weighted_score(
    spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES, genres: str | None = EXAMPLE_GENRES
) -> DataFrame:
    """Each candidate's weighted score for the request."""
    return rank.weighted_scores(_catalog(spark, raw_dir), _request(names, genres))


def explain_match(
    spark: SparkSession, raw_dir: str, names: str | None = EXAMPLE_NAMES, genres: str | None = EXAMPLE_GENRES
) -> DataFrame:
    """Each candidate's explanation line for the request."""
    return rank.explanations(_catalog(spark, raw_dir), _request(names, genres))


def top_k(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """The k best candidate rows under the total result order."""
    scored = rank.scored_candidates(_catalog(spark, raw_dir), _request(names, genres))
    return rank.top_k(scored, k)


def result_rank(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """Rank, id and score of the k returned results."""
    return rank.ranked_positions(_catalog(spark, raw_dir), _request(names, genres), k)


# ----------------------------------------------------------------- search


def search(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """Publish the catalog, then rank it for one request read as comma-separated text."""
    return rank.search(published_catalog(spark, raw_dir), _request(names, genres), k)


def search_unpublished(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """Rank the raw tables' items for one request, writing nothing."""
    return rank.search(_catalog(spark, raw_dir), _request(names, genres), k)


def search_all_terms(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """Strict search: only items matching every requested term rank."""
    return rank.search(published_catalog(spark, raw_dir), _request(names, genres), k, strict=True)


def search_cast_only(
    spark: SparkSession,
    raw_dir: str,
    names: str | None = EXAMPLE_NAMES,
    genres: str | None = EXAMPLE_GENRES,
    k: int = EXAMPLE_K,
) -> DataFrame:
    """Search whose explanation counts actor hits among cast roles only."""
    return rank.search(published_catalog(spark, raw_dir), _request(names, genres), k, cast_only=True)


def normalize_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each request's names and genres as normalized, deduplicated term lists."""
    return batch.normalize_terms(_search_requests(spark, raw_dir))


def request_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per request and distinct normalized term."""
    return batch.request_terms(_search_requests(spark, raw_dir))


def request_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every request, the items matching at least one of its terms, with counts."""
    return batch.request_matches(_catalog(spark, raw_dir), _search_requests(spark, raw_dir))


def search_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the catalog, then answer every row of the requests table in one job."""
    return batch.search_batch(published_catalog(spark, raw_dir), _search_requests(spark, raw_dir))
