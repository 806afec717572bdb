"""Every job against its DuckDB reference statement, as multisets of rows.

Runs on sf0.01 and on the odd copy of the tables, which holds nulls, repeated
rows, repeated keys and malformed cells.
"""

from __future__ import annotations

import pytest
from data_location import data_dir
from oracle import difference, duckdb_rows, spark_rows

from catalog_rank.operators import clean_sql, index_sql, profile_sql, ratings_sql, search_sql
from catalog_rank.plans import jobs

CASES = {
    "genre_index": (jobs.genre_index, index_sql.GENRE_INDEX_SQL),
    "name_index": (jobs.name_index, index_sql.NAME_INDEX_SQL),
    "crew_index": (jobs.crew_index, index_sql.CREW_INDEX_SQL),
    "partitioned_genre_index": (jobs.partitioned_genre_index, index_sql.PARTITIONED_GENRE_INDEX_SQL),
    "parquet_roundtrip": (jobs.parquet_roundtrip, index_sql.PARQUET_ROUNDTRIP_SQL),
    "genre_counts": (jobs.genre_counts, profile_sql.GENRE_COUNTS_SQL),
    "person_credits": (jobs.person_credits, profile_sql.PERSON_CREDITS_SQL),
    "orphan_credits": (jobs.orphan_credits, profile_sql.ORPHAN_CREDITS_SQL),
    "genre_lookup": (jobs.genre_lookup, index_sql.GENRE_LOOKUP_SQL),
    "clean_items": (jobs.clean_items, clean_sql.CLEAN_ITEMS_SQL),
    "lenient_cast": (jobs.lenient_cast, clean_sql.LENIENT_CAST_SQL),
    "range_filter": (jobs.range_filter, clean_sql.RANGE_FILTER_SQL),
    "extract_year": (jobs.extract_year, clean_sql.EXTRACT_YEAR_SQL),
    "parse_nested": (jobs.parse_nested, clean_sql.PARSE_NESTED_SQL),
    "tag_names": (jobs.tag_names, clean_sql.TAG_NAMES_SQL),
    "flatten_cast": (jobs.flatten_cast, clean_sql.FLATTEN_CAST_SQL),
    "flatten_crew": (jobs.flatten_crew, clean_sql.FLATTEN_CREW_SQL),
    "build_roles": (jobs.build_roles, clean_sql.BUILD_ROLES_SQL),
    "dedupe_movie_rows": (jobs.dedupe_movie_rows, clean_sql.DEDUPE_MOVIE_ROWS_SQL),
    "display_names": (jobs.display_names, clean_sql.DISPLAY_NAMES_SQL),
    "name_keys": (jobs.name_keys, clean_sql.NAME_KEYS_SQL),
    "clean_ratings": (jobs.clean_ratings, ratings_sql.CLEAN_RATINGS_SQL),
    "epoch_to_timestamp": (jobs.epoch_to_timestamp, ratings_sql.EPOCH_TO_TIMESTAMP_SQL),
    "capped_inputs": (jobs.capped_inputs, clean_sql.CAPPED_INPUTS_SQL),
    "movie_rejects": (jobs.movie_rejects, clean_sql.MOVIE_REJECTS_SQL),
    "credit_rejects": (jobs.credit_rejects, clean_sql.CREDIT_REJECTS_SQL),
    "duplicate_movie_ids": (jobs.duplicate_movie_ids, profile_sql.DUPLICATE_MOVIE_IDS_SQL),
    "namesakes": (jobs.namesakes, profile_sql.NAMESAKES_SQL),
    "build_catalog": (jobs.build_catalog, index_sql.CATALOG_COUNTS_SQL),
    "ingest_ratings": (jobs.ingest_ratings, ratings_sql.CLEAN_RATINGS_SQL),
    "search": (jobs.search, search_sql.SEARCH_SQL),
    "search_batch": (jobs.search_batch, search_sql.SEARCH_BATCH_SQL),
    "profile_tables": (jobs.profile_tables, index_sql.CATALOG_COUNTS_SQL),
    "candidate_count": (jobs.candidate_count, search_sql.CANDIDATE_COUNT_SQL),
    "item_rating_stats": (jobs.item_rating_stats, ratings_sql.ITEM_RATING_STATS_SQL),
    "search_all_terms": (jobs.search_all_terms, search_sql.SEARCH_ALL_TERMS_SQL),
    "search_cast_only": (jobs.search_cast_only, search_sql.SEARCH_CAST_ONLY_SQL),
    "normalize_terms": (jobs.normalize_terms, search_sql.NORMALIZE_TERMS_SQL),
    "request_terms": (jobs.request_terms, search_sql.REQUEST_TERMS_SQL),
    "match_genres": (jobs.match_genres, search_sql.MATCH_GENRES_SQL),
    "match_names": (jobs.match_names, search_sql.MATCH_NAMES_SQL),
    "role_hits": (jobs.role_hits, search_sql.ROLE_HITS_SQL),
    "match_all_genres": (jobs.match_all_genres, search_sql.MATCH_ALL_GENRES_SQL),
    "match_all_names": (jobs.match_all_names, search_sql.MATCH_ALL_NAMES_SQL),
    "candidates": (jobs.candidates, search_sql.CANDIDATES_SQL),
    "match_fraction": (jobs.match_fraction, search_sql.MATCH_FRACTION_SQL),
    "rating_stats": (jobs.rating_stats, search_sql.RATING_STATS_SQL),
    "year_bounds": (jobs.year_bounds, search_sql.YEAR_BOUNDS_SQL),
    "zscore": (jobs.zscore, search_sql.ZSCORE_SQL),
    "minmax_scale": (jobs.minmax_scale, search_sql.MINMAX_SCALE_SQL),
    "weighted_score": (jobs.weighted_score, search_sql.WEIGHTED_SCORE_SQL),
    "explain_match": (jobs.explain_match, search_sql.EXPLAIN_MATCH_SQL),
    "top_k": (jobs.top_k, search_sql.TOP_K_SQL),
    "result_rank": (jobs.result_rank, search_sql.RESULT_RANK_SQL),
    "request_matches": (jobs.request_matches, search_sql.REQUEST_MATCHES_SQL),
    "rating_orphans": (jobs.rating_orphans, ratings_sql.RATING_ORPHANS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, tables):
    job, sql = CASES[name]
    raw_dir = data_dir(tables)
    result = job(spark, raw_dir)
    assert difference(duckdb_rows(raw_dir, sql), spark_rows(result)) == ""
