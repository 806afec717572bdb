"""Reference SQL (DuckDB) for matching, scoring and ranked search.

These statements rank the full requests-by-items product, which is the plain
statement of the ranking rules; the Spark jobs avoid that product.
"""

from __future__ import annotations

from catalog_rank.functions.duckdb_sql import (
    CREW_INDEX_CTE,
    GENRE_INDEX_CTE,
    ITEMS_CTE,
    NAME_INDEX_CTE,
    ROLES_CTE,
    sql_name_key,
    sql_terms,
    sql_text,
)
from catalog_rank.plans.example import EXAMPLE_GENRES, EXAMPLE_K, EXAMPLE_NAMES

_ORDER = "round(score, 6) DESC, movieId ASC NULLS LAST, title ASC NULLS LAST, year ASC NULLS LAST, explanation ASC NULLS LAST"


def _single_request(names: str | None, genres: str | None, k: int) -> str:
    return f"""
req AS (
  SELECT CAST(0 AS BIGINT) AS request_id, {k} AS top_k,
         {sql_terms(sql_text(names), 'name')} AS names, {sql_terms(sql_text(genres), 'genre')} AS genres
)"""


_TABLE_REQUESTS = f"""
req AS (
  SELECT request_id, top_k, {sql_terms('names', 'name')} AS names, {sql_terms('genres', 'genre')} AS genres
  FROM search_requests
)"""


def _scored(req_cte: str, strict: bool = False, cast_only: bool = False) -> str:
    """CTEs ending in ``final``: every (request, item row) with score and explanation."""
    cast_filter = "AND x.is_cast" if cast_only else ""
    strict_filter = (
        "WHERE (len(r.names) = 0 OR c.matched_names = len(r.names))"
        " AND (len(r.genres) = 0 OR c.matched_genres = len(r.genres))"
        if strict
        else ""
    )
    return f"""WITH {ITEMS_CTE}, {GENRE_INDEX_CTE}, {ROLES_CTE}, {NAME_INDEX_CTE}, {CREW_INDEX_CTE}, {req_cte},
pop AS (SELECT * FROM items WHERE movieId IS NOT NULL),
ghits AS (
  SELECT r.request_id, g.movieId, count(DISTINCT g.genre) AS matched_genres
  FROM req r, genre_index g WHERE list_contains(r.genres, g.genre) GROUP BY ALL
),
nhits AS (
  SELECT r.request_id, x.movieId, count(DISTINCT x.name_key) AS matched_names
  FROM req r, (SELECT movieId, {sql_name_key('name')} AS name_key FROM roles) x
  WHERE list_contains(r.names, x.name_key) GROUP BY ALL
),
ahits AS (
  SELECT r.request_id, x.movieId, count(DISTINCT x.name_key) AS matched_actors
  FROM req r, name_index x WHERE list_contains(r.names, x.name_key) {cast_filter} GROUP BY ALL
),
chits AS (
  SELECT r.request_id, x.movieId, count(DISTINCT x.name_key) AS matched_crew
  FROM req r, crew_index x WHERE list_contains(r.names, x.name_key) GROUP BY ALL
),
cands AS (
  SELECT r.request_id, p.movieId,
         coalesce(g.matched_genres, 0) AS matched_genres, coalesce(n.matched_names, 0) AS matched_names,
         coalesce(a.matched_actors, 0) AS matched_actors, coalesce(c.matched_crew, 0) AS matched_crew,
         p.title, p.year, p.genres, p.vote_average, p.vote_count
  FROM req r CROSS JOIN pop p
  LEFT JOIN ghits g ON g.request_id = r.request_id AND g.movieId = p.movieId
  LEFT JOIN nhits n ON n.request_id = r.request_id AND n.movieId = p.movieId
  LEFT JOIN ahits a ON a.request_id = r.request_id AND a.movieId = p.movieId
  LEFT JOIN chits c ON c.request_id = r.request_id AND c.movieId = p.movieId
),
population AS (SELECT c.* FROM cands c JOIN req r ON r.request_id = c.request_id {strict_filter}),
stats AS (
  SELECT request_id, avg(vote_average) AS mu, stddev_pop(vote_average) AS sigma,
         min(vote_average) AS lo, max(vote_average) AS hi,
         coalesce(min(year), 1888) AS ymin, coalesce(max(year), 2020) AS ymax
  FROM population GROUP BY request_id
),
scored AS (
  SELECT c.*, r.top_k, len(r.names) AS n_names, len(r.genres) AS n_genres,
    CASE WHEN len(r.names) > 0 THEN CAST(c.matched_names AS DOUBLE) / len(r.names) ELSE 0.0 END AS name_match,
    CASE WHEN len(r.genres) > 0 THEN CAST(c.matched_genres AS DOUBLE) / len(r.genres) ELSE 0.0 END AS genre_match,
    CASE WHEN s.lo = s.hi THEN 0.0
         ELSE (c.vote_average - coalesce(s.mu, 5.0))
              / CASE WHEN s.sigma IS NULL OR s.sigma = 0 THEN 1.0 ELSE s.sigma END END AS rating_z,
    CASE WHEN c.year IS NULL THEN 0.0
         ELSE CAST(c.year - s.ymin AS DOUBLE) / CASE WHEN s.ymax > s.ymin THEN s.ymax - s.ymin ELSE 1 END END AS recency
  FROM population c JOIN req r ON r.request_id = c.request_id JOIN stats s ON s.request_id = c.request_id
),
final AS (
  SELECT *,
    CAST(0.45 AS DOUBLE) * name_match + CAST(0.35 AS DOUBLE) * genre_match
      + CAST(0.15 AS DOUBLE) * rating_z + CAST(0.05 AS DOUBLE) * recency AS score,
    'Matches ' || CAST(matched_names AS VARCHAR) || '/' || CAST(n_names AS VARCHAR) || ' names (actor/crew), '
      || CAST(matched_genres AS VARCHAR) || '/' || CAST(n_genres AS VARCHAR) || ' genres; rating '
      || coalesce(CAST(round(vote_average, 1) AS VARCHAR), 'null') || ' ('
      || coalesce(CAST(vote_count AS VARCHAR), 'null') || ' votes); '
      || coalesce(CAST(year AS VARCHAR), 'null') || ' | hits: actors=' || CAST(matched_actors AS VARCHAR)
      || ' crew=' || CAST(matched_crew AS VARCHAR) AS explanation
  FROM scored
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER}) AS INTEGER) AS rank FROM final
)"""


def search_sql(names: str | None, genres: str | None, k: int, strict: bool = False, cast_only: bool = False) -> str:
    """The best k rows of one request, numbered from 1."""
    return (
        _scored(_single_request(names, genres, k), strict, cast_only)
        + " SELECT rank, score, movieId, title, year, explanation FROM ranked WHERE rank <= top_k"
    )


def _example(select: str, strict: bool = False) -> str:
    return _scored(_single_request(EXAMPLE_NAMES, EXAMPLE_GENRES, EXAMPLE_K), strict) + " " + select


SEARCH_SQL = search_sql(EXAMPLE_NAMES, EXAMPLE_GENRES, EXAMPLE_K)
SEARCH_ALL_TERMS_SQL = search_sql(EXAMPLE_NAMES, EXAMPLE_GENRES, EXAMPLE_K, strict=True)
SEARCH_CAST_ONLY_SQL = search_sql(EXAMPLE_NAMES, EXAMPLE_GENRES, EXAMPLE_K, cast_only=True)

CANDIDATES_SQL = _example(
    "SELECT movieId, matched_genres, matched_names, matched_actors, matched_crew, "
    "title, year, genres, vote_average, vote_count FROM final"
)
CANDIDATE_COUNT_SQL = _example("SELECT count(*) AS candidates FROM final")
MATCH_FRACTION_SQL = _example("SELECT movieId, name_match, genre_match FROM final")
WEIGHTED_SCORE_SQL = _example("SELECT movieId, score FROM final")
EXPLAIN_MATCH_SQL = _example("SELECT movieId, explanation FROM final")
TOP_K_SQL = _example("SELECT score, movieId, title, year, explanation FROM ranked WHERE rank <= top_k")
RESULT_RANK_SQL = _example("SELECT rank, movieId, score FROM ranked WHERE rank <= top_k")
ZSCORE_SQL = _example("SELECT movieId, vote_average, rating_z FROM final")
MINMAX_SCALE_SQL = _example("SELECT movieId, year, recency FROM final")

_IDS = f"""WITH {ITEMS_CTE}, {GENRE_INDEX_CTE}, {ROLES_CTE}, {NAME_INDEX_CTE}, {CREW_INDEX_CTE},
{_single_request(EXAMPLE_NAMES, EXAMPLE_GENRES, EXAMPLE_K).strip()},
ids AS (SELECT DISTINCT movieId FROM items WHERE movieId IS NOT NULL)"""

MATCH_GENRES_SQL = f"""{_IDS}
SELECT i.movieId, CAST(count(DISTINCT g.genre) AS BIGINT) AS matched_genres
FROM ids i CROSS JOIN req r LEFT JOIN genre_index g ON g.movieId = i.movieId AND list_contains(r.genres, g.genre)
GROUP BY i.movieId"""

MATCH_NAMES_SQL = f"""{_IDS}
SELECT i.movieId, CAST(count(DISTINCT x.name_key) AS BIGINT) AS matched_names
FROM ids i CROSS JOIN req r
LEFT JOIN (SELECT movieId, {sql_name_key('name')} AS name_key FROM roles) x
  ON x.movieId = i.movieId AND list_contains(r.names, x.name_key)
GROUP BY i.movieId"""

ROLE_HITS_SQL = f"""{_IDS}
SELECT i.movieId,
       CAST(count(DISTINCT a.name_key) AS BIGINT) AS matched_actors,
       CAST(count(DISTINCT c.name_key) AS BIGINT) AS matched_crew,
       CAST(count(DISTINCT CASE WHEN a.is_cast THEN a.name_key END) AS BIGINT) AS matched_cast_only
FROM ids i CROSS JOIN req r
LEFT JOIN name_index a ON a.movieId = i.movieId AND list_contains(r.names, a.name_key)
LEFT JOIN crew_index c ON c.movieId = i.movieId AND list_contains(r.names, c.name_key)
GROUP BY i.movieId"""

MATCH_ALL_GENRES_SQL = f"""{_IDS}
SELECT i.movieId FROM ids i CROSS JOIN req r
WHERE len(r.genres) = 0
   OR (SELECT count(DISTINCT g.genre) FROM genre_index g
       WHERE g.movieId = i.movieId AND list_contains(r.genres, g.genre)) = len(r.genres)"""

MATCH_ALL_NAMES_SQL = f"""{_IDS}
SELECT i.movieId FROM ids i CROSS JOIN req r
WHERE len(r.names) = 0
   OR (SELECT count(DISTINCT {sql_name_key('x.name')}) FROM roles x
       WHERE x.movieId = i.movieId AND list_contains(r.names, {sql_name_key('x.name')})) = len(r.names)"""

RATING_STATS_SQL = f"""WITH {ITEMS_CTE}
SELECT count(*) AS n, avg(vote_average) AS mu, stddev_pop(vote_average) AS sigma,
       min(vote_average) AS lo, max(vote_average) AS hi
FROM items WHERE movieId IS NOT NULL"""

YEAR_BOUNDS_SQL = f"""WITH {ITEMS_CTE},
b AS (SELECT coalesce(min(year), 1888) AS ymin, coalesce(max(year), 2020) AS ymax FROM items WHERE movieId IS NOT NULL)
SELECT CAST(ymin AS INTEGER) AS ymin, CAST(ymax AS INTEGER) AS ymax,
       CAST(CASE WHEN ymax > ymin THEN ymax - ymin ELSE 1 END AS INTEGER) AS span FROM b"""

NORMALIZE_TERMS_SQL = f"""
SELECT request_id, {sql_terms('names', 'name')} AS name_terms, {sql_terms('genres', 'genre')} AS genre_terms,
       CAST(len({sql_terms('names', 'name')}) AS INTEGER) AS n_names,
       CAST(len({sql_terms('genres', 'genre')}) AS INTEGER) AS n_genres
FROM search_requests"""

REQUEST_TERMS_SQL = f"""WITH t AS ({NORMALIZE_TERMS_SQL})
SELECT request_id, 'name' AS kind, term FROM t, unnest(name_terms) AS u(term)
UNION ALL
SELECT request_id, 'genre' AS kind, term FROM t, unnest(genre_terms) AS u(term)"""

SEARCH_BATCH_SQL = (
    _scored(_TABLE_REQUESTS)
    + " SELECT request_id, rank, score, movieId, title, year, explanation FROM ranked WHERE rank <= top_k"
)

REQUEST_MATCHES_SQL = (
    _scored(_TABLE_REQUESTS)
    + " SELECT DISTINCT request_id, movieId, matched_names, matched_genres, matched_actors, matched_crew"
    + " FROM final WHERE matched_names > 0 OR matched_genres > 0"
)
