"""Reference SQL (DuckDB) for the rating jobs."""

from __future__ import annotations

from catalog_rank.functions.duckdb_sql import ITEMS_CTE, RATINGS_CTE, sql_double, sql_epoch, sql_long

CLEAN_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings"

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT "timestamp", {sql_long('"timestamp"')} AS seconds, {sql_epoch(sql_long('"timestamp"'))} AS ts
FROM rating_rows"""

CSV_LINES_SQL = """
SELECT NULLIF(userId, '') AS userId, NULLIF(movieId, '') AS movieId,
       NULLIF(rating, '') AS rating, NULLIF("timestamp", '') AS "timestamp"
FROM rating_rows"""

_VALID = f"""WITH {RATINGS_CTE},
valid AS (SELECT * FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"""

ITEM_RATING_STATS_SQL = f"""{_VALID}
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY movieId"""

RATING_STATS_STREAM_SQL = f"""{_VALID}
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating
FROM valid GROUP BY movieId"""

RATING_ORPHANS_SQL = f"""WITH {ITEMS_CTE}, {RATINGS_CTE}
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users
FROM ratings r
WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items i WHERE i.movieId = r.movieId)
GROUP BY movieId"""

SITTINGS_SQL = f"""WITH events AS (
  SELECT DISTINCT {sql_long('userId')} AS userId, {sql_long('movieId')} AS movieId, {sql_double('rating')} AS rating,
         {sql_epoch(sql_long('"timestamp"'))} AS ts
  FROM rating_arrivals
  WHERE {sql_long('userId')} IS NOT NULL
    AND arrived_ms::HUGEINT - {sql_long('"timestamp"')}::HUGEINT * 1000 BETWEEN 0 AND 3 * 86400000
),
begins AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > INTERVAL 3 HOUR, true) AS first FROM events
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY userId ORDER BY ts) AS sitting FROM begins
)
SELECT userId, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies
FROM numbered GROUP BY userId, sitting"""
