"""Reference SQL (DuckDB) for the catalog quality reports."""

from __future__ import annotations

from catalog_rank.functions.duckdb_sql import (
    GENRE_INDEX_CTE,
    ITEMS_CTE,
    NAME_INDEX_CTE,
    ROLES_CTE,
    sql_name_key,
)

GENRE_COUNTS_SQL = f"""WITH {ITEMS_CTE}, {GENRE_INDEX_CTE}
SELECT genre, count(*) AS n_rows, count(DISTINCT movieId) AS n_items FROM genre_index GROUP BY genre"""

PERSON_CREDITS_SQL = f"""WITH {ROLES_CTE}, {NAME_INDEX_CTE}
SELECT name_key, min(name) AS name, count(*) AS n_items,
       count(*) FILTER (WHERE is_cast) AS n_cast, count(*) FILTER (WHERE is_crew) AS n_crew
FROM name_index GROUP BY name_key"""

ORPHAN_CREDITS_SQL = f"""WITH {ITEMS_CTE}, {ROLES_CTE}
SELECT movieId, count(*) AS n_roles, count(DISTINCT personId) AS n_people
FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.movieId = r.movieId)
GROUP BY movieId"""

DUPLICATE_MOVIE_IDS_SQL = f"""WITH {ITEMS_CTE},
rows AS (SELECT * FROM items WHERE movieId IS NOT NULL),
versions AS (SELECT movieId, count(*) AS v FROM (SELECT DISTINCT * FROM rows) GROUP BY movieId)
SELECT r.movieId, count(*) AS n_rows, count(DISTINCT r.title) AS n_titles, any_value(v.v) = 1 AS exact
FROM rows r JOIN versions v ON v.movieId = r.movieId
GROUP BY r.movieId HAVING count(*) >= 2"""

NAMESAKES_SQL = f"""WITH {ROLES_CTE}
SELECT name_key, count(DISTINCT personId) AS n_people, count(DISTINCT movieId) AS n_movies
FROM (SELECT *, {sql_name_key('name')} AS name_key FROM roles)
GROUP BY name_key HAVING count(DISTINCT personId) >= 2"""
