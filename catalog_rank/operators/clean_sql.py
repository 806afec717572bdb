"""Reference SQL (DuckDB) for the cleaning operators, over the raw tables as views."""

from __future__ import annotations

from catalog_rank.functions.duckdb_sql import (
    CREDIT_CELLS_CTE,
    FLAT_CTE,
    GENRE_FIELDS,
    ITEMS_CTE,
    ROLES_CTE,
    WS,
    sql_cell_json,
    sql_display,
    sql_double,
    sql_long,
    sql_name_key,
    sql_records,
    sql_tag,
    sql_year,
)
from catalog_rank.plans.example import EXAMPLE_CAP
from catalog_rank.sources.raw import MOVIE_META_COLUMNS

CLEAN_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT * FROM items"

LENIENT_CAST_SQL = f"""
SELECT id, {sql_long('id')} AS id_long,
       vote_average, {sql_double('vote_average')} AS vote_average_double,
       vote_count, {sql_long('vote_count')} AS vote_count_long
FROM movie_meta"""

RANGE_FILTER_SQL = f"SELECT * FROM movie_meta WHERE {sql_double('vote_average')} BETWEEN 0 AND 10"

EXTRACT_YEAR_SQL = f"SELECT release_date, {sql_year('release_date')} AS year FROM movie_meta"

PARSE_NESTED_SQL = f'WITH {CREDIT_CELLS_CTE} SELECT id, cast_recs AS "cast", crew_recs AS crew FROM credit_cells'

TAG_NAMES_SQL = f"""
SELECT id, list_transform({sql_records('genres_json', GENRE_FIELDS)}, lambda g: {sql_tag('g.name')}) AS genres
FROM (SELECT id, {sql_cell_json('genres')} AS genres_json FROM movie_meta)"""

FLATTEN_CAST_SQL = f"WITH {FLAT_CTE} SELECT * FROM flat_cast"

FLATTEN_CREW_SQL = f"WITH {FLAT_CTE} SELECT * FROM flat_crew"

BUILD_ROLES_SQL = f"WITH {ROLES_CTE} SELECT * FROM roles"

_REST = [c for c in MOVIE_META_COLUMNS if c != "id"]
DEDUPE_MOVIE_ROWS_SQL = f"""
SELECT {', '.join(MOVIE_META_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {', '.join(f'{c} NULLS LAST' for c in _REST)}) AS rn
  FROM movie_meta
) WHERE rn = 1"""

_CREDITED_NAMES = f"""WITH {CREDIT_CELLS_CTE},
credited AS (
  SELECT DISTINCT name FROM (
    SELECT r.name AS name FROM credit_cells, unnest(cast_recs) AS u(r)
    UNION ALL
    SELECT r.name AS name FROM credit_cells, unnest(crew_recs) AS u(r)
  ) WHERE name IS NOT NULL
)"""

DISPLAY_NAMES_SQL = f"{_CREDITED_NAMES} SELECT name, {sql_display('name')} AS display FROM credited"

NAME_KEYS_SQL = f"{_CREDITED_NAMES} SELECT name, {sql_name_key('name')} AS name_key FROM credited"

CAPPED_INPUTS_SQL = f"""
SELECT 'movie_meta' AS "table", CAST(least(count(*), {EXAMPLE_CAP}) AS BIGINT) AS rows FROM movie_meta
UNION ALL
SELECT 'credit_rows' AS "table", CAST(least(count(*), {EXAMPLE_CAP}) AS BIGINT) AS rows FROM credit_rows"""

MOVIE_REJECTS_SQL = f"""
SELECT id, title, vote_average,
       CASE WHEN vote_average IS NULL OR regexp_matches(vote_average, '^{WS}*$') THEN 'missing'
            WHEN v IS NULL OR isnan(v) THEN 'not_a_number'
            ELSE 'out_of_range' END AS reason
FROM (SELECT *, {sql_double('vote_average')} AS v FROM movie_meta)
WHERE NOT coalesce(v BETWEEN 0 AND 10, false)"""

CREDIT_REJECTS_SQL = f"""WITH {CREDIT_CELLS_CTE},
cells AS (
  SELECT 'cast' AS kind, cast_raw AS raw, cast_recs AS recs, movieId FROM credit_cells
  UNION ALL
  SELECT 'crew' AS kind, crew_raw AS raw, crew_recs AS recs, movieId FROM credit_cells
),
counts AS (
  SELECT kind, 'null_cell' AS reason, count(*) FILTER (WHERE raw IS NULL) AS n FROM cells GROUP BY kind
  UNION ALL
  SELECT kind, 'malformed_cell', count(*) FILTER (WHERE raw IS NOT NULL AND recs IS NULL) FROM cells GROUP BY kind
  UNION ALL
  SELECT kind, 'bad_movie_id', coalesce(sum(len(recs)) FILTER (WHERE movieId IS NULL), 0) FROM cells GROUP BY kind
  UNION ALL
  SELECT kind, 'missing_person',
         coalesce(sum(len(list_filter(recs, lambda r: r.id IS NULL OR r.name IS NULL))) FILTER (WHERE movieId IS NOT NULL), 0)
  FROM cells GROUP BY kind
)
SELECT kind, reason, CAST(n AS BIGINT) AS n FROM counts WHERE n > 0"""

CSV_MULTILINE_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in MOVIE_META_COLUMNS) + " FROM movie_meta"
