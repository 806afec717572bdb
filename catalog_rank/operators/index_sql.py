"""Reference SQL (DuckDB) for the indexes and the published catalog tables."""

from __future__ import annotations

from catalog_rank.functions.duckdb_sql import (
    CREW_INDEX_CTE,
    GENRE_INDEX_CTE,
    ITEMS_CTE,
    NAME_INDEX_CTE,
    ROLES_CTE,
    sql_tag,
    sql_text,
)
from catalog_rank.plans.example import EXAMPLE_GENRE

_ALL = f"WITH {ITEMS_CTE}, {GENRE_INDEX_CTE}, {ROLES_CTE}, {NAME_INDEX_CTE}, {CREW_INDEX_CTE}"

GENRE_INDEX_SQL = f"WITH {ITEMS_CTE}, {GENRE_INDEX_CTE} SELECT * FROM genre_index"

NAME_INDEX_SQL = f"WITH {ROLES_CTE}, {NAME_INDEX_CTE} SELECT * FROM name_index"

CREW_INDEX_SQL = f"WITH {ROLES_CTE}, {CREW_INDEX_CTE} SELECT * FROM crew_index"

# Empty genre text has no directory of its own and reads back as null.
PARTITIONED_GENRE_INDEX_SQL = (
    f"WITH {ITEMS_CTE}, {GENRE_INDEX_CTE} SELECT NULLIF(genre, '') AS genre, movieId FROM genre_index"
)

GENRE_LOOKUP_SQL = (
    f"WITH {ITEMS_CTE}, {GENRE_INDEX_CTE} SELECT genre, movieId FROM genre_index "
    f"WHERE genre = {sql_tag(sql_text(EXAMPLE_GENRE))}"
)

CATALOG_COUNTS_SQL = f"""{_ALL}
SELECT 'Movies' AS "table", count(*) AS rows FROM items
UNION ALL SELECT 'Roles', count(*) FROM roles
UNION ALL SELECT 'GenreIndex', count(*) FROM genre_index
UNION ALL SELECT 'ActorIndex', count(*) FROM name_index
UNION ALL SELECT 'CrewIndex', count(*) FROM crew_index"""

PARQUET_ROUNDTRIP_SQL = f"""{_ALL}
SELECT 'clean_items' AS "table", count(*) AS rows, true AS same FROM items
UNION ALL SELECT 'build_roles', count(*), true FROM roles
UNION ALL SELECT 'name_index', count(*), true FROM name_index
UNION ALL SELECT 'crew_index', count(*), true FROM crew_index"""
