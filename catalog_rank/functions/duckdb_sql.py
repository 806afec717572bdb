"""SQL fragments that restate the column rules in DuckDB, for reference queries.

These statements say what each job returns in a second engine, so tests can
compare the Spark result with an independent computation over the same raw
tables. They are written from the rules, not translated from the Spark
expressions: DuckDB uses RE2 regular expressions, has no ``initcap`` and reads
JSON strictly, so nested cells are tokenized and rewritten to JSON here.
"""

from __future__ import annotations

# Unicode White_Space in RE2: ASCII white space, vertical tab, next line, and
# every space, line and paragraph separator.
WS = r"[\s\x0B\x{85}\pZ]"


def sql_text(s: str | None) -> str:
    """A SQL string literal, or NULL."""
    return "NULL" if s is None else "'" + s.replace("'", "''") + "'"


def sql_long(x: str) -> str:
    """Lenient 64-bit integer reading of text."""
    return rf"TRY_CAST(regexp_extract({x}, '^{WS}*([+-]?[0-9]+)(\.[0-9]+)?{WS}*$', 1) AS BIGINT)"


def sql_double(x: str) -> str:
    """Lenient double reading of text: decimal, scientific, NaN or Infinity."""
    return (
        rf"TRY_CAST(regexp_extract({x}, '^{WS}*([+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        rf"|(?i:[+-]?infinity|nan)){WS}*$', 1) AS DOUBLE)"
    )


def sql_year(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^([0-9]{{4}})', 1) AS INTEGER)"


def sql_title(x: str) -> str:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def sql_collapse(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+', ' ', 'g')"


def sql_tag(x: str) -> str:
    return sql_title(f"trim({sql_collapse(x)}, ' ')")


def sql_name_key(x: str) -> str:
    return f"lower(trim({sql_collapse(x)}, ' '))"


def sql_display(x: str) -> str:
    return sql_title(f"trim({x}, ' ')")


def sql_epoch(seconds: str) -> str:
    return (
        f"CASE WHEN {seconds} BETWEEN -9223372036854 AND 9223372036854 "
        f"THEN make_timestamp({seconds} * 1000000) END"
    )


def sql_terms(x: str, kind: str) -> str:
    """Comma-separated text to normalized terms, blanks dropped, first occurrences kept."""
    normalize = sql_name_key("p") if kind == "name" else sql_tag("p")
    terms = f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda p: {normalize}), lambda t: t <> '')"
    return f"list_filter({terms}, lambda t, i: list_position({terms}, t) = i)"


# ------------------------------------------------------------ nested cells

# Tokens of a Python-literal cell: quoted strings, words, runs of other text,
# and a stray quote (an unterminated string, which then fails to parse).
_TOKEN = r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[A-Za-z_][A-Za-z0-9_]*|[^'"A-Za-z_]+|['"]"""


def _escape_common(s: str) -> str:
    # Escaped backslashes are parked on chr(1) so that \xNN and \' rewrites
    # never see the second backslash of a pair.
    parked = f"replace({s}, '\\\\', chr(1))"
    hex_fixed = f"regexp_replace({parked}, '\\\\x([0-9a-fA-F]{{2}})', '\\\\u00\\1', 'g')"
    return f"replace({hex_fixed}, '\\''', '''')"


def _single_quoted_to_json(t: str) -> str:
    inner = _escape_common(f"{t}[2:-2]")
    quoted = f"replace(replace(replace({inner}, '\\\"', chr(2)), '\"', '\\\"'), chr(2), '\\\"')"
    return f"'\"' || replace({quoted}, chr(1), '\\\\') || '\"'"


def _double_quoted_to_json(t: str) -> str:
    inner = _escape_common(f"{t}[2:-2]")
    return f"'\"' || replace({inner}, chr(1), '\\\\') || '\"'"


def sql_cell_json(cell: str) -> str:
    """A Python-literal or JSON cell rewritten as JSON text (not yet validated)."""
    token = (
        "lambda t: CASE"
        f" WHEN length(t) >= 2 AND t[1] = '''' AND t[-1] = '''' THEN {_single_quoted_to_json('t')}"
        f" WHEN length(t) >= 2 AND t[1] = '\"' AND t[-1] = '\"' THEN {_double_quoted_to_json('t')}"
        " WHEN t = 'None' THEN 'null'"
        " ELSE t END"
    )
    return f"array_to_string(list_transform(regexp_extract_all({cell}, '{_TOKEN.replace(chr(39), chr(39) * 2)}'), {token}), '')"


def _field(kind: str, name: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "bigint":
        return f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, {path}) AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, {path}) AS INTEGER) END"
    return f"CASE WHEN json_type(e, {path}) = 'VARCHAR' THEN json_extract_string(e, {path}) END"


GENRE_FIELDS = (("id", "bigint"), ("name", "string"))
CAST_FIELDS = (
    ("cast_id", "bigint"),
    ("character", "string"),
    ("credit_id", "string"),
    ("gender", "int"),
    ("id", "bigint"),
    ("name", "string"),
    ("order", "int"),
    ("profile_path", "string"),
)
CREW_FIELDS = (
    ("credit_id", "string"),
    ("department", "string"),
    ("gender", "int"),
    ("id", "bigint"),
    ("job", "string"),
    ("name", "string"),
    ("profile_path", "string"),
)


def sql_records(json_col: str, fields: tuple[tuple[str, str], ...]) -> str:
    """Validated JSON text to a list of typed records; null for anything malformed."""
    record = "struct_pack(" + ", ".join(f'"{n}" := {_field(k, n)}' for n, k in fields) + ")"
    elems = f"json_extract({json_col}, '$[*]')"
    return (
        f"CASE WHEN {json_col} IS NULL OR NOT json_valid({json_col}) OR json_type({json_col}) <> 'ARRAY' THEN NULL"
        f" WHEN len(list_filter({elems}, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) > 0 THEN NULL"
        f" ELSE list_transform({elems}, lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE {record} END) END"
    )


# --------------------------------------------------------------- base CTEs

ITEMS_CTE = f"""
movie_json AS (
  SELECT *, {sql_cell_json('genres')} AS genres_json FROM movie_meta
),
items AS (
  SELECT {sql_long('id')} AS movieId, title, {sql_year('release_date')} AS year,
         list_transform({sql_records('genres_json', GENRE_FIELDS)}, lambda g: {sql_tag('g.name')}) AS genres,
         {sql_double('vote_average')} AS vote_average, {sql_long('vote_count')} AS vote_count
  FROM movie_json
  WHERE {sql_double('vote_average')} BETWEEN 0 AND 10
)"""

CREDIT_CELLS_CTE = f"""
credit_json AS (
  SELECT id, {sql_cell_json('"cast"')} AS cast_json, {sql_cell_json('crew')} AS crew_json,
         "cast" AS cast_raw, crew AS crew_raw
  FROM credit_rows
),
credit_cells AS (
  SELECT id, {sql_long('id')} AS movieId, cast_raw, crew_raw,
         {sql_records('cast_json', CAST_FIELDS)} AS cast_recs,
         {sql_records('crew_json', CREW_FIELDS)} AS crew_recs
  FROM credit_json
)"""

FLAT_CTE = f"""{CREDIT_CELLS_CTE},
flat_cast AS (
  SELECT movieId, r.id AS personId, trim(r.name, ' ') AS name, 'actor' AS role, r."character" AS "character",
         CAST(NULL AS VARCHAR) AS job, CAST(NULL AS VARCHAR) AS department
  FROM credit_cells, unnest(cast_recs) AS u(r)
  WHERE movieId IS NOT NULL AND r.id IS NOT NULL AND r.name IS NOT NULL
),
flat_crew AS (
  SELECT movieId, r.id AS personId, trim(r.name, ' ') AS name, 'crew' AS role, CAST(NULL AS VARCHAR) AS "character",
         r.job AS job, r.department AS department
  FROM credit_cells, unnest(crew_recs) AS u(r)
  WHERE movieId IS NOT NULL AND r.id IS NOT NULL AND r.name IS NOT NULL
)"""

ROLES_CTE = f"""{FLAT_CTE},
roles AS (
  SELECT movieId, personId, name, role, "character", job, department FROM (
    SELECT *, row_number() OVER (
      PARTITION BY movieId, personId, role, "character"
      ORDER BY name NULLS LAST, job NULLS LAST, department NULLS LAST) AS rn
    FROM (SELECT movieId, personId, {sql_display('name')} AS name, role, "character", job, department
          FROM (SELECT * FROM flat_cast UNION ALL SELECT * FROM flat_crew))
  ) WHERE rn = 1
)"""

NAME_INDEX_CTE = f"""
name_index AS (
  SELECT name, name_key, movieId, "character", is_cast, is_crew FROM (
    SELECT *,
           row_number() OVER (PARTITION BY movieId, name_key ORDER BY name NULLS LAST, "character" NULLS LAST) AS rn,
           bool_or(role = 'actor') OVER (PARTITION BY movieId, name_key) AS is_cast,
           bool_or(role = 'crew') OVER (PARTITION BY movieId, name_key) AS is_crew
    FROM (SELECT *, {sql_name_key('name')} AS name_key FROM roles)
  ) WHERE rn = 1
)"""

CREW_INDEX_CTE = f"""
crew_index AS (
  SELECT name, name_key, movieId, job, department FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId, name_key
                                 ORDER BY name NULLS LAST, job NULLS LAST, department NULLS LAST) AS rn
    FROM (SELECT *, {sql_name_key('name')} AS name_key FROM roles WHERE role = 'crew')
  ) WHERE rn = 1
)"""

GENRE_INDEX_CTE = """
genre_index AS (
  SELECT g AS genre, movieId FROM items, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE CAST([NULL] AS VARCHAR[]) END) AS u(g)
)"""

RATINGS_CTE = f"""
ratings AS (
  SELECT {sql_long('userId')} AS userId, {sql_long('movieId')} AS movieId,
         {sql_double('rating')} AS rating, {sql_epoch(sql_long('"timestamp"'))} AS ts
  FROM rating_rows
)"""
