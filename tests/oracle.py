"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("movie_meta", "credit_rows", "rating_rows", "search_requests", "rating_arrivals")
FLOAT_DIGITS = 9


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, FLOAT_DIGITS) + 0.0
    if isinstance(value, Decimal):
        return normalize(float(value))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(raw_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return [normalize(tuple(r)) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [normalize(tuple(r)) for r in df.collect()]


def difference(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short report of the first differences."""
    e, a = Counter(expected), Counter(actual)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    if not missing and not extra:
        return ""
    lines = [f"{len(expected)} expected rows, {len(actual)} actual"]
    lines += [f"  missing {m!r}"[:400] for m in sorted(missing, key=repr)[:limit]]
    lines += [f"  extra   {x!r}"[:400] for x in sorted(extra, key=repr)[:limit]]
    return "\n".join(lines)
