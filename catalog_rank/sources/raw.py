"""Readers of the raw inputs: text columns exactly as the exports deliver them.

Raw tables may be Parquet files of text columns (``<dir>/<name>.parquet``) or
header CSV exports. A CSV cell that is empty and a missing cell both read as
null. Multi-line CSV cannot be split inside a file, so each file is one task;
pass a directory of files to read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIE_META_COLUMNS = (
    "id",
    "imdb_id",
    "title",
    "original_title",
    "original_language",
    "release_date",
    "genres",
    "overview",
    "tagline",
    "runtime",
    "budget",
    "revenue",
    "popularity",
    "status",
    "adult",
    "vote_average",
    "vote_count",
)
CREDIT_COLUMNS = ("id", "cast", "crew")
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw input stored as ``<raw_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def _empty_as_null(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    columns = list(columns) if columns is not None else df.columns
    return df.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns))


def read_csv_multiline(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    escape: str = '"',
) -> DataFrame:
    """Header CSV whose quoted cells may hold line breaks, commas and doubled quotes.

    Columns are picked by header name (all of them when ``columns`` is None) and
    stay text. ``escape='"'`` reads standard CSV, where a quote inside a quoted
    cell is doubled; pass ``escape='\\\\'`` for backslash-escaped exports.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", escape)
        .option("inferSchema", False)
        .csv(path)
    )
    return _empty_as_null(df, columns)


def read_csv_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Header CSV with one record per line; splittable, so large files read in parallel."""
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    return _empty_as_null(df, columns)


def input_cap(df: DataFrame, n: int | None) -> DataFrame:
    """At most ``n`` rows of a raw input, for trial runs; 0 or None means no cap."""
    if n is None or n == 0:
        return df
    if n < 0:
        raise ValueError("a row cap must be >= 0")
    return df.limit(n)
