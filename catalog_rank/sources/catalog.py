"""The published catalog: five Parquet tables under one location.

Tables are written with a layout chosen for the searches that read them:

* ``Movies`` and ``Roles`` keep the partitioning they were computed with (no
  extra shuffle) and are sorted by ``movieId`` within each file, which helps
  compression and lets a lookup by id skip row groups.
* ``GenreIndex`` is split into one directory per genre, so a genre lookup reads
  only its directory. Rows are range-partitioned by (genre, movieId) first: a
  genre holding a large share of the rows spreads over several writer tasks
  instead of landing in one, and each task writes few directories.
* ``ActorIndex`` and ``CrewIndex`` are range-partitioned and sorted by
  (``name_key``, ``movieId``), so an ``IN`` filter on names skips most row
  groups, and a name credited on a large share of all items is split over
  several writer tasks by item id.

Beside the five tables, ``RankingStats`` holds one row of population
statistics of ``Movies`` (rating moments and bounds, year bounds). Searches
read it instead of aggregating every item again.

The number of output partitions follows the session's shuffle settings and
adaptive execution, so it grows with the data instead of being fixed.
Reads use explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = ("Movies", "Roles", "GenreIndex", "ActorIndex", "CrewIndex")

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)

ROLES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("personId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("character", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

# The partition column is last in the stored layout; reads restore the order.
GENRE_INDEX_STORED_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

NAME_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("name_key", T.StringType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("character", T.StringType()),
        T.StructField("is_cast", T.BooleanType()),
        T.StructField("is_crew", T.BooleanType()),
    ]
)

CREW_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("name_key", T.StringType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

RANKING_STATS_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("ymin", T.IntegerType()),
        T.StructField("ymax", T.IntegerType()),
    ]
)

STATS_TABLE = "RankingStats"

STORED_SCHEMAS = {
    STATS_TABLE: RANKING_STATS_SCHEMA,
    "Movies": MOVIES_SCHEMA,
    "Roles": ROLES_SCHEMA,
    "GenreIndex": GENRE_INDEX_STORED_SCHEMA,
    "ActorIndex": NAME_INDEX_SCHEMA,
    "CrewIndex": CREW_INDEX_SCHEMA,
}


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables, in memory or read from storage."""

    movies: DataFrame
    roles: DataFrame
    genre_index: DataFrame
    name_index: DataFrame
    crew_index: DataFrame
    stats: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return {
            "Movies": self.movies,
            "Roles": self.roles,
            "GenreIndex": self.genre_index,
            "ActorIndex": self.name_index,
            "CrewIndex": self.crew_index,
        }[name]


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


# -------------------------------------------------------------------- writes


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Parquet sink with a save mode and optional directory partitioning."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` range-partitioned and sorted by ``keys``."""
    clustered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_table(clustered, path, mode)


def write_genre_index(genre_index: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the genre index with one storage directory per genre value."""
    clustered = genre_index.repartitionByRange("genre", "movieId").sortWithinPartitions("genre", "movieId")
    write_table(clustered, path, mode, partition_by=["genre"])


def write_sorted(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` in its current partitioning, each file sorted by ``keys``."""
    write_table(df.sortWithinPartitions(*keys), path, mode)


def write_movies(movies: DataFrame, location: str) -> None:
    write_sorted(movies, table_path(location, "Movies"), ["movieId"])


def write_roles(roles: DataFrame, location: str) -> None:
    write_sorted(roles, table_path(location, "Roles"), ["movieId"])


def write_name_index(name_index: DataFrame, location: str) -> None:
    write_clustered(name_index, table_path(location, "ActorIndex"), ["name_key", "movieId"])


def write_crew_index(crew_index: DataFrame, location: str) -> None:
    write_clustered(crew_index, table_path(location, "CrewIndex"), ["name_key", "movieId"])


# --------------------------------------------------------------------- reads


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one catalog table with its explicit schema, in its logical column order."""
    df = spark.read.schema(STORED_SCHEMAS[name]).parquet(table_path(location, name))
    if name == "GenreIndex":
        df = df.select("genre", "movieId")
    return df


def read_genre_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a genre-partitioned index back, the genre typed as text."""
    return spark.read.schema(GENRE_INDEX_STORED_SCHEMA).parquet(path).select("genre", "movieId")


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    """Open the published catalog tables; only schemas and file listings are read."""
    tables = [read_table(spark, location, name) for name in TABLE_NAMES]
    return Catalog(*tables, stats=read_if_present(spark, location, STATS_TABLE))


def read_if_present(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """Read a table, or ``None`` when its path does not exist; other errors propagate."""
    try:
        return read_table(spark, location, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
