"""Build, publish and inspect the catalog.

The build reads each raw input once. ``Movies`` and ``Roles`` are written
first; the three indexes are then built from the stored tables rather than
from a cached plan. The written tables cut the lineage, so a lost executor
costs a re-read of Parquet, not a re-parse of the nested raw cells, and no
executor memory is pinned by a cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_rank.functions.numbers import lenient_long
from catalog_rank.operators.clean import build_roles, clean_items
from catalog_rank.operators.index import crew_index, genre_index, name_index
from catalog_rank.operators.match import population
from catalog_rank.operators.rank import ranking_stats
from catalog_rank.sources.catalog import (
    STATS_TABLE,
    TABLE_NAMES,
    Catalog,
    read_if_present,
    read_table,
    table_path,
    write_crew_index,
    write_genre_index,
    write_movies,
    write_name_index,
    write_roles,
    write_table,
)
from catalog_rank.sources.raw import input_cap


def catalog_in_memory(movie_meta: DataFrame, credit_rows: DataFrame, repair: bool = True) -> Catalog:
    """The five catalog tables as lazy plans over the raw inputs."""
    movies = clean_items(movie_meta)
    roles = build_roles(credit_rows, repair)
    return Catalog(movies, roles, genre_index(movies), name_index(roles), crew_index(roles))


def publish_catalog(
    spark: SparkSession,
    movie_meta: DataFrame,
    credit_rows: DataFrame,
    location: str,
    cap: int | None = None,
    repair: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Ingest raw movie and credit rows and write the five catalog tables.

    ``cap`` limits each raw input to that many rows before cleaning, for trial
    runs (0 or None: no cap). Every table is overwritten, so nothing of an
    earlier run at ``location`` survives. The one-row ranking statistics of
    the items are stored beside them. ``partitions`` fixes the number of files of ``Movies`` and ``Roles`` (hash-clustered by ``movieId``); by
    default they keep the partitioning they were computed with. Returns the
    row counts read back.
    """
    movies = clean_items(input_cap(movie_meta, cap))
    roles = build_roles(input_cap(credit_rows, cap), repair)
    if partitions:
        movies = movies.repartition(partitions, "movieId")
        roles = roles.repartition(partitions, "movieId")
    write_movies(movies, location)
    write_roles(roles, location)

    stored_movies = read_table(spark, location, "Movies")
    write_table(ranking_stats(population(stored_movies)), table_path(location, STATS_TABLE))
    write_genre_index(genre_index(stored_movies), table_path(location, "GenreIndex"))
    stored_roles = read_table(spark, location, "Roles")
    write_name_index(name_index(stored_roles), location)
    write_crew_index(crew_index(stored_roles), location)
    return table_counts(spark, location)


def refresh_catalog(
    spark: SparkSession, location: str, refreshed: str, movie_meta: DataFrame, credit_rows: DataFrame
) -> DataFrame:
    """Bring the catalog at ``location`` up to date with a later, partial export.

    Every movie whose id either input names is replaced by what the export
    yields for it, which is nothing if its rows are no longer valid. So the
    export must hold both the record and the credits of a movie that it names.
    The result is a whole catalog at ``refreshed``, a folder of its own:
    readers of the old one are not disturbed, and a failed refresh can simply
    be repeated. Only the export's cells are parsed; other rows are copied.
    Returns, per table, the rows before, removed, added and after.
    """
    if location.rstrip("/") == refreshed.rstrip("/"):
        raise ValueError("a catalog can't be refreshed in its own folder")
    ids = movie_meta.select("id").union(credit_rows.select("id")).select(lenient_long(F.col("id")).alias("movieId"))
    named = ids.where(F.col("movieId").isNotNull()).distinct()

    def replaced(name: str, later: DataFrame) -> DataFrame:
        kept = read_table(spark, location, name).join(named, "movieId", "left_anti")
        return kept.unionByName(later.where(F.col("movieId").isNotNull())).select(*later.columns)

    write_movies(replaced("Movies", clean_items(movie_meta)), refreshed)
    write_roles(replaced("Roles", build_roles(credit_rows)), refreshed)
    movies, roles = read_table(spark, refreshed, "Movies"), read_table(spark, refreshed, "Roles")
    write_table(ranking_stats(population(movies)), table_path(refreshed, STATS_TABLE))
    later_items = movies.join(named, "movieId", "left_semi")
    later_roles = roles.join(named, "movieId", "left_semi")
    write_genre_index(replaced("GenreIndex", genre_index(later_items)), table_path(refreshed, "GenreIndex"))
    write_name_index(replaced("ActorIndex", name_index(later_roles)), refreshed)
    write_crew_index(replaced("CrewIndex", crew_index(later_roles)), refreshed)

    mark = named.withColumn("named", F.lit(1))
    parts = []
    for name in TABLE_NAMES:
        old, new = (
            read_table(spark, where, name).select("movieId").join(mark, "movieId", "left")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("named").alias("named"))
            for where in (location, refreshed)
        )
        before = old.select(F.lit(name).alias("table"), F.col("rows").alias("old_rows"), F.col("named").alias("removed"))
        after = new.select(F.lit(name).alias("table"), F.col("named").alias("added"), "rows")
        parts.append(before.join(after, "table"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row count of each catalog table present at ``location``; missing ones are skipped."""
    parts = []
    for name in TABLE_NAMES:
        df = read_if_present(spark, location, name)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    if not parts:
        return spark.createDataFrame([], "table string, rows bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_preview(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each present catalog table, in a repeatable order.

    Each row is rendered as JSON text so that tables of different shapes share
    one result: table, position from 1, row. The numbering window runs after
    the limit, over at most ``n`` rows per table.
    """
    parts = []
    for name in TABLE_NAMES:
        df = read_if_present(spark, location, name)
        if df is None:
            continue
        order = [F.col(c).asc_nulls_last() for c in df.columns]
        first = df.orderBy(*order).limit(n)
        parts.append(
            first.select(
                F.lit(name).alias("table"),
                F.row_number().over(Window.orderBy(*order)).alias("position"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table string, position int, row string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
