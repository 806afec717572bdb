"""Typing and cleaning of the raw catalog inputs.

Raw movie, credit and rating rows arrive with every column as text. These
operators turn them into typed tables. They are narrow transformations (one
pass, no shuffle) except the deduplications, which are hash aggregations with
map-side partial aggregation: a key shared by many rows is combined on each
map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.functions.nested import CAST_SCHEMA, CREW_SCHEMA, GENRE_SCHEMA, parse_records
from catalog_rank.functions.numbers import (
    epoch_seconds_to_timestamp,
    extract_year,
    lenient_double,
    lenient_long,
)
from catalog_rank.functions.text import WHITE_SPACE_CLASS, display_name, name_key, tag_name

RATING_LO = 0.0
RATING_HI = 10.0

ROLE_COLUMNS = ["movieId", "personId", "name", "role", "character", "job", "department"]
ROLE_KEY = ["movieId", "personId", "role", "character"]


# ---------------------------------------------------------------- survivors


def first_by(order: Sequence[str]) -> Column:
    """Aggregate picking the smallest row by ``order``, each ascending, nulls last.

    It is a ``min`` over a struct of (is-null flag, value) pairs, so it combines
    partially on the map side like any other aggregate.
    """
    fields: list[Column] = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.min(F.struct(*fields))


def _survivor_fields(picked: str, order: Sequence[str]) -> list[Column]:
    return [F.col(f"{picked}.v{i}").alias(name) for i, name in enumerate(order)]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key value, null keys comparing equal.

    The survivor is the first row of its group ordered by ``order`` (default: the
    remaining columns in table order), each ascending with nulls last. Rows that
    tie on every ordering column are identical, so the choice is repeatable.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    carried = [c for c in rest if c not in order]
    if carried:
        raise ValueError(f"order must cover every non-key column; missing {carried}")
    picked = df.groupBy(*keys).agg(first_by(order).alias("_first"))
    return picked.select(*keys, *_survivor_fields("_first", order)).select(*df.columns)


# ------------------------------------------------------------------- movies


def lenient_cast_report(movie_meta: DataFrame) -> DataFrame:
    """Raw id, rating and vote count text next to their lenient readings."""
    return movie_meta.select(
        "id",
        lenient_long(F.col("id")).alias("id_long"),
        "vote_average",
        lenient_double(F.col("vote_average")).alias("vote_average_double"),
        "vote_count",
        lenient_long(F.col("vote_count")).alias("vote_count_long"),
    )


def release_years(movie_meta: DataFrame) -> DataFrame:
    """Release date text and the year read from its four leading digits."""
    return movie_meta.select("release_date", extract_year(F.col("release_date")).alias("year"))


def _rating_in_range(lo: float, hi: float) -> Column:
    # between() is false for null and for NaN, which sorts above every number.
    return lenient_double(F.col("vote_average")).between(F.lit(lo), F.lit(hi))


def range_filter(movie_meta: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Raw movie rows whose rating reads as a number in [lo, hi], unchanged."""
    return movie_meta.where(_rating_in_range(lo, hi))


def genre_names(genres_cell: Column) -> Column:
    """Ordered, title-cased genre names of a nested genres cell; repeats kept."""
    return F.transform(parse_records(genres_cell, GENRE_SCHEMA), lambda g: tag_name(g["name"]))


def tag_names(movie_meta: DataFrame) -> DataFrame:
    """Each raw movie's genres cell as its list of title-cased genre names."""
    return movie_meta.select("id", genre_names(F.col("genres")).alias("genres"))


def clean_items(movie_meta: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """Catalog items: typed ids, year, tag list and counts; ratings kept in [lo, hi].

    Nothing else is filtered: repeated rows, repeated ids and null ids stay.
    """
    typed = movie_meta.select(
        lenient_long(F.col("id")).alias("movieId"),
        F.col("title"),
        extract_year(F.col("release_date")).alias("year"),
        genre_names(F.col("genres")).alias("genres"),
        lenient_double(F.col("vote_average")).alias("vote_average"),
        lenient_long(F.col("vote_count")).alias("vote_count"),
    )
    return typed.where(F.col("vote_average").between(F.lit(lo), F.lit(hi)))


def movie_rejects(movie_meta: DataFrame, lo: float = RATING_LO, hi: float = RATING_HI) -> DataFrame:
    """The raw movie rows that :func:`clean_items` drops, with the reason."""
    raw = F.col("vote_average")
    value = lenient_double(raw)
    reason = (
        F.when(raw.isNull() | raw.rlike(f"^{WHITE_SPACE_CLASS}*$"), F.lit("missing"))
        .when(value.isNull() | F.isnan(value), F.lit("not_a_number"))
        .otherwise(F.lit("out_of_range"))
    )
    return movie_meta.where(~F.coalesce(_rating_in_range(lo, hi), F.lit(False))).select(
        "id", "title", "vote_average", reason.alias("reason")
    )


# ------------------------------------------------------------------ credits


def parse_credit_cells(credit_rows: DataFrame, repair: bool = True) -> DataFrame:
    """Credit rows with the cast and crew cells parsed into typed record arrays."""
    return credit_rows.select(
        "id",
        parse_records(F.col("cast"), CAST_SCHEMA, repair).alias("cast"),
        parse_records(F.col("crew"), CREW_SCHEMA, repair).alias("crew"),
    )


def _cast_roles(c: Column) -> Column:
    return F.struct(
        c["id"].alias("personId"),
        c["name"].alias("name"),
        F.lit("actor").alias("role"),
        c["character"].alias("character"),
        F.lit(None).cast("string").alias("job"),
        F.lit(None).cast("string").alias("department"),
    )


def _crew_roles(c: Column) -> Column:
    return F.struct(
        c["id"].alias("personId"),
        c["name"].alias("name"),
        F.lit("crew").alias("role"),
        F.lit(None).cast("string").alias("character"),
        c["job"].alias("job"),
        c["department"].alias("department"),
    )


def _movie_cells(credit_rows: DataFrame) -> DataFrame:
    """The unparsed cells of every credit row with a movie id."""
    cells = credit_rows.select(lenient_long(F.col("id")).alias("movieId"), "cast", "crew")
    return cells.where(F.col("movieId").isNotNull())


def _flatten(cells: DataFrame, roles: Column, repair: bool) -> DataFrame:
    return (
        cells.select(
            "movieId",
            parse_records(F.col("cast"), CAST_SCHEMA, repair).alias("cast"),
            parse_records(F.col("crew"), CREW_SCHEMA, repair).alias("crew"),
        )
        .select("movieId", F.inline(roles))
        .where(F.col("personId").isNotNull() & F.col("name").isNotNull())
        .select(
            "movieId",
            "personId",
            F.trim(F.col("name")).alias("name"),
            "role",
            "character",
            "job",
            "department",
        )
    )


def flatten_cast(credit_rows: DataFrame, repair: bool = True) -> DataFrame:
    """One actor row per cast record with a movie id, a person id and a name."""
    return _flatten(_movie_cells(credit_rows), F.transform(F.col("cast"), _cast_roles), repair)


def flatten_crew(credit_rows: DataFrame, repair: bool = True) -> DataFrame:
    """One crew row per crew record with a movie id, a person id and a name."""
    return _flatten(_movie_cells(credit_rows), F.transform(F.col("crew"), _crew_roles), repair)


def flatten_credits(credit_rows: DataFrame, repair: bool = True) -> DataFrame:
    """Cast and crew rows together, reading each credit row once.

    Both arrays are mapped to one record type and concatenated before a single
    ``inline``; a null array counts as empty so the other cell survives. The
    rows are brought together by movie while their text is still unparsed:
    deduplicating roles and indexing names then need no further shuffle.
    """
    empty = F.array()
    both = F.concat(
        F.coalesce(F.transform(F.col("cast"), _cast_roles), empty.cast(_role_array_type())),
        F.coalesce(F.transform(F.col("crew"), _crew_roles), empty.cast(_role_array_type())),
    )
    return _flatten(_movie_cells(credit_rows).repartition("movieId"), both, repair)


def _role_array_type() -> str:
    return (
        "array<struct<personId:bigint,name:string,role:string,character:string,"
        "job:string,department:string>>"
    )


def build_roles(credit_rows: DataFrame, repair: bool = True) -> DataFrame:
    """Roles: one row per (movieId, personId, role, character), display names.

    The survivor of a key is its first row by name, job, department ascending,
    nulls last: a person with several crew jobs on one movie keeps the
    alphabetically first job, an actor playing two characters keeps two rows.
    """
    flat = flatten_credits(credit_rows, repair).withColumn("name", display_name(F.col("name")))
    return dedupe_by_key(flat, ROLE_KEY, ["name", "job", "department"]).select(*ROLE_COLUMNS)


def credited_names(credit_rows: DataFrame) -> DataFrame:
    """Distinct non-null names of all parsed cast and crew records."""
    parsed = parse_credit_cells(credit_rows)
    names = F.concat(
        F.coalesce(F.transform(F.col("cast"), lambda c: c["name"]), F.array().cast("array<string>")),
        F.coalesce(F.transform(F.col("crew"), lambda c: c["name"]), F.array().cast("array<string>")),
    )
    return (
        parsed.select(F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def display_names(credit_rows: DataFrame) -> DataFrame:
    """Each distinct credited name with its display form."""
    return credited_names(credit_rows).select("name", display_name(F.col("name")).alias("display"))


def name_keys(credit_rows: DataFrame) -> DataFrame:
    """Each distinct credited name with its matching key."""
    return credited_names(credit_rows).select("name", name_key(F.col("name")).alias("name_key"))


def credit_rejects(credit_rows: DataFrame) -> DataFrame:
    """Counts of the cells and records that roles ingest drops, by kind and cause."""
    parsed = credit_rows.select(
        lenient_long(F.col("id")).alias("movieId"),
        F.col("cast").alias("cast_raw"),
        parse_records(F.col("cast"), CAST_SCHEMA).alias("cast"),
        F.col("crew").alias("crew_raw"),
        parse_records(F.col("crew"), CREW_SCHEMA).alias("crew"),
    )

    def per_kind(kind: str) -> Column:
        raw, cells = F.col(f"{kind}_raw"), F.col(kind)
        # The size of a null array depends on the session's ANSI setting.
        n_records = F.when(cells.isNull(), 0).otherwise(F.size(cells)).cast("bigint")
        missing = F.size(F.filter(cells, lambda r: r["id"].isNull() | r["name"].isNull())).cast("bigint")
        valid_id = F.col("movieId").isNotNull()
        reasons = F.array(
            F.struct(F.lit("null_cell").alias("reason"), F.when(raw.isNull(), 1).otherwise(0).cast("bigint").alias("n")),
            F.struct(
                F.lit("malformed_cell").alias("reason"),
                F.when(raw.isNotNull() & cells.isNull(), 1).otherwise(0).cast("bigint").alias("n"),
            ),
            F.struct(
                F.lit("bad_movie_id").alias("reason"),
                F.when(~valid_id, n_records).otherwise(0).cast("bigint").alias("n"),
            ),
            F.struct(
                F.lit("missing_person").alias("reason"),
                F.when(valid_id & cells.isNotNull(), missing).otherwise(0).cast("bigint").alias("n"),
            ),
        )
        return F.transform(reasons, lambda r: F.struct(F.lit(kind).alias("kind"), r["reason"].alias("reason"), r["n"].alias("n")))

    exploded = parsed.select(F.inline(F.concat(per_kind("cast"), per_kind("crew"))))
    return (
        exploded.groupBy("kind", "reason")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
    )


# ------------------------------------------------------------------ ratings


def clean_ratings(rating_rows: DataFrame) -> DataFrame:
    """Typed rating events: user, movie, rating and the exact event instant.

    Every input row gives one output row; nothing is dropped or deduplicated.
    """
    return rating_rows.select(
        lenient_long(F.col("userId")).alias("userId"),
        lenient_long(F.col("movieId")).alias("movieId"),
        lenient_double(F.col("rating")).alias("rating"),
        epoch_seconds_to_timestamp(lenient_long(F.col("timestamp"))).alias("ts"),
    )


def epoch_report(rating_rows: DataFrame) -> DataFrame:
    """Raw timestamp text, the whole epoch seconds read from it, and the instant."""
    seconds = lenient_long(F.col("timestamp"))
    return rating_rows.select(
        "timestamp",
        seconds.alias("seconds"),
        epoch_seconds_to_timestamp(seconds).alias("ts"),
    )
