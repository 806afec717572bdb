"""Ranked search on the hand-worked catalog, and invariants on the test tables."""

from __future__ import annotations

import re

import pytest
from data_location import data_dir
from handmade import raw_tables
from oracle import normalize
from catalog_rank.operators.index import genre_index
from catalog_rank.operators.match import (
    Request,
    candidates,
    match_all_genres,
    match_all_names,
    population,
    role_hits,
    strict_candidates,
)
from catalog_rank.operators.rank import search
from catalog_rank.plans.catalog_job import catalog_in_memory
from catalog_rank.sources.raw import read_raw_table


def tables_catalog(spark, raw_dir):
    return catalog_in_memory(read_raw_table(spark, raw_dir, "movie_meta"), read_raw_table(spark, raw_dir, "credit_rows"))


@pytest.fixture(scope="module")
def catalog(spark):
    return catalog_in_memory(*raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_catalog_tables(catalog):
    assert catalog.movies.count() == 4
    assert catalog.roles.count() == 6
    assert catalog.genre_index.count() == 5
    assert catalog.name_index.count() == 4
    assert catalog.crew_index.count() == 2
    jobs = {r.job for r in catalog.roles.where("role = 'crew' AND movieId = 2").collect()}
    assert jobs == {"Director"}


def test_search_hand_worked(catalog):
    got = rows(search(catalog, Request.parse("Ann Lee, Bo Kim", "Drama, Romance"), 10))
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert [r[2] for r in got] == [1, 2, 3, 4]
    assert [round(r[1], 9) for r in got] == [0.95, 0.275, 0.2, -0.15]
    assert got[0][5] == (
        "Matches 2/2 names (actor/crew), 2/2 genres; rating 8.0 (100 votes); 1990 | hits: actors=2 crew=0"
    )
    assert got[1][5] == (
        "Matches 1/2 names (actor/crew), 1/2 genres; rating 6.0 (50 votes); 2000 | hits: actors=1 crew=1"
    )
    assert got[3][5] == (
        "Matches 0/2 names (actor/crew), 0/2 genres; rating 6.0 (null votes); null | hits: actors=0 crew=0"
    )


def test_search_cast_only_explanation(catalog):
    got = rows(search(catalog, Request.parse("Ann Lee, Bo Kim", "Drama, Romance"), 10, cast_only=True))
    assert got[1][5].endswith("| hits: actors=0 crew=1")
    assert [round(r[1], 9) for r in got] == [0.95, 0.275, 0.2, -0.15]


def test_empty_request_ranks_on_rating_and_recency(catalog):
    got = rows(search(catalog, Request.parse(None, ""), 10))
    assert [r[2] for r in got] == [3, 1, 2, 4]
    assert [round(r[1], 9) for r in got] == [0.2, 0.15, -0.125, -0.15]


def test_strict_search_takes_statistics_over_survivors(catalog):
    got = rows(search(catalog, Request.parse("Ann Lee, Bo Kim", "Drama, Romance"), 10, strict=True))
    assert [(r[2], round(r[1], 9)) for r in got] == [(1, 0.8)]
    assert rows(search(catalog, Request.parse("Ann Lee, Nobody", None), 10, strict=True)) == []


def test_term_order_case_and_repeats_do_not_matter(catalog):
    a = rows(search(catalog, Request.parse("Ann Lee, Bo Kim", "Drama, Romance"), 10))
    b = rows(search(catalog, Request.parse(" bo   kim,ANN LEE, ann lee,", "romance,DRAMA, ,drama"), 10))
    assert a == b


def test_unknown_term_counts_in_denominator(catalog):
    got = rows(search(catalog, Request.parse("Ann Lee, Nobody Here", "Drama, Noir Musical"), 1))
    assert got[0][5].startswith("Matches 1/2 names (actor/crew), 1/2 genres")


def test_k_zero_and_negative(catalog):
    assert rows(search(catalog, Request.parse("Ann Lee", "Drama"), 0)) == []
    with pytest.raises(ValueError):
        search(catalog, Request.parse("Ann Lee", "Drama"), -1)


def test_soft_candidates_are_all_items_with_an_id(catalog):
    cands = candidates(catalog, Request.parse("Nobody", "Noir Musical"))
    assert cands.count() == 4
    assert cands.where("matched_names > 0 OR matched_genres > 0").count() == 0


def shuffled_rows(plan) -> int:
    """Rows that an executed plan wrote to its shuffles."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_partition_count_does_not_change_results(spark):
    raw_dir = data_dir("sf0.01")
    request = Request.parse("Taren Tovber, Lodraka Havnor", "Drama, Romance")
    before = rows(search(tables_catalog(spark, raw_dir), request, 10))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(search(tables_catalog(spark, raw_dir), request, 10))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert normalize(before) == normalize(after)


def test_strict_population_is_soft_rows_with_full_fractions(spark):
    raw_dir = data_dir("sf0.01")
    catalog = tables_catalog(spark, raw_dir)
    for names, genres in [("Taren Tovber, Lodraka Havnor", "Drama, Romance"), ("Taren Tovber", None), (None, "Drama")]:
        request = Request.parse(names, genres)
        soft = candidates(catalog, request)
        full = soft
        if request.names:
            full = full.where(f"matched_names = {request.n_names}")
        if request.genres:
            full = full.where(f"matched_genres = {request.n_genres}")
        strict = strict_candidates(catalog, request)
        assert sorted(normalize(tuple(r)) for r in strict.collect()) == sorted(normalize(tuple(r)) for r in full.collect())
        assert full.count() == match_all_ids(catalog, request)


def match_all_ids(catalog, request):
    ids = match_all_names(catalog, request).join(match_all_genres(catalog, request), "movieId")
    return population(catalog.movies).join(ids, "movieId", "left_semi").count()


def test_role_hits_hand_worked(catalog):
    """Ann Lee acts in movie 1 and is crew of movie 2; Cy Poe is both in movie 3."""
    hits = {r.movieId: tuple(r)[1:] for r in role_hits(catalog, Request.parse("ANN  lee, cy poe, Nobody")).collect()}
    assert hits == {1: (1, 0, 1), 2: (1, 1, 0), 3: (1, 1, 1), 4: (0, 0, 0)}
