"""Physical plan shapes that the jobs rely on for scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from data_location import data_dir
from handmade import raw_tables
from catalog_rank.operators.match import Request, request_hits
from catalog_rank.operators.rank import search
from catalog_rank.plans import jobs
from catalog_rank.plans.catalog_job import publish_catalog
from catalog_rank.sources.catalog import read_catalog, read_genre_index, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    # Drop attribute ids such as genre#12 or movieId#3L.
    return re.sub(r"#\d+L?", "", out.getvalue())


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("catalog"))
    publish_catalog(spark, *raw_tables(spark), location)
    return location


def test_genre_lookup_reads_one_partition(spark, stored):
    df = read_genre_index(spark, table_path(stored, "GenreIndex")).where("genre = 'Drama'")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(genre), (genre = Drama)]" in text


def test_search_hits_prune_the_indexes(spark, stored):
    hits = request_hits(read_catalog(spark, stored), Request.parse("Ann Lee, Bo Kim", "Drama, Comedy"))
    text = plan(hits)
    assert "In(name_key, [ann lee,bo kim])" in text
    assert "PartitionFilters: [genre IN (Drama,Comedy)]" in text


def test_search_reads_only_the_requested_index_rows(spark, stored):
    df = search(read_catalog(spark, stored), Request.parse("Ann Lee, Bo Kim", "Drama, Comedy"), 10)
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "In(name_key, [ann lee,bo kim])" in text
    assert "PartitionFilters: [genre IN (Drama,Comedy)]" in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [jobs.clean_items, jobs.build_roles, jobs.name_index, jobs.request_matches, jobs.item_rating_stats, jobs.credit_rejects],
)
def test_jobs_stay_on_the_jvm(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_credits_are_shuffled_once_up_to_the_name_index(spark):
    from catalog_rank.operators.clean import build_roles
    from catalog_rank.operators.index import name_index

    _, credits = raw_tables(spark)
    assert plan(name_index(build_roles(credits))).count("hashpartitioning(") == 1
