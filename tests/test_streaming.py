"""Streaming ingest and statistics: restarts neither drop nor repeat rows."""

from __future__ import annotations

import os
import time
from collections import Counter

from oracle import normalize

from catalog_rank.operators.clean import clean_ratings
from catalog_rank.operators.ratings import item_rating_stats
from catalog_rank.streaming.ratings import (
    RAW_RATING_SCHEMA,
    read_rating_stats,
    read_ratings_table,
    start_rating_stats,
    start_ratings_ingest,
)

# Made-up rating events: a late row (earlier event time than rows before it),
# an exact repeat, a decimal comma, NaN, null and scientific timestamps.
WAVE_1 = [
    ("1", "5", "4.0", "1700000000"),
    ("2", "5", "3.5", "1700000100"),
    ("2", "5", "3.5", "1700000100"),
    ("3", "7", "3,5", "1700000200"),
]
WAVE_2 = [
    ("4", "5", "5.0", "1690000000"),
    ("1", "5", "2.0", "1700000300"),
    ("5", "7", "NaN", "1.7e9"),
    ("6", "9", "1.0", None),
]
WAVE_3 = [("7", "9", "0.5", "1700000400.0"), (None, "9", "4.5", "1700000500")]


def deliver(spark, rows, source):
    spark.createDataFrame(rows, RAW_RATING_SCHEMA).repartition(2).write.mode("append").parquet(source)


def run_in_waves(spark, scratch, start):
    source, table, progress = (os.path.join(scratch, n) for n in ("source", "table", "progress"))
    for wave in (WAVE_1, WAVE_2, WAVE_3):
        deliver(spark, wave, source)
        start(spark, source, table, progress, max_files_per_trigger=1).awaitTermination()
    return table


def test_ingest_survives_restarts(spark, scratch):
    table = run_in_waves(spark, scratch, start_ratings_ingest)
    expected = clean_ratings(spark.createDataFrame(WAVE_1 + WAVE_2 + WAVE_3, RAW_RATING_SCHEMA))
    got = Counter(normalize(tuple(r)) for r in read_ratings_table(spark, table).collect())
    assert got == Counter(normalize(tuple(r)) for r in expected.collect())


def test_restart_after_everything_is_consumed_adds_nothing(spark, scratch):
    source, table, progress = (os.path.join(scratch, n) for n in ("source", "table", "progress"))
    deliver(spark, WAVE_1, source)
    for _ in range(2):
        start_ratings_ingest(spark, source, table, progress).awaitTermination()
    assert read_ratings_table(spark, table).count() == len(WAVE_1)


def test_stream_statistics_equal_batch_statistics(spark, scratch):
    table = run_in_waves(spark, scratch, start_rating_stats)
    batch = item_rating_stats(clean_ratings(spark.createDataFrame(WAVE_1 + WAVE_2 + WAVE_3, RAW_RATING_SCHEMA)))
    expected = {normalize(tuple(r)) for r in batch.select("movieId", "n_ratings", "n_users", "mean_rating").collect()}
    got = {normalize(tuple(r)) for r in read_rating_stats(spark, table).collect()}
    assert got == expected
    movie5 = next(r for r in read_rating_stats(spark, table).collect() if r.movieId == 5)
    assert (movie5.n_ratings, movie5.n_users) == (5, 3)


def test_stop_mid_stream_then_resume(spark, scratch):
    source, table, progress = (os.path.join(scratch, n) for n in ("source", "table", "progress"))
    for wave in (WAVE_1, WAVE_2, WAVE_3):
        deliver(spark, wave, source)
    running = start_ratings_ingest(
        spark, source, table, progress, max_files_per_trigger=1, available_now=False, interval="0 seconds"
    )
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in running.recentProgress):
        time.sleep(0.2)
    running.stop()
    start_ratings_ingest(spark, source, table, progress, max_files_per_trigger=1).awaitTermination()
    expected = clean_ratings(spark.createDataFrame(WAVE_1 + WAVE_2 + WAVE_3, RAW_RATING_SCHEMA))
    got = Counter(normalize(tuple(r)) for r in read_ratings_table(spark, table).collect())
    assert got == Counter(normalize(tuple(r)) for r in expected.collect())


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    table = os.path.join(scratch, "table")
    source, progress = os.path.join(scratch, "source"), os.path.join(scratch, "progress")
    deliver(spark, WAVE_1 + WAVE_2, source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_rating_stats(spark, source, table, progress, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    batch = item_rating_stats(clean_ratings(spark.createDataFrame(WAVE_1 + WAVE_2, RAW_RATING_SCHEMA)))
    expected = {normalize(tuple(r)) for r in batch.select("movieId", "n_ratings", "n_users", "mean_rating").collect()}
    assert {normalize(tuple(r)) for r in read_rating_stats(spark, table).collect()} == expected
