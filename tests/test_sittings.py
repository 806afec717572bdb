"""Sittings: the same however deliveries are cut into runs, and closed only when nothing can join them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catalog_rank.streaming.sittings import ARRIVAL_SCHEMA, deliver_closing, read_sittings, start_sittings

BEGIN = 1_700_000_000
HOUR, DAY = 3600, 86_400


def event(user, movie, seconds, delay=1, rating="4.0"):
    """A made-up delivery of an event ``seconds`` after the begin."""
    return ((BEGIN + seconds + delay) * 1000, user, movie, rating, str(BEGIN + seconds))


DELIVERIES = sorted(
    [
        event("1", "5", 0),
        event("1", "6", 3 * HOUR),  # exactly the gap: the same sitting
        event("1", "6", 6 * HOUR + 1),  # a second more: the next one
        event("2", "5", 0),
        event("2", "7", 5 * HOUR),
        event("2", "6", int(2.5 * HOUR), delay=2 * DAY),  # late, and joins two sittings
        event("2", "6", int(2.5 * HOUR), delay=2 * DAY + 5),  # delivered again
        event("3", "5", 0, delay=3 * DAY),  # just in time
        event("3", "5", 10, delay=3 * DAY + 1),  # too late
        event("3", "5", 20, delay=-1),  # from the future
        event("4", None, 50, rating="NaN"),
        event("4", None, 50, rating="NaN"),
        event("4", "x", 60, rating="bad"),
        event(None, "5", 0),
        event("5", "5", 30 * DAY),  # all before it can be closed
    ],
    key=lambda row: row[0],
) + [(None, "6", "5", "4.0", str(BEGIN)), ((BEGIN + 31 * DAY) * 1000, "6", "5", "4.0", None)]

# user, begin, end, ratings, movies
WANTED = {
    (1, 0, 3 * HOUR, 2, 2),
    (1, 6 * HOUR + 1, 6 * HOUR + 1, 1, 1),
    (2, 0, 5 * HOUR, 3, 3),
    (3, 0, 0, 1, 1),
    (4, 50, 60, 2, 0),
    (5, 30 * DAY, 30 * DAY, 1, 1),
}


def rows(spark, table):
    since = [(F.unix_seconds(c) - BEGIN).alias(c) for c in ("start_ts", "end_ts")]
    found = read_sittings(spark, table).select("userId", *since, "n_ratings", "n_movies").collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.mark.parametrize("runs", [1, 3])
def test_sittings_do_not_depend_on_the_runs(spark, scratch, runs):
    source, table, progress = (os.path.join(scratch, n) for n in ("source", "table", "progress"))
    size = -(-len(DELIVERIES) // runs)
    for at in range(0, len(DELIVERIES), size):
        part = [(*row, None) for row in DELIVERIES[at : at + size]]
        spark.createDataFrame(part, ARRIVAL_SCHEMA).write.mode("append").parquet(source)
        start_sittings(spark, source, table, progress, state_partitions=2).awaitTermination()
    # The last sitting may still go on.
    assert rows(spark, table) == {s for s in WANTED if s[0] != 5}
    deliver_closing(spark, source)
    start_sittings(spark, source, table, progress).awaitTermination()
    assert rows(spark, table) == WANTED
