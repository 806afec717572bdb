"""Sittings: series of ratings that one user gave without a long break.

Rating events arrive as files of deliveries, in order of arrival. Repeated
deliveries are dropped and sittings put together in Spark's state store, so a
query that is stopped, or loses executors, goes on with its unfinished sittings.
An event that arrives too late never counts; so a sitting is written, once, as
soon as no event can join it any more. Its state is dropped then, and the state
as a whole is bounded by the events of the time that deliveries may take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_rank.functions.numbers import lenient_long
from catalog_rank.operators.clean import clean_ratings
from catalog_rank.streaming.ratings import RAW_RATING_SCHEMA, session_with

ARRIVAL_SCHEMA = f"arrived_ms bigint, {RAW_RATING_SCHEMA}, closes boolean"
SITTINGS_SCHEMA = "userId bigint, start_ts timestamp, end_ts timestamp, n_ratings bigint, n_movies bigint"

#: Longest break within a sitting, and longest delay of an event that counts.
GAP_SECONDS, DELAY_SECONDS = 3 * 3600, 3 * 86_400

#: Event time of the row that closes all sittings: the year 9000.
CLOSING_TIME = "221845392000"


def sittings(arrivals: DataFrame, gap_seconds: int = GAP_SECONDS, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One row per sitting, from a stream of deliveries or a table of them.

    Events without a user or a time, from the future, or arriving more than
    ``delay_seconds`` late don't count. Equal events count once. Unreadable
    movies and ratings are null; the event still counts.
    """
    seconds = lenient_long(F.col("timestamp"))
    delayed = (F.col("arrived_ms") - delay_seconds * 1000) / 1000
    counts = lenient_long(F.col("userId")).isNotNull() & seconds.between(delayed, F.col("arrived_ms") / 1000)
    events = (
        clean_ratings(arrivals.where(counts | F.col("closes")))
        # A second more, as an event exactly at the watermark would be dropped.
        .withWatermark("ts", f"{delay_seconds + 1} seconds")
        .dropDuplicates(["userId", "movieId", "rating", "ts"])
    )
    # Times are whole seconds: a millisecond more lets a break of exactly the gap pass.
    return (
        events.groupBy("userId", F.session_window("ts", f"{gap_seconds * 1000 + 1} milliseconds"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.size(F.collect_set("movieId")).cast("bigint").alias("n_movies"),
        )
        .where("userId is not null")
        .drop("session_window")
    )


def start_sittings(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    gap_seconds: int = GAP_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start adding finished sittings to ``table`` from the deliveries now in ``source``, then stop.

    ``progress`` is the checkpoint folder; the next start with it goes on where
    this one ends. Each start takes what has arrived since as one batch, so the
    files of a start may come in any order.
    """
    session = session_with(spark, state_partitions)
    # A user's events of one task are joined before they are sent on.
    session.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    found = sittings(session.readStream.schema(ARRIVAL_SCHEMA).parquet(source), gap_seconds, delay_seconds)
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", progress)
    return writer.trigger(availableNow=True).start(table)


def deliver_closing(spark: SparkSession, source: str) -> None:
    """Add a row to ``source`` at which the next start writes all unfinished sittings.

    Events delivered after it come too late to count.
    """
    row = (None, None, None, None, CLOSING_TIME, True)
    spark.createDataFrame([row], ARRIVAL_SCHEMA).write.mode("append").parquet(source)


def read_sittings(spark: SparkSession, table: str) -> DataFrame:
    """The finished sittings as committed by the stream's sink."""
    return spark.read.schema(SITTINGS_SCHEMA).parquet(table)
