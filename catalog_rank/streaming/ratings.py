"""Continuous ingest of rating events, and per-movie statistics kept up to date.

Rating events arrive as files of raw text rows in a source folder. Both jobs
are Structured Streaming queries with a checkpoint folder, so a query that is
stopped, or loses executors, resumes from its last committed batch without
dropping or repeating rows.

* The ingest appends typed rows to the Ratings table through the Parquet file
  sink, whose commit log makes each batch land exactly once.
* The statistics query keeps per-movie state in Spark's state store: totals of
  all valid events, plus distinct raters counted from a streaming
  deduplication of (movie, user) pairs. State is keyed by movie and by pair,
  so a hot movie's raters are spread over the pair state rather than gathered
  in one group. No watermark is set: late events count like any other.
  Each batch's updated rows are written to a folder named for the batch id,
  replacing it if the batch is run again after a failure, so the output is
  idempotent; readers take each movie's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_rank.operators.clean import clean_ratings
from catalog_rank.operators.ratings import valid_ratings

RAW_RATING_SCHEMA = "userId string, movieId string, rating string, timestamp string"
RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, ts timestamp"
STATS_CHANGES_SCHEMA = "movieId bigint, n_ratings bigint, n_users bigint, rating_sum double, batch_id bigint"


def session_with(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """A session of its own with the settings of ``spark``, but for the number of partitions that hold state."""
    session = spark.newSession()
    for setting in spark.sql("SET").collect():
        if spark.conf.isModifiable(setting["key"]):
            session.conf.set(setting["key"], setting["value"])
    if state_partitions is not None:
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def rating_event_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rating rows read as a stream of Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(RAW_RATING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ratings_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start appending typed rating rows from ``source`` to the Ratings table at ``table``.

    ``progress`` is the checkpoint folder recording what has been consumed;
    starting again with the same folder resumes exactly where it stopped.
    ``available_now=True`` consumes what is there and stops.
    """
    typed = clean_ratings(rating_event_stream(spark, source, max_files_per_trigger))
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", progress)
    )
    return _trigger(writer, available_now, interval).start(table)


def read_ratings_table(spark: SparkSession, table: str) -> DataFrame:
    """The Ratings table as committed by the stream's sink."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table)


def rating_stats_updates(events: DataFrame) -> DataFrame:
    """Streaming per-movie totals: valid events, distinct raters, rating sum.

    Valid events and first sightings of each (movie, user) pair are unioned
    and aggregated together, so one stateful query maintains all three.
    """
    valid = valid_ratings(clean_ratings(events))
    totals = valid.select(
        "movieId",
        F.lit(1).cast("bigint").alias("is_event"),
        F.lit(0).cast("bigint").alias("is_new_rater"),
        F.col("rating"),
    )
    raters = (
        valid.where(F.col("userId").isNotNull())
        .select("movieId", "userId")
        .dropDuplicates(["movieId", "userId"])
        .select(
            "movieId",
            F.lit(0).cast("bigint").alias("is_event"),
            F.lit(1).cast("bigint").alias("is_new_rater"),
            F.lit(0.0).alias("rating"),
        )
    )
    return (
        totals.unionByName(raters)
        .groupBy("movieId")
        .agg(
            F.sum("is_event").alias("n_ratings"),
            F.sum("is_new_rater").alias("n_users"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def start_rating_stats(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start maintaining per-movie rating statistics over the events in ``source``.

    ``state_partitions`` sets how many partitions hold the query's state. It
    is fixed when the query first starts with a new checkpoint folder and
    kept by every restart; by default the session's shuffle partition count
    is used.
    """
    session = session_with(spark, state_partitions)
    updates = rating_stats_updates(rating_event_stream(session, source, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("movieId", "n_ratings", "n_users", "rating_sum")
            .write.mode("overwrite")
            .parquet(f"{table}/batch_id={batch_id}")
        )

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def read_rating_stats(spark: SparkSession, table: str) -> DataFrame:
    """Current per-movie statistics: each movie's row from its latest batch."""
    changes = spark.read.schema(STATS_CHANGES_SCHEMA).parquet(table)
    latest = changes.groupBy("movieId").agg(
        F.max_by(F.struct("n_ratings", "n_users", "rating_sum"), "batch_id").alias("s")
    )
    return latest.select(
        "movieId",
        F.col("s.n_ratings").alias("n_ratings"),
        F.col("s.n_users").alias("n_users"),
        (F.col("s.rating_sum") / F.col("s.n_ratings")).alias("mean_rating"),
    )
