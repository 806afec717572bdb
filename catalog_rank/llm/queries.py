"""The corpus operators over whole stored tables, with production parameters.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns its operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_rank.llm import decontamination, language, mixing, sharding, simhash
from catalog_rank.llm.language_model import score_texts
from catalog_rank.llm.lexical import best_documents
from catalog_rank.llm.lines import without_repeated_passages
from catalog_rank.llm.neighbours import nearest_neighbours
from catalog_rank.llm.quality import judged
from catalog_rank.llm.secret_scan import find_secrets
from catalog_rank.llm.whitening import whitened


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is one of the ``1 / parts`` that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told by a network that learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    network = language.train_network(docs.where(~held_out(3)))
    found = language.language(F.col("text"), network)
    return docs.select("doc_id", held_out(3).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, with the share of each item found."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and the shard's size."""
    return sharding.assign_shards(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), "shard", "shard_bytes"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    return mixing.mix(table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return judged(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, the rules' findings as a digest."""
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans"
    )


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat from earlier ones."""
    return without_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model that learned from four fifths of them."""
    scores = score_texts(table(spark, folder, "documents"), ~held_out(5))
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match the words of every benchmark item."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened(table(spark, folder, "embeddings"))
