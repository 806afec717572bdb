"""Benchmark decontamination: test items that leaked into documents.

An item is held by a document if the document has at least ``containment`` of
the item's distinct five-word shingles. Documents are far longer than items,
so likeness of the whole texts says nothing; the search asks for containment
instead, in two steps:

1. Every item is put into a partition by its number of shingles and keeps a
   MinHash sketch, its smallest shingle hashes, those that few items hold before
   others. The partition's largest size sets the sketch's length such that a
   document can't hold enough of the item and still miss the whole sketch.
   Documents with any hash of a sketch are candidates, so a phrase common to
   many items makes none as long as these have others. Items of equal words are
   searched for once.
2. Candidates are verified on the shingles themselves.

Words are runs of letters and digits in lower case, so changed punctuation,
spacing or capitals don't hide an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hashed(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``shingle`` (a hash) for every five words in a row of ``words``.

    Fewer words are one shingle together.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    words = [F.get("words", F.col("start") + i) for i in range(SHINGLE_WORDS)]
    return (
        texts.where(F.size("words") > 0)
        .select(*keys, "words", F.explode(starts).alias("start"))
        .select(*keys, F.xxhash64(*words).alias("shingle"))
    )


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item`` and ``shingle`` for the rarest, then smallest hashes of each row of ``item``, ``words``."""
    hashes = stored(_hashed(items, "item").distinct(), "benchmark-shingles")
    holders = hashes.groupBy("shingle").agg(F.count("*").alias("holders"))
    sets = hashes.join(holders, "shingle").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("all"))
    largest = F.pow(2, F.ceil(F.log2(F.size("all"))))  # of the item's size partition
    length = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    return sets.select("item", F.explode(F.slice("all.shingle", F.lit(1), length)).alias("shingle"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Which documents hold which benchmark items.

    Takes documents (``doc_id``, ``text``) and test items (``item_id``,
    ``text``); returns ``doc_id``, ``item_id`` and ``containment``, the share
    of the item's shingles that the document has, once per pair of ids. An
    item of fewer than five words is held only by a document of exactly these
    words. Null and empty texts hold nothing and are held by nothing. Rows
    without a ``doc_id`` are passed over, as no result could name them.
    """
    worded = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    named_items = stored(worded.distinct().withColumn("item", F.xxhash64("words")), "benchmark-items")
    items = named_items.select("item", "words").distinct()
    index = stored(sketches(items, containment), "benchmark-sketches")
    named = docs.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("words"))
    candidates = stored(
        _hashed(named, "doc_id").join(index, "shingle").select("doc_id", "item").distinct(), "benchmark-candidates"
    )
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    shingles = F.array_distinct(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " "))
    )
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    pairs = (
        named.select("doc_id", spaced.alias("document"))
        .join(candidates, "doc_id")
        .join(items.select("item", shingles.alias("shingles")), "item")
    )
    held = F.filter("shingles", lambda s: F.contains(F.col("document"), F.concat(F.lit(" "), s, F.lit(" "))))
    return (
        pairs.select("doc_id", "item", (F.size(held) / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
        .join(named_items.select("item", "item_id"), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaked = leaked_items(docs, benchmark, containment).select(F.col("doc_id").alias("leaked_id")).distinct()
    leaked = stored(leaked, "benchmark-leaks")
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")
