"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent up to and with it, divided by
the source's target; taking documents in the order of their finish times
serves all sources in proportion to their targets, and the mix ends where the
total budget is spent. A source whose target exceeds its size sends its queue
again, at most ``most_passes`` times.

All running totals are sums over slices (of the shuffle order, or of virtual
time) followed by sums within a slice, so a source that holds most documents
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored
from catalog_rank.llm.words import word_count

#: Slices of the shuffle order and of one unit of virtual time.
SLICES = 4096


def source_targets(sizes: DataFrame, most_passes: int = 3) -> DataFrame:
    """Target words of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. The sources, by code point with null
    last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the words of all of them
    by weight. No target passes ``most_passes`` times the source's size; what
    is cut off goes to the others by weight. A source without words gets 0.

    Sources reach their bound in the order of bound over weight, so those that
    do are found with one running sum instead of repeated rounds.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("bound", F.col("source_size") * most_passes)
    )
    everything = Window.partitionBy()
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    shared = totals.select(
        "*",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0))).alias("words_left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("weight_left"),
    ).withColumn("rate", F.col("words_left") / F.col("weight_left"))
    bounded = F.col("bound") <= F.col("rate") * F.col("weight")
    rate = F.min(F.when(~bounded, F.struct(F.col("bound") / F.col("weight"), "rate"))).over(everything)["rate"]
    return shared.select(
        "source",
        "source_size",
        F.when(bounded, F.col("bound")).otherwise(rate * F.col("weight")).cast("double").alias("target"),
    )


def _queued(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``before``: the words ahead of each document in its source's shuffled queue."""
    drawn = sizes.withColumn("draw", F.xxhash64("doc_id", "size")).withColumn("slice", F.shiftright("draw", 52))
    ahead = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        drawn.groupBy("queue", "slice")
        .agg(F.sum("size").alias("in_slice"))
        .select("queue", "slice", F.coalesce(F.sum("in_slice").over(ahead), F.lit(0)).alias("slices_before"))
    )
    in_slice = (
        Window.partitionBy("queue", "slice")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        drawn.withColumn("rows_before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .join(slices, ["queue", "slice"])
        .withColumn("before", F.col("slices_before") + F.col("rows_before"))
        .drop("draw", "slice", "slices_before", "rows_before")
    )


def _last_served(sent: DataFrame, budget: int) -> float:
    """The virtual time up to which all that ``sent`` finishes fits the budget together.

    ``sent`` has ``size`` and ``finish``. Every source sends at a steady rate,
    so slices of equal length in virtual time hold about equally many words;
    only the slice in which the budget runs out is ordered row by row.
    """
    sliced = sent.withColumn("slice", F.floor(F.col("finish") * SLICES))
    so_far = Window.orderBy("slice")
    sums = sliced.groupBy("slice").agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
    totals = sums.withColumn("total", F.sum("words").over(so_far)).agg(
        F.max(F.when(F.col("total") <= budget, F.col("last"))).alias("served"),
        F.min(F.when(F.col("total") > budget, F.struct("slice", F.col("total") - F.col("words")))).alias("cut"),
    )
    served, cut = totals.first()
    if cut is None:
        return served if served is not None else 0.0
    part = sliced.where(F.col("slice") == cut[0]).withColumn("total", F.sum("size").over(Window.orderBy("finish")) + cut[1])
    last = part.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else served if served is not None else 0.0


def mix(docs: DataFrame, most_passes: int = 3) -> DataFrame:
    """How much of every document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per document:
    ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (its source's), ``copies`` and ``taken`` (copies times size).
    Documents are taken whole, so a source ends within about one document of
    its target. Documents without words are never taken: they have no place in
    a queue of words. The order is drawn from ids and sizes alone, so reruns
    agree; rows alike in both are interchangeable. An empty table gives an
    empty result.
    """
    source = F.col("source")
    sizes = stored(docs.select("doc_id", source, word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, most_passes), "mix-targets")
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    # A null source is a queue of its own; the mark keeps it apart from an empty name.
    queue = F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("queue")
    queued = stored(
        _queued(sizes.select("doc_id", "size", queue))
        .join(targets.select(queue, "source_size", "target"), "queue")
        .drop("queue"),
        "mix-queues",
    )
    passes = F.sequence(
        F.lit(0),
        F.least(F.lit(most_passes - 1), F.floor(F.try_divide("target", "source_size"))).cast("int"),
    )

    def finish(number: Column) -> Column:
        return (F.col("before") + F.col("size") + number * F.col("source_size")) / F.col("target")

    waiting = F.col("size") > 0
    sent = queued.where(waiting).withColumn("pass", F.explode(passes)).select("size", finish(F.col("pass")).alias("finish"))
    end = _last_served(sent, budget)
    copies = F.when(waiting, F.size(F.filter(passes, lambda number: finish(number) <= end))).otherwise(0)
    return queued.select("doc_id", "size", "source_size", "target", copies.alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mixed_documents(docs: DataFrame, most_passes: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as the mix takes them.

    A row is found again by its id, or by its text if it has none, and its size.
    So repeated rows each come as often as one of them is taken. Documents
    without words are left out.
    """
    known = F.coalesce("doc_id", F.xxhash64("text").cast(docs.schema["doc_id"].dataType))
    taken = (
        mix(docs.select(known.alias("doc_id"), "text", "source"), most_passes)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("mix_id"), F.col("size").alias("mix_size"))
        .agg(F.max("copies").alias("mix_copies"))
    )
    inner = docs.select(F.struct("*").alias("doc"), known.alias("mix_id"), word_count(F.col("text")).alias("mix_size"))
    # What the mix takes grows with the corpus: it is never sent whole to every executor.
    return (
        inner.join(stored(taken, "mix-taken").hint("merge"), ["mix_id", "mix_size"])
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .select("doc.*")
    )
