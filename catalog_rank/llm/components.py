"""Connected components of a graph given as a table of links.

Alternates two steps that keep what is connected connected and shorten the
ways: every node's larger neighbours are linked to its smallest neighbour, then
every node's smaller neighbours are. They end with each node linked to the
smallest node of its component. The minimum of a node's neighbours is combined
before the shuffle, and the join that follows is one whose skewed keys Spark
can split, so a node with very many links holds up no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) that isn't a root itself."""
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        node = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        links = stored(links.join(lowest, "a").select(node.alias("a"), F.col("low").alias("b")).distinct(), "components")
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            return links.toDF("node", "root")
