"""Cutting a corpus into shards of bounded size by extendible hashing.

A document's hash names a place in a directory indexed by the first bits of
the hash. Neighbouring places share a bucket while their documents fit the
byte limit together; a bucket that doesn't fit is split on one more bit, and
the others stay as they are. The directory is doubled until no place alone is
over the limit. Each bucket is a shard, so adding documents later only splits
the shards that overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.storage import stored

#: Text bytes of a shard.
SHARD_BYTES = 64 << 20


def _places(sizes: DataFrame, bits: int) -> DataFrame:
    """Bytes at each directory place that holds any of ``sizes`` (``hash``, ``bytes``)."""
    return sizes.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("place")).agg(F.sum("bytes").alias("bytes"))


def _directory(places: DataFrame, bits: int, limit: int) -> DataFrame:
    """The bucket of every place: the shortest prefix whose documents fit ``limit`` together."""
    prefixes = places.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftright(place, {bits} - depth)")
    )
    fits = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    found = prefixes.select("place", "depth", "prefix").join(fits, ["depth", "prefix"])
    bucket = found.groupBy("place").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("b"))
    name = F.when(F.col("b.depth") == 0, F.lit("all")).otherwise(F.lpad(F.bin("b.prefix"), F.col("b.depth"), F.lit("0")))
    return bucket.select("place", name.alias("shard"), "b.shard_bytes")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard``, the name of each row's shard, and ``shard_bytes``, its text bytes.

    Takes at least ``doc_id`` and ``text``; columns of those two names are
    replaced. A shard's name is the hash prefix that its documents share. A
    null text has no bytes. A document over the limit is a shard of its own,
    named by its whole hash. So are the copies of one row if they are over the
    limit together; they are then cut into as many shards as they need.
    """
    docs = docs.drop("shard", "shard_bytes")
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.xxhash64("doc_id", "text").alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
    )
    alike = stored(
        keyed.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), "shard-sizes"
    )
    large = stored(alike.where(F.col("bytes") > limit).select("hash"), "shard-large")
    rest = alike.where(F.col("bytes") <= limit)
    total = rest.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    bits = (16 * total // limit).bit_length() + 1
    while not (places := stored(_places(rest, bits), "shard-places")).where(F.col("bytes") > limit).isEmpty():
        bits += 1
    directory = stored(_directory(places, bits, limit), "shard-directory")

    shared = (
        keyed.join(large, "hash", "left_anti")
        .withColumn("place", F.shiftrightunsigned("hash", 64 - bits))
        .join(directory, "place")
        .select("doc.*", "shard", "shard_bytes")
    )
    # Each partition numbers its own copies, so that many copies are not gathered to be counted.
    alone = keyed.withColumn("part", F.spark_partition_id()).join(large, "hash", "left_semi")
    in_part = Window.partitionBy("hash", "part").orderBy("bytes")
    together = F.greatest(F.lit(limit) / F.greatest("bytes", F.lit(1)), F.lit(1)).cast("long")
    page = F.floor((F.row_number().over(in_part) - 1) / together)
    name = F.concat_ws("-", F.hex("hash"), "part", "page")
    own = alone.withColumn("page", page).withColumn("shard", name)
    own = own.withColumn("shard_bytes", F.sum("bytes").over(Window.partitionBy("hash", "part", "page")))
    return shared.union(own.select("doc.*", "shard", "shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard of ``docs`` as one folder ``shard=<name>`` under ``path``, which must not exist yet."""
    assign_shards(docs, limit).drop("shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)
