"""Narrow intermediate tables, written once to the cluster's shared folder.

Writing cuts the lineage: a lost executor costs the tasks it was running, not
the passes over the texts before them. It also gives Spark the table's true
size, so that it broadcasts a side of a join only when that side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalog_rank.sources.workspace import fresh_location


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder, and read back."""
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
