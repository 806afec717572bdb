"""Embedding vectors: which rows have a usable one, and how tasks get them as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has entries and none of them is null, NaN or infinite."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & known, F.lit(False))


def of_usual_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose ``vector`` has as many entries as most have, and that number; of two such, the greater."""
    length = F.size(vector)
    most = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    entries = most["length"] if most else 0
    return rows.where(length == entries), entries


def matrix(lists: pa.Array, entries: int) -> np.ndarray:
    """Vectors of equal length as the rows of an array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), entries)
