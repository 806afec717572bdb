"""Where jobs put the tables they write when the caller names no location.

A job that must write (the published catalog, a stream's sink and progress)
takes a fresh folder under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and a rerun never
sees an earlier run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base and (spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")):
        # The driver is the only executor, so a folder of this machine is shared.
        base = tempfile.mkdtemp(prefix="catalog-rank-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
        )
    return base.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_folder(spark)}/catalog_rank/{purpose}-{uuid.uuid4().hex}"
