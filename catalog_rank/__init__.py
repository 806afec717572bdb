"""Catalog preparation, indexing and ranked search on Spark."""
