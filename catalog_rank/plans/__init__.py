"""End-to-end jobs: building and profiling the catalog, searches over it."""
