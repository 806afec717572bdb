"""DataFrame-to-DataFrame operators: cleaning, indexing, matching, ranking, profiling."""
