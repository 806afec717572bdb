"""Sources and sinks: raw text inputs, the published Parquet catalog, work folders."""
