"""Data sources and sinks: Parquet, the catalog, databases and stored tables."""
