"""Data sources and sinks: Parquet directories, CSV exports, the warehouse and SQL databases."""
