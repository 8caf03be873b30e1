"""Data sources and sinks: CSV exports, topics, Parquet directories and databases."""
