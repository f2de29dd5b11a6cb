"""Data sources and sinks: CSV exports, topics, Parquet tables and databases."""
