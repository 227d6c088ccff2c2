"""Sinks for SQL databases, catalog tables, topics and Parquet directories."""
