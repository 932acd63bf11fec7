"""Sinks for Parquet tables (with or without a catalog) and relational databases."""
