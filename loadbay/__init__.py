"""Loadbay: Spark jobs that ingest CSV files and message topics into tables and maintain them."""

__version__ = "0.1.0"
