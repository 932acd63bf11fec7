"""Data sources: CSV files, URLs, topics, staged text and generated contacts."""
