"""Readers and writers for Parquet, CSV, SQLite, the session catalog and merged tables."""
