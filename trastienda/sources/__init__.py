"""Readers and writers for Parquet, CSV, relational databases and tables that support upserts."""
