"""Readers and writers for Parquet, CSV files, delivered records and published tables."""
