"""Readers and writers for archives, CSV files and Parquet tables."""
