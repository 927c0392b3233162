"""Readers and writers for raw files, Parquet tables and intermediate results."""
