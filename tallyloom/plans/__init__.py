"""Batch jobs, with one module per domain.

A job takes a SparkSession and either raw file paths or `data_dir`, a directory of the Parquet
tables declared in `tallyloom.sources.tables`. A job that writes output takes `output_dir` and
creates named subdirectories in it. The `*_sql` modules provide DuckDB SQL reference implementations
of the exact (non-approximate) jobs, and the tests compare the two.
"""
