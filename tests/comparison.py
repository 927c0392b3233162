"""Helpers for querying a data directory with DuckDB and comparing results, ignoring row order."""

import math
import os
from pathlib import Path

import duckdb
import pytest

from tallyloom.sources.tables import SCHEMAS, table_path


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row]
    return exact_values, null_mask, [value for value in row if isinstance(value, float)]


def _same(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same multiset of rows, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame matches a DuckDB query's columns and rows. Return the row count."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    return len(expected)


def collect_job_sql_cases(*module_pairs) -> list:
    """Build (job, query) test cases from module pairs, matching queries by uppercased job name."""
    return [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for job_module, sql_module in module_pairs
        for name, job in vars(job_module).items()
        if getattr(job, "__module__", None) == job_module.__name__
        and hasattr(sql_module, name.upper())
    ]


def read_part_file_lines(directory) -> list[str]:
    """Read all lines from a directory's part files, in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
