"""Test joins and row numbering with skewed keys."""

import random

import pytest
from pyspark.sql.functions import struct

from tallyloom.operators.ordinals import RangeIndex
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: half with key 7 and a tenth with a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 101 END"
    return spark.range(3000).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.parametrize("size", [0, 1, 2000])
def test_row_numbers_follow_composite_sort_key(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([0, 0, 1, -5]), rng.randrange(-(2**63), 2**63)) for _ in range(size)
    ]
    index = RangeIndex(spark.createDataFrame(rows, "a int, b bigint"), struct("a", "b"))
    sorted_rows = sorted(rows)
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    assert_same_rows(index.numbered("position").collect(), expected)
    positions = [size, 1, size // 2 + 1, 1] if size else []
    assert index.values_at(positions) == [
        sorted_rows[position - 1] for position in positions
    ]
