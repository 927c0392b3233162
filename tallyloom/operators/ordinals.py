"""Exact row numbers, global and per key, without sorting a large group in a single task."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, struct
from pyspark.sql.types import LongType

from tallyloom.functions.literals import array_literal, long_map_literal
from tallyloom.operators.skew import find_hot_keys
from tallyloom.session import get_shuffle_partitions

# Boundaries are sampled, so ranges vary in size; several ranges per task balance the load.
RANGES_PER_TASK = 16


def _with_range_id(
    rows: DataFrame, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add `range`, the number of boundaries <= sort_key, in one projection per binary search step."""
    ranged_df = rows.withColumns({"cuts": boundaries, "range": lit(0)})
    for power in reversed(range(num_boundaries.bit_length())):
        boundary_reached = f"get(cuts, range + {2**power - 1}) <= sort_key"
        ranged_df = ranged_df.withColumn(
            "range", expr(f"range + if({boundary_reached}, {2**power}, 0)")
        )
    return ranged_df.drop("cuts")


class RangeIndex:
    """An index that partitions a table by sort key into ranges with known row counts.

    A row's position is its range's offset plus its row number within the range. The boundaries
    affect only how work is distributed, never a position. `order` must be unique and not null.
    The table is read several times, so it should be a scan or a checkpoint.
    """

    def __init__(self, rows: DataFrame, order: Column, size: int | None = None):
        self.size = rows.count() if size is None else size
        keyed_df = rows.withColumn("sort_key", order)
        fraction = min(
            1.0,
            RANGES_PER_TASK
            * get_shuffle_partitions(rows.sparkSession)
            / max(self.size, 1),
        )
        sample_df = keyed_df.select("sort_key").sample(fraction, seed=0)
        boundaries = [
            row.asDict(recursive=True)["sort_key"]
            for row in sorted(sample_df.collect())
        ]
        self._cuts = array_literal(boundaries, sample_df.schema["sort_key"].dataType)
        self._ranged = _with_range_id(keyed_df, self._cuts, len(boundaries))
        sizes = dict(self._ranged.groupBy("range").count().collect())
        self._starts = list(
            accumulate((sizes.get(i, 0) for i in range(len(boundaries) + 1)), initial=0)
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with their 1-based position in `output_col`."""
        return self._number(self._ranged, output_col).drop("sort_key", "range")

    def values_at(self, positions: Sequence[int]) -> list:
        """Return the `order` values at a few positions, sorting only the ranges containing them."""
        if not positions:
            return []
        range_ids = {bisect_left(self._starts, position) - 1 for position in positions}
        # Filter on sort key bounds: a filter on `range` would inline the whole binary search.
        in_ranges = reduce(or_, map(self._is_in_range, range_ids))
        candidates = self._number(self._ranged.filter(in_ranges), "position")
        matches = candidates.filter(col("position").isin(set(positions)))
        values_by_position = dict(matches.select("position", "sort_key").collect())
        return [values_by_position[position] for position in positions]

    def _is_in_range(self, range_id: int) -> Column:
        key = col("sort_key")
        lower = get(self._cuts, range_id - 1)
        upper = get(self._cuts, range_id)
        return (lower.isNull() | (lower <= key)) & (upper.isNull() | (key < upper))

    def _number(self, ranged_df: DataFrame, output_col: str) -> DataFrame:
        offset = get(array_literal(self._starts, LongType()), "range")
        row_number = expr("row_number() OVER (PARTITION BY range ORDER BY sort_key)")
        return ranged_df.withColumn(output_col, offset + row_number)


def row_number_by_key(
    rows: DataFrame, key: str, order: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each integer key, sorted by the unique column `order`.

    Non-hot keys use a single window. Hot keys are numbered together with a range index, then each
    key's offset is subtracted. Null keys get a null row number.
    """
    hot_keys = find_hot_keys(rows, key)
    is_hot = col(key).isin(list(hot_keys))
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(order)).cast("bigint")
    )
    non_hot_df = rows.filter(col(key).isNotNull() & ~is_hot).withColumn(
        output_col, row_number
    )
    numbered_df = non_hot_df.unionByName(
        rows.filter(f"{key} IS NULL"), allowMissingColumns=True
    )
    if not hot_keys:
        return numbered_df
    sizes = dict(sorted(rows.filter(is_hot).groupBy(key).count().collect()))
    offsets = long_map_literal(dict(zip(sizes, accumulate(sizes.values(), initial=0))))
    index = RangeIndex(rows.filter(is_hot), struct(key, order), sum(sizes.values()))
    position_in_key = col(output_col) - offsets[col(key)]
    return numbered_df.unionByName(
        index.numbered(output_col).withColumn(output_col, position_in_key)
    )
