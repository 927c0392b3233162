"""Array and map literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays
from pyspark.sql.types import ArrayType, DataType, LongType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal. Pass struct elements as dicts.

    Serializing to JSON takes one JVM call regardless of array length, whereas `lit` takes one per
    element.
    """
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def long_map_literal(entries: Mapping[int, int]) -> Column:
    """Build a map literal with 64-bit integer keys and values."""
    return map_from_arrays(
        array_literal(list(entries), LongType()),
        array_literal(list(entries.values()), LongType()),
    )
