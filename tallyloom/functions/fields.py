"""Strict field parsers for raw input lines. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, replace, size, split, when

# Field patterns. Surrounding spaces are allowed, and 18 digits always fit in a 64-bit integer.
ID = " *[0-9]{1,18} *"
INTEGER = " *[+-]?[0-9]{1,18} *"
DECIMAL = r" *[0-9]+(?:\.[0-9]+)? *"
UNIX_SECONDS = " *[0-9]{1,10} *"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches the regex `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_long(text: Column, pattern: str) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it does not match `pattern`."""
    return when(matches_pattern(text, pattern), text.try_cast("bigint"))


def split_on_whitespace(line: Column) -> Column:
    """Split a line into fields on runs of whitespace."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def split_on_double_colon(line: Column, limit: int) -> Column:
    """Split a line on `::`, from the left, into at most `limit` fields."""
    # The JVM compiles a regex for every row unless the delimiter is a single character.
    return split(replace(line, lit("::"), lit("\n")), "\n", limit)


def tail(values: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(values, 2, size(values))
