"""Shared numeric expressions that must behave identically across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    count,
    floor,
    lit,
    nanvl,
    sqrt,
    when,
)


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths_celsius * 0.1 * (9 / 5) + 32.0


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def cosine_similarity(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute cosine similarity from a dot product and squared norms, or 0 if undefined."""
    return nanvl(divide_or_zero(sum_xy, sqrt(sum_xx) * sqrt(sum_yy)), lit(0.0))


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Build a sort key that treats values equal after rounding to `decimals` places as ties.

    The low-order bits of a floating-point sum depend on summation order, and therefore on
    partitioning. Rounding keeps that noise out of rankings.
    """
    return floor(value * 10.0**decimals + 0.5)


def truncated_mean(integers: Column) -> Column:
    """Aggregate to the mean, truncated toward zero. Exact for any 64-bit values."""
    return call_function("div", F.sum(integers.cast("decimal(28,0)")), count(integers))


def rounded_mean(integers: Column, decimals: int) -> Column:
    """Aggregate to the mean using decimal arithmetic, rounding half away from zero."""
    mean = avg(integers.cast("decimal(34,15)"))
    return F.round(mean, decimals).cast("double")
