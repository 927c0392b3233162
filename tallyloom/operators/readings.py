"""Filters for weather readings, either as reported or after corrections and quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

STATION_DAY = ["station_id", "obs_date"]


def reported_minimums(weather: DataFrame) -> DataFrame:
    """Return non-null readings whose type contains 'TMIN', including flagged or superseded ones."""
    return weather.filter("contains(entry_type, 'TMIN') AND tenths IS NOT NULL")


def valid_readings(weather: DataFrame, *entry_types: str) -> DataFrame:
    """Return the latest reading per station, day and type, dropping it if flagged or null."""
    return (
        weather.filter(col("entry_type").isin(*entry_types))
        .groupBy(*STATION_DAY, "entry_type")
        .agg(expr("max_by(if(quality_flag IS NULL, tenths, NULL), line_no) AS tenths"))
        .filter("tenths IS NOT NULL")
    )
