"""Readers and parsers for weather CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, try_to_date

FILE_SCHEMA = "station_id string, obs_date string, entry_type string, tenths int, quality_flag string"
FILE_OPTIONS = {"escape": '"'}


def parse_day(text: Column) -> Column:
    """Parse a yyyyMMdd date with optional hyphens, returning null if it is invalid."""
    return try_to_date(replace(text.cast("string"), lit("-")), "yyyyMMdd")


def typed_readings(fields: DataFrame) -> DataFrame:
    """Convert raw weather fields to typed readings, preserving any extra columns.

    station_id and entry_type are never null: empty fields become empty strings.
    """
    filled_df = fields.fillna("", ["station_id", "entry_type"])
    return filled_df.withColumn("obs_date", parse_day(col("obs_date")))


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read station, date, type, value and flag by position from headerless CSV files."""
    return typed_readings(spark.read.csv(path, schema=FILE_SCHEMA, **FILE_OPTIONS))
