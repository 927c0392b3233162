"""Member files: bare `id,name,age,friends` lines, and quoted files with a header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, split
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.fields import INTEGER, parse_long
from tallyloom.sources.lines import ParseResult, split_valid_invalid
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import SCHEMAS

FILE_OPTIONS = {"header": True, "escape": '"'}
_RAW_RECORD_COLUMN = "_raw_record"


def _get_csv_options(spark: SparkSession, path: str) -> dict:
    """Return CSV options, enabling `multiLine` only if a quoted field contains a line break.

    Files read in `multiLine` mode cannot be split across tasks.
    """
    quote_count_expr = "length(value) - length(replace(value, '\"'))"
    has_open_quote = (
        not spark.read.text(path).filter(f"({quote_count_expr}) % 2 = 1").isEmpty()
    )
    return {**FILE_OPTIONS, "multiLine": has_open_quote}


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring the schema."""
    return spark.read.csv(path, inferSchema=True, **_get_csv_options(spark, path))


def read_people_table(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> ParseResult:
    """Read CSV files into the `people` schema, renaming header columns with `column_mapping`.

    A record is rejected if it has the wrong number of fields or a value of the wrong type.
    """
    options = _get_csv_options(spark, path)
    table_schema = StructType.fromDDL(SCHEMAS["people"])
    header = [
        column_mapping.get(name, name)
        for name in spark.read.csv(path, **options).columns
    ]
    if missing := [name for name in table_schema.names if name not in header]:
        raise ValueError(
            f"the header has no {', '.join(missing)}; map its names with `columns`"
        )
    fields = [
        table_schema[n] if n in table_schema.names else StructField(n, StringType())
        for n in header
    ]
    read_schema = StructType(fields).add(_RAW_RECORD_COLUMN, StringType())
    # Materialize all columns, because Spark validates only the columns that a query reads.
    records = materialize(
        spark.read.csv(
            path, read_schema, columnNameOfCorruptRecord=_RAW_RECORD_COLUMN, **options
        )
    )
    valid_df, rejected_df = split_valid_invalid(records, isnull(_RAW_RECORD_COLUMN))
    return ParseResult(
        valid_df.select(table_schema.names),
        rejected_df.select(col(_RAW_RECORD_COLUMN).alias("line")),
    )


def parse_people(lines: DataFrame, require_id: bool = True) -> ParseResult:
    """Parse headerless lines by position into person_id, person_name, age and friends.

    Every comma separates and quotes mean nothing. Age and friends must be integers. So must the
    id, unless `require_id` is off: then a malformed id becomes null.
    """
    field_pattern = "[^,]*"
    id_pattern = INTEGER if require_id else field_pattern
    line_pattern = rf"\A{id_pattern},{field_pattern},{INTEGER},{INTEGER}(?:,|\z)"
    valid_df, rejected_df = split_valid_invalid(lines, col("line").rlike(line_pattern))
    fields = split("line", ",", 5)
    parsed_df = valid_df.select(
        parse_long(get(fields, 0), INTEGER).alias("person_id"),
        get(fields, 1).alias("person_name"),
        get(fields, 2).try_cast("bigint").alias("age"),
        get(fields, 3).try_cast("bigint").alias("friends"),
    )
    return ParseResult(parsed_df, rejected_df)
