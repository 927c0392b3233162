"""Import raw files into the data directory used by the table-based jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyloom.sources import catalog, heroes, ratings, weather
from tallyloom.sources.lines import ParseResult, read_numbered_lines, parse_delimited
from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.people import read_people_table
from tallyloom.sources.tables import SCHEMAS

# Schemas and parser options for headerless files. All other tables except `people` hold raw lines.
DELIMITED_FORMATS = {
    "ratings": (ratings.FILE_SCHEMA, ratings.FILE_OPTIONS),
    "movies": (catalog.FILE_SCHEMA, catalog.FILE_OPTIONS),
    "genres": (catalog.GENRE_SCHEMA, catalog.LOOKUP_FILE_OPTIONS),
    "viewers": (SCHEMAS["viewers"], catalog.LOOKUP_FILE_OPTIONS),
    "weather": (
        weather.FILE_SCHEMA,
        weather.FILE_OPTIONS,
        {"obs_date": weather.parse_day},
    ),
    "hero_names": (SCHEMAS["hero_names"], heroes.NAME_OPTIONS),
}
POST_PROCESSORS = {"movies": catalog.with_flag_array, "weather": weather.typed_readings}


def _parse_table(
    spark: SparkSession, table: str, path: str, first_line: int
) -> ParseResult:
    lines = read_numbered_lines(spark, path).withColumn(
        "line_no", col("line_no") + (first_line - 1)
    )
    if table not in DELIMITED_FORMATS:
        return ParseResult(
            lines.withColumnRenamed("file_no", "book_id"), lines.limit(0)
        )
    rows, rejected = parse_delimited(lines, *DELIMITED_FORMATS[table])
    return ParseResult(
        POST_PROCESSORS[table](rows) if table in POST_PROCESSORS else rows, rejected
    )


def import_table(
    spark: SparkSession,
    table: str,
    path: str,
    output_dir: str | None = None,
    first_line: int = 1,
    columns: str = "",
) -> DataFrame:
    """Import raw files into `table` in the data directory `output_dir`, overwriting the table.

    Malformed lines are written to `rejected/<table>` with their raw text. Lines are numbered in
    file order starting at `first_line`. For `book_lines`, each file is one book. For `people`,
    `columns` maps header names to table columns, e.g. 'userID=person_id,name=person_name'.
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(SCHEMAS)}")
    if table == "people":
        column_mapping = dict(pair.split("=") for pair in columns.split(",") if pair)
        rows, rejected = read_people_table(spark, path, column_mapping)
    else:
        rows, rejected = _parse_table(spark, table, path, first_line)
    output_dir = resolve_output_dir(spark, output_dir)
    schema = StructType.fromDDL(SCHEMAS[table])
    write_table(rejected, output_dir, f"rejected/{table}")
    typed_rows = rows.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
    return write_table(typed_rows, output_dir, f"{table}.parquet")
