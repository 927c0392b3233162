"""Readers and parsers for the movie catalog, feed titles and genre lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from tallyloom.functions.fields import ID, split_on_double_colon
from tallyloom.functions.text import ascii_only
from tallyloom.sources.lines import ParseResult, split_valid_invalid

NUM_GENRE_FLAGS = 19
FLAG_FIELDS = [f"flag_{position}" for position in range(NUM_GENRE_FLAGS)]
TITLE_SCHEMA = "movie_id bigint, title string"
FILE_SCHEMA = ", ".join(
    [TITLE_SCHEMA, "release_date string, video_release_date string, url string"]
    + [f"{flag} int" for flag in FLAG_FIELDS]
)
GENRE_SCHEMA = "genre string, genre_id bigint"
LOOKUP_FILE_OPTIONS = {"sep": "|", "escape": '"'}
FILE_OPTIONS = {**LOOKUP_FILE_OPTIONS, "encoding": "ISO-8859-1"}


def with_flag_array(fields: DataFrame) -> DataFrame:
    """Replace the individual genre flag columns with a single `genre_flags` array."""
    return fields.withColumn("genre_flags", array(*FLAG_FIELDS)).drop(*FLAG_FIELDS)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read all 24 fields of pipe-delimited ISO-8859-1 catalog files."""
    return with_flag_array(spark.read.csv(path, schema=FILE_SCHEMA, **FILE_OPTIONS))


def read_catalog_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read movie_id and title from catalog files, ignoring any trailing fields."""
    titles = spark.read.csv(path, schema=TITLE_SCHEMA, **FILE_OPTIONS)
    return titles.selectExpr("movie_id", "nullif(title, '') AS title")


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """Read `name|id` lines into genre_id and genre."""
    genres = spark.read.csv(path, schema=GENRE_SCHEMA, **LOOKUP_FILE_OPTIONS)
    return genres.select("genre_id", "genre")


def parse_titles(lines: DataFrame) -> ParseResult:
    """Parse `movie::title::...` lines into line_no, movie_id and title, stripping non-ASCII."""
    ascii_line = ascii_only(col("line"))
    valid_df, rejected_df = split_valid_invalid(lines, ascii_line.rlike(rf"\A{ID}::"))
    fields = split_on_double_colon(ascii_line, 3)
    parsed_df = valid_df.select(
        "line_no",
        get(fields, 0).try_cast("bigint").alias("movie_id"),
        get(fields, 1).alias("title"),
    )
    return ParseResult(parsed_df, rejected_df)
