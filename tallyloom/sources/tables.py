"""Schemas and readers for the Parquet tables stored at `<data_dir>/<name>.parquet`.

`line_no` gives a row's order in its source file. It is unique but may have gaps.
"""

from pyspark.sql import DataFrame, SparkSession

_RAW_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "rating_lines": _RAW_LINES_SCHEMA,
    "movies": (
        "movie_id bigint, title string, release_date string, video_release_date string, "
        "url string, genre_flags array<int>"
    ),
    "title_lines": _RAW_LINES_SCHEMA,
    "genres": "genre_id bigint, genre string",
    "viewers": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "people": "person_id bigint, person_name string, age int, friends int",
    "people_lines": _RAW_LINES_SCHEMA,
    "weather": (
        "line_no bigint, station_id string, obs_date date, entry_type string, tenths int, "
        "quality_flag string"
    ),
    "book_lines": "line_no bigint, book_id bigint, line string",
    "hero_graph": _RAW_LINES_SCHEMA,
    "hero_names": "hero_id bigint, hero_name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read movie_id and title from the `movies` table."""
    return read_table(spark, data_dir, "movies").select("movie_id", "title")
