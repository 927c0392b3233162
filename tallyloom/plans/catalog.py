"""Jobs that load movie catalog and title files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, regexp_extract, size

from tallyloom.functions.dates import parse_catalog_date
from tallyloom.operators.ranking import latest_by_key
from tallyloom.sources.catalog import (
    NUM_GENRE_FLAGS,
    parse_titles,
    read_catalog,
    read_genres,
)
from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.tables import read_table


def typed_catalog(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Trim titles, parse years and release dates, and map genre flags to genre names."""
    valid_genres = genres.filter(col("genre_id").between(0, NUM_GENRE_FLAGS - 1))
    genre_lookup = valid_genres.selectExpr(
        "sort_array(collect_list(struct(genre_id, genre)))"
    ).scalar()
    movies_with_genres = movies.withColumn("legend", genre_lookup).selectExpr(
        "movie_id",
        "nullif(trim(title), '') AS title",
        "release_date",
        "filter(legend, entry -> get(genre_flags, int(entry.genre_id)) = 1).genre AS names",
    )
    return movies_with_genres.select(
        "movie_id",
        "title",
        regexp_extract("title", r"\(([0-9]{4})\)\z", 1)
        .try_cast("int")
        .alias("title_year"),
        parse_catalog_date(col("release_date")).alias("released"),
        array_join("names", "|").alias("genre_names"),
        size("names").alias("genre_count"),
    )


def movie_catalog_load(
    spark: SparkSession,
    catalog_path: str,
    genres_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load pipe-delimited catalog files into the typed `catalog` table."""
    catalog = typed_catalog(
        read_catalog(spark, catalog_path), read_genres(spark, genres_path)
    )
    return write_table(catalog, resolve_output_dir(spark, output_dir), "catalog")


def latest_titles(titles: DataFrame) -> DataFrame:
    """Return each movie's latest title by line number, with its record count as `versions`."""
    latest = latest_by_key(
        titles, ["movie_id"], ["line_no"], expr("count(*) AS versions")
    )
    return latest.select("movie_id", "title", "versions")


def movie_titles_ascii(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feed's ASCII `titles` table, writing malformed lines to `rejected_titles`."""
    output_dir = resolve_output_dir(spark, output_dir)
    titles = parse_titles(read_table(spark, data_dir, "title_lines"))
    write_table(titles.rejected, output_dir, "rejected_titles")
    return write_table(latest_titles(titles.rows), output_dir, "titles")
