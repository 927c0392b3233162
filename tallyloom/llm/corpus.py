"""Corpus table readers and shared helpers for text, row keys and storage paths."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tallyloom.sources.filesystem import resolve_hadoop_path
from tallyloom.sources.tables import table_path

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
ROW_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table (doc_id, text and any extra columns)."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table (page_id, url and html)."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark does, to a fully qualified URI that any executor can use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a string column to UTF-8 bytes, treating null as empty."""
    return null_to_empty(column).cast("binary")


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sha256(column: Column | str) -> Column:
    """Return a column's SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(column, 256))


def row_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("variant"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def select_unique_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unmodified document for each `row_key` found in the `key` column of `keys`."""
    # The window reuses the join's partitioning and ordering, so it adds no shuffle or sort.
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    matched_docs = to_keyed_rows(docs).join(keys.select("key"), "key", "left_semi")
    return (
        matched_docs.withColumn("repeat", row_num).filter("repeat = 1").select("row.*")
    )
