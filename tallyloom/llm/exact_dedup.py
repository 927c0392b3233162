"""Exact deduplication against a persistent text index, prefiltered with cuckoo filters.

Texts are duplicates if they match after collapsing each run of whitespace to a single space. They
are hash-partitioned into buckets by SHA-256 digest. Each bucket stores its keys and contents in
files and has a filter that uses a few bytes per key. A filter miss means the text is new and needs
no storage reads; a hit is verified against the stored key and then the content itself.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.corpus import (
    WHITESPACE_CHARS,
    doc_id,
    resolve_uri,
    select_unique_by_keys,
    null_to_empty,
    row_key,
    sha256,
)
from tallyloom.llm.kernels import cuckoo
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import get_task_count
from tallyloom.sources.filesystem import list_child_names, create_marker
from tallyloom.sources.scratch import (
    materialize,
    materialized,
    save_with_metrics,
    create_scratch_dir,
)
from tallyloom.stores.versioned import VersionedTable

# Sizing for a temporary single-table index. Multiple buckets per task help balance the load.
ROWS_PER_BUCKET = 100
MAX_BUCKETS_PER_TASK = 8

_STATE_SCHEMA = "bucket bigint, slots binary, key_files array<string>"


def normalised_text() -> Column:
    """Collapse each run of whitespace in `text` to a single space, treating null as empty."""
    # Skip single spaces, which make up nearly all whitespace and need no replacement.
    return regexp_replace(
        null_to_empty(), rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


class TextIndex:
    """Index of a corpus's live texts, persisted under `path`. Supports one writer at a time.

    Updates are atomic and idempotent. `num_buckets` is fixed when a path is first used. A task
    holds one bucket's keys in memory, so allow one bucket per million texts. Deleted content
    remains in its files but is no longer referenced.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 1024):
        if not list_child_names(spark, f"{path}/_buckets"):
            create_marker(spark, f"{path}/_buckets/{num_buckets:d}")
        self._buckets = int(list_child_names(spark, f"{path}/_buckets")[0])
        self._files = resolve_uri(spark, f"{path}/files")
        self._state = VersionedTable(
            spark, f"{path}/filters", _STATE_SCHEMA, keys=["bucket"]
        )

    @materialized
    def insert(self, docs: DataFrame) -> DataFrame:
        """Add the documents' texts to the index and map each row to its canonical document.

        Returns the row's `key`, doc_id, keep_id, group_size (within `docs`), kept and digest. An
        already indexed text keeps its canonical document; a new text is assigned to the lowest id,
        nulls last. Only one of several rows with the same id and text is kept.
        """
        results = self._apply("insert", docs)
        groups = results.groupBy("digest", "keep_id").agg(
            expr("sum(copies) AS group_size")
        )
        row_id = monotonically_increasing_id()
        rows, size, _ = save_with_metrics(
            _hash_documents(docs).withColumn("serial", row_id), materialize
        )
        first_rows = rows.groupBy(
            col("digest").alias("held"), col("doc_id").alias("holder")
        )
        first_rows = first_rows.agg(
            expr("min(struct(key.variant, serial)).serial AS keep_serial")
        )
        groups = groups.join(
            first_rows, expr("digest = held AND keep_id <=> holder"), "left"
        )
        return skew_aware_join(rows, groups, ["digest"], size=size).selectExpr(
            "key",
            "doc_id",
            "keep_id",
            "group_size",
            "serial <=> keep_serial AS kept",
            "digest",
        )

    @materialized
    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each doc_id, whether its text is indexed (`live`), and its keep_id if so."""
        matches = (
            self._apply("lookup", docs)
            .where("found")
            .select("digest", "keep_id", "found")
        )
        rows = skew_aware_join(
            materialize(_hash_documents(docs)), matches.distinct(), ["digest"], "left"
        )
        return rows.selectExpr("doc_id", "found IS NOT NULL AS live", "keep_id")

    @materialized
    def delete(self, docs: DataFrame) -> DataFrame:
        """Remove the documents' texts and return the digest and keep_id of each deleted entry."""
        return (
            self._apply("delete", docs)
            .where("found")
            .select("digest", "keep_id")
            .distinct()
        )

    def _apply(self, action: str, docs: DataFrame) -> DataFrame:
        texts = docs.select(doc_id(), normalised_text().cast("binary").alias("content"))
        hashed_texts = texts.withColumn("digest", sha256("content")).mapInArrow(
            cuckoo.fold_copies,
            "doc_id bigint, content binary, digest binary, copies bigint",
        )
        results = materialize(
            hashed_texts.withColumn(
                "bucket", pmod(xxhash64("digest"), lit(self._buckets))
            )
            .unionByName(self._state.read(), allowMissingColumns=True)
            .repartition(get_task_count(docs.sparkSession, self._buckets, 1), "bucket")
            .sortWithinPartitions("bucket", isnull("slots"), asc_nulls_last("doc_id"))
            .mapInArrow(
                partial(cuckoo.apply_to_buckets, uri=self._files, action=action),
                from_arrow_schema(cuckoo.RESULT_SCHEMA),
            )
        )
        if action != "lookup":
            updated_buckets = results.where("slots IS NOT NULL").select(
                "bucket", "slots", "key_files"
            )
            self._state.commit(updated_buckets, f"{action}-{uuid.uuid4().hex}")
        return results.where("digest IS NOT NULL")


def _hash_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"), "doc_id", sha256(normalised_text()).alias("digest")
    )


@materialized
def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within `docs` by running `TextIndex.insert` on a temporary index."""
    spark = docs.sparkSession
    num_buckets = get_task_count(
        spark, docs.count(), ROWS_PER_BUCKET, MAX_BUCKETS_PER_TASK
    )
    return TextIndex(
        spark, create_scratch_dir(spark, "text-index"), num_buckets
    ).insert(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the lowest-id row for each text, unmodified. Null and empty texts are equal."""
    return select_unique_by_keys(docs, exact_duplicates(docs).where("kept"))
