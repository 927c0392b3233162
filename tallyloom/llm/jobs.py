"""Jobs that run each operator on a full table in a data directory, with production settings.

Large outputs are summarized by size and digest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tallyloom.llm.bpe import BytePairTokenizer
from tallyloom.llm.corpus import (
    read_documents,
    read_pages,
    resolve_tokenizer_path,
    to_utf8_bytes,
)
from tallyloom.llm.exact_dedup import exact_duplicates
from tallyloom.llm.near_dedup import near_duplicates
from tallyloom.llm.packing import tokenize_and_split, pack
from tallyloom.llm.quality import quality_report
from tallyloom.llm.repeats import find_repeats
from tallyloom.llm.sharding import assign_shards, shard_for_key
from tallyloom.llm.token_files import TokenStore
from tallyloom.llm.urls import apply_url_rules, build_rule_table
from tallyloom.llm.warc import WebArchive
from tallyloom.sources.scratch import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = 400,
    with_text: bool = False,
    report_bytes: int | None = None,
) -> DataFrame:
    """Report each document's bytes in repeated passages and a digest of the remaining content.

    `with_text` adds the remaining content as `text`, with partially removed characters replaced by
    U+FFFD. The counts and digest are always computed from the raw bytes.

    `report_bytes` adds `n_repeated`, the number of bytes in repeats of at least that length,
    whether removed or not. Use it to measure repeats that are too short to be removed.
    """
    report = find_repeats(
        read_documents(spark, data_dir), min_bytes, report_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
        *([] if report_bytes is None else ["n_repeated"]),
    )
    return report if with_text else report.drop("text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each URL in the index and report its record metadata."""
    pages = read_pages(spark, data_dir)
    archive = WebArchive(spark, output_dir or create_scratch_dir(spark, "archive"))
    archive.write(pages)
    records = archive.read(archive.index.find_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the quality rules."""
    return quality_report(read_documents(spark, data_dir)).drop("rejected_by")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more is added."""
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (length(to_utf8_bytes()).cast("bigint") + 16).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, "doc_id", [1.0] * shards)
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [1.0] * (shards + 1))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    return apply_url_rules(
        read_pages(spark, data_dir), build_rule_table(spark, URL_RULES)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back and summarize each one."""
    store = TokenStore(spark, output_dir or create_scratch_dir(spark, "tokens"))
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    store.write(read_documents(spark, data_dir), tokenizer_path, end_id=2)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the canonical document."""
    return near_duplicates(read_documents(spark, data_dir)).drop("key")
