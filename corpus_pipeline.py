"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to each later stage. Each stage's output is
materialized to shared storage and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyloom.llm.corpus import read_documents, resolve_tokenizer_path
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.jobs import WORD_TOKENIZER
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.packing import tokenize_and_split, pack
from tallyloom.llm.quality import drop_low_quality
from tallyloom.llm.repeats import remove_repeats
from tallyloom.sources.scratch import materialized

# Fifty four-letter words plus spaces, so a 50-word repeat is detected even if its words are short.
PASSAGE_BYTES = 250


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and drop documents that consist of them.

    Recomputes `n_chars` if the column is present.
    """
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and sequence position."""
    return pack(
        tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs
