"""Pack documents into training sequences using best-fit bin packing and swap-based local search.

Only documents longer than a sequence are split. Full-length pieces need no packing. The rest are
ranked by length and assigned round-robin to groups of bounded size, so each group has the same
length distribution as the corpus and packs as efficiently as the whole corpus would.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyloom.llm.corpus import doc_id, to_utf8_bytes
from tallyloom.llm.kernels import bins
from tallyloom.llm.tokens import broadcast_encoder
from tallyloom.operators.ordinals import RangeIndex
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize, save_with_metrics

# Packing groups separately adds at most one sequence to the thousands that each group fills.
PIECES_PER_GROUP = 2**15


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces of up to `capacity` tokens, without a shuffle.

    Returns doc_id, `piece` (zero-based), `start` (offset in the document), `length` and `ids`.
    `end_id` is appended to every document, so a null or empty text produces one piece of length 1.
    All pieces except a document's last have exactly `capacity` tokens. Rows are not deduplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    return docs.select(doc_id(), to_utf8_bytes().alias("data")).mapInArrow(
        partial(bins.cut_pieces, encoder=encoder, end_id=end_id, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pack_short_pieces(short_pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces shorter than `capacity`, returning serial, sequence_id (always odd) and offset."""
    index = RangeIndex(short_pieces, struct("length", "draw", "serial"))
    num_groups = index.size // PIECES_PER_GROUP + 1
    ranked = index.numbered("rank").withColumn("group", col("rank") % num_groups)

    def pack_group(pieces: pa.Table) -> pa.Table:
        return bins.pack_group(pieces, capacity)

    packed = (
        ranked.select("group", "rank", "serial", "length")
        .repartition(get_shuffle_partitions(short_pieces.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(
            pack_group, "group bigint, serial bigint, bin bigint, offset bigint"
        )
    )
    return packed.selectExpr(
        "serial", f"2 * (bin * {num_groups} + group) + 1 AS sequence_id", "offset"
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Requires doc_id and a `length` between 1 and `capacity`. Other columns are passed through, but
    existing `sequence_id` and `offset` columns are overwritten. Sequence IDs are unique but not
    consecutive. The grouping of pieces into sequences is independent of input partitioning.
    """
    indexed = pieces.select(
        struct("*").alias("row"),
        col("length").cast("bigint"),
        xxhash64("doc_id").alias("draw"),
        monotonically_increasing_id().alias("serial"),
    )
    invalid_count = expr(
        f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity:d})"
    )
    indexed, _, metrics = save_with_metrics(indexed, materialize, misfits=invalid_count)
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    short_pieces = indexed.filter(col("length") < capacity)
    packed = short_pieces.join(
        materialize(_pack_short_pieces(short_pieces.drop("row"), capacity)), "serial"
    )
    full_pieces = indexed.filter(col("length") == capacity)
    full_pieces = full_pieces.selectExpr(
        "*", "2 * serial AS sequence_id", "0L AS offset"
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return packed.unionByName(full_pieces).select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` by sequence_id, with per-piece `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
