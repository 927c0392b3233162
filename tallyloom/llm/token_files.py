"""Store a corpus as one stream of token ids, bit-packed to the minimum width for the vocabulary.

A store consists of a `files` directory of block files and a Parquet index, `blocks`, with each
block's file offset and stream position. The index is committed last, so readers never see a
partial write.
"""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, expr, get, xxhash64
from pyspark.sql.types import LongType

from tallyloom.functions.literals import array_literal
from tallyloom.llm.corpus import doc_id, resolve_uri, to_utf8_bytes
from tallyloom.llm.kernels import bit_blocks
from tallyloom.llm.tokens import broadcast_encoder
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.outputs import write_table
from tallyloom.sources.scratch import materialize

# Bytes of input text tokenized into each block.
BLOCK_TEXT_BYTES = 2**22
# Page size in tokens, used to turn the range join between spans and blocks into an equi-join.
PAGE_TOKENS = 2**20

_BLOCKS_SCHEMA = (
    "part bigint, file string, start bigint, n_tokens bigint, width bigint, offset bigint, "
    "ids_offset bigint, length bigint"
)


def _explode_pages(start_col: str, length_col: str) -> Column:
    last_page = f"({start_col} + greatest({length_col}, 1) - 1) div {PAGE_TOKENS}"
    return expr(f"explode(sequence({start_col} div {PAGE_TOKENS}, {last_page}))")


class TokenStore:
    """Reads and writes the token files under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = resolve_uri(spark, f"{path}/files")

    def write(self, docs: DataFrame, tokenizer_path: str, end_id: int) -> None:
        """Overwrite the stream with each document's token ids followed by `end_id`, in doc_id order.

        A null or empty text produces only `end_id`. Null doc_ids sort last, ties are broken by a
        hash of the text, and duplicate rows are all written.
        """
        encoder = broadcast_encoder(self._spark, tokenizer_path)
        write_blocks = partial(
            bit_blocks.write_blocks,
            uri=self._files,
            encoder=encoder,
            end_id=end_id,
            width=max(encoder.value.id_limit - 1, end_id, 1).bit_length(),
            block_bytes=BLOCK_TEXT_BYTES,
        )
        num_partitions = get_shuffle_partitions(self._spark)
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("data")]
        texts = docs.select(doc_id(), to_utf8_bytes().alias("data"))
        sorted_texts = texts.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = materialize(sorted_texts.mapInArrow(write_blocks, _BLOCKS_SCHEMA))

        token_counts = dict(blocks.groupBy("part").sum("n_tokens").collect())
        preceding_counts = (
            token_counts.get(part, 0) for part in range(max(token_counts, default=0))
        )
        partition_offsets = list(accumulate(preceding_counts, initial=0))
        base_offset = get(
            array_literal(partition_offsets, LongType()), col("part").cast("int")
        )
        write_table(
            blocks.withColumn("start", base_offset + col("start")), self._path, "blocks"
        )

    def blocks(self) -> DataFrame:
        """Return the block index, with each block's file, offset, length, start and n_tokens."""
        return self._spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self._path}/blocks")

    def documents(self) -> DataFrame:
        """Read each document's doc_id, stream position (`start`), n_tokens and ids from the files."""
        blocks = self.blocks().repartitionByRange(
            get_shuffle_partitions(self._spark), "start"
        )
        return blocks.sortWithinPartitions("start").mapInArrow(
            partial(bit_blocks.read_blocks, uri=self._files),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def spans(self, requests: DataFrame) -> DataFrame:
        """Return start, length and ids for each distinct (`start`, `length`), using random access.

        Only the bytes of the requested ids are read. Positions outside the stream are skipped, so a
        span may be truncated or empty. A null start or length also gives an empty span.
        """
        files_uri = self._files

        @arrow_udf("binary")
        def read_slices(slices: pa.Array) -> pa.Array:
            return bit_blocks.read_slices(slices, files_uri)

        requests = materialize(
            requests.selectExpr("bigint(start)", "bigint(length)").distinct()
        )
        blocks = self.blocks().selectExpr(
            "file", "ids_offset", "width", "start base", "n_tokens"
        )
        overlaps = skew_aware_join(
            requests.withColumn("page", _explode_pages("start", "length")),
            blocks.withColumn("page", _explode_pages("base", "n_tokens")),
            ["page"],
        ).selectExpr(
            "*",
            f"greatest(start, base, page * {PAGE_TOKENS}) AS low",
            f"least(start + length, base + n_tokens, (page + 1) * {PAGE_TOKENS}) AS high",
        )
        ids = read_slices(
            expr("struct(file, ids_offset, width, low - base, high - low)")
        )
        span_parts = (
            overlaps.filter("length > 0 AND low < high")
            .withColumn("ids", ids)
            .groupBy("start", "length")
            .agg(expr("sort_array(collect_list(struct(low, ids))).ids AS parts"))
        )
        concat_expr = "coalesce(aggregate(parts, X'', (joined, ids) -> concat(joined, ids)), X'') AS ids"
        return requests.join(span_parts, ["start", "length"], "left").selectExpr(
            "start", "length", concat_expr
        )
