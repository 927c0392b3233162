"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so splitting a text
between them does not change its token ids. Combined with the tokenizer's own split pattern, this
produces short, highly repetitive fragments. Each distinct fragment is encoded independently, and
the resulting ids are concatenated in order. No shuffle is required.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8

from tallyloom.llm.kernels.byte_pairs import BytePairCodec
from tallyloom.llm.tokens import broadcast_encoder


class BytePairTokenizer:
    """Column functions that match the `tokenizers` library's output for a byte-level BPE file."""

    def __init__(self, spark: SparkSession, path: str):
        self._codec = broadcast_encoder(spark, path, BytePairCodec)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without adding special tokens.

        Special tokens that appear literally in the text map to their ids. Null or empty text
        produces an empty array, and invalid UTF-8 bytes are read as U+FFFD.
        """
        codec = self._codec

        @arrow_udf("array<int>")
        def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return codec.value.encode(text_batches)

        # Mark the UDF nondeterministic so the optimizer does not rerun it per column reference.
        return encode.asNondeterministic()(make_valid_utf8(coalesce(text, lit(""))))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        A null array decodes to an empty string. Null and unknown ids are skipped, and incomplete
        UTF-8 sequences become U+FFFD.
        """
        codec = self._codec

        @arrow_udf("string")
        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return codec.value.decode(id_batches)

        return decode(coalesce(ids, array()).try_cast("array<int>"))
