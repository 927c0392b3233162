"""Broadcast tokenizers to executors. Tokenizer files are read on the driver.

A binary `ids` column holds little-endian uint32 values, readable with `numpy.frombuffer`.
"""

import pickle
from collections.abc import Callable
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tallyloom.llm.kernels.word_memo import CachingTokenizer


class _PickledWithCode:
    """Wrapper that unpickles to the wrapped value, even where its class is not installed."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_path: str,
    factory: Callable[[str], object] = CachingTokenizer,
) -> Broadcast:
    """Broadcast the encoder that `factory` builds from the contents of a `tokenizers` file.

    Its size does not depend on the corpus. Workers reuse a broadcast across tasks, so the encoder's
    cache persists between them.
    """
    return spark.sparkContext.broadcast(
        _PickledWithCode(factory(Path(tokenizer_path).read_text("utf-8")))
    )
