"""Filter a large stored table by a set of keys without shuffling the whole table."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyloom.operators.skew import fits_broadcast, skew_aware_join
from tallyloom.sources.scratch import materialize, save_with_metrics

# Maximum size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
BLOOM_MAX_WORDS = 2**22
BLOOM_WORDS_PER_KEY = 4
BLOOM_NUM_HASHES = 6


def apply_bloom_filter(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Filter `df` with a size-capped Bloom filter of `keys`. False positives may remain."""
    keys = keys.select(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    num_words = min(BLOOM_WORDS_PER_KEY * max(num_keys, 1), BLOOM_MAX_WORDS)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({key_hash}, {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >>> {58 - 6 * i} & 63))"
        for i in range(BLOOM_NUM_HASHES)
    )
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        expr(f"bit_or({bitmask}) AS sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & expr(
        f"({bitmask}) & ~sieve_bits = 0"
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys` on all columns of `keys`.

    The min/max key bounds are pushed down to the scan, enabling data skipping in sorted files.
    A small key set is then broadcast directly. A large one is broadcast as a Bloom filter, and only
    the rows that pass it are shuffled, with hot keys salted.
    """
    key_cols, dtypes = keys.columns, dict(df.dtypes)
    keys = keys.select(*(col(name).cast(dtypes[name]) for name in key_cols)).distinct()
    size_exprs = [
        f"octet_length({c}) div 8 + 2" if dtypes[c] == "string" else "1"
        for c in key_cols
    ]
    metrics = {"values": expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")}
    for name in key_cols:
        metrics |= {f"least_{name}": F.min(name), f"greatest_{name}": F.max(name)}
    keys, num_keys, stats = save_with_metrics(keys, **metrics)

    bounds = (
        col(c).between(stats[f"least_{c}"], stats[f"greatest_{c}"]) for c in key_cols
    )
    df = df.filter(reduce(and_, bounds))
    if fits_broadcast(stats["values"], 1):
        return df.join(broadcast(keys), key_cols, "left_semi").select(df.columns)
    candidates = materialize(apply_bloom_filter(df, keys, num_keys))
    return skew_aware_join(candidates, keys, key_cols, "left_semi").select(df.columns)
