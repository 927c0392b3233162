"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit in one task, and merging it across tasks would take one
shuffle per byte of the repeat length. The corpus is therefore first partitioned into *buckets* so
that identical windows are always co-located:

1. Each window gets an *anchor*, a hash that depends only on its bytes. A window with a unique
   anchor cannot be a duplicate and is pruned.
2. The remaining windows are routed by `home`, a routing key derived from one occurrence of their
   anchor. A copied passage has one routing key, so it is shuffled as a single segment, and
   identical segments are collapsed into one row with a count.
3. Hot routing keys (those with too much text) are repartitioned, with whole windows as anchors.
4. Routing keys are hashed into buckets, which are split into shards. Each shard's BWT is built
   within a single task.
5. A bucket's BWTs are merged by interleave refinement, without the source text. The resulting
   longest common prefixes (LCPs) identify the repeated intervals.

Hashes are only used for routing: step 5 finds every removed byte, so collisions only cost time.

Multiple window lengths share these steps. Identical windows share a prefix, so each is routed like
the shortest window at the same position, and the LCPs distinguish the lengths.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import to_keyed_rows, row_key, sha256, to_utf8_bytes
from tallyloom.llm.kernels import anchors, bwt
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import get_task_count
from tallyloom.sources.scratch import materialize, materialized, save_with_metrics

# Average text size per bucket, and the size above which a routing key is repartitioned.
BUCKET_BYTES = 2**19
HOT_ANCHOR_BYTES = 2**20
SHARDS_PER_BUCKET = 4
BUCKETS_PER_TASK = 4
MAX_WINDOW = 2**19

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_SHARDS_SCHEMA = (
    "bucket bigint, symbols binary, "
    "strings array<struct<key: binary, copies: bigint, starts: bigint, size: bigint, head: bigint>>"
)
_COVERED_BYTES_EXPR = """aggregate(
    counted,
    struct(0L AS total, 0L AS stop),
    (seen, span) -> struct(
        seen.total + greatest(span.stop - greatest(span.start, seen.stop), 0) AS total,
        greatest(seen.stop, span.stop) AS stop
    )
).total"""


class _RoutingConfig(NamedTuple):
    """Anchor length, windows per routing key, and maximum gap within a segment."""

    anchor_bytes: int
    home_windows: int
    gap_windows: int


@materialized
def _candidate_segments(
    texts: DataFrame, windows: Sequence[int], routing: _RoutingConfig
) -> DataFrame:
    """Return key, copies, offset, home, starts, data and `digest` for segments that may repeat."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    find_runs = partial(
        anchors.anchor_runs, window=min(windows), anchor_bytes=routing.anchor_bytes
    )
    runs = texts.mapInArrow(
        find_runs, f"{key_ddl}, start int, stop int, anchor bigint, weight bigint"
    )
    runs, size, _ = save_with_metrics(runs, materialize)

    routing_key = expr(f"min(xxhash64(key, start div {routing.home_windows})) AS home")
    anchor_routes = (
        runs.groupBy("anchor")
        .agg(routing_key, expr("sum(weight) AS total"))
        .filter("total > 1")
    )
    candidate_runs = (
        skew_aware_join(runs, anchor_routes, ["anchor"], size=size)
        .groupBy("key")
        .agg(expr("sort_array(collect_set(struct(start, stop, home))) AS runs"))
    )
    segments = texts.join(candidate_runs, "key").mapInArrow(
        partial(anchors.cut_segments, window=max(windows), gap=routing.gap_windows),
        f"{key_ddl}, copies bigint, offset bigint, home bigint, starts bigint, data binary",
    )
    return segments.withColumn(
        "digest", sha256(expr("binary(string(starts) || ':') || data"))
    )


def _find_segment_repeats(
    segments: DataFrame, windows: Sequence[int], total_bytes: int
) -> DataFrame:
    """Return key, window, start and stop of repeats in distinct segments sharing a routing key."""
    bucket = pmod(xxhash64("home"), lit(total_bytes // BUCKET_BYTES + 1))
    shard = pmod(xxhash64("key"), lit(SHARDS_PER_BUCKET))
    num_partitions = get_task_count(
        segments.sparkSession, total_bytes, BUCKETS_PER_TASK * BUCKET_BYTES, 4
    )

    def merge_bucket(shards: pa.Table) -> pa.Table:
        return bwt.merge_shards(shards, windows)

    return (
        segments.withColumns({"bucket": bucket, "shard": shard})
        .select("bucket", "shard", "key", "data", "copies", "starts")
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(bwt.transform_shard, _SHARDS_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, "key binary, window int, start bigint, stop bigint")
    )


def _find_repeat_ranges(
    texts: DataFrame, windows: Sequence[int], fine: bool = False
) -> DataFrame:
    """Return ranges (key, window, start, stop) covering the repeats in (key, data, copies) rows."""
    coarse_routing = _RoutingConfig((min(windows) + 1) // 2, 2**16, max(windows) - 1)
    # With fine routing, a key only receives substrings of its 64 windows, which bounds its load.
    segments = _candidate_segments(
        texts, windows, _RoutingConfig(min(windows), 64, 0) if fine else coarse_routing
    )
    deduped = segments.groupBy("home", col("digest").alias("key"), "starts", "data")
    deduped = materialize(deduped.agg(expr("sum(copies) AS copies")))
    bytes_per_key = deduped.groupBy("home").agg(expr("sum(length(data)) AS load"))
    bytes_per_key, _, metrics = save_with_metrics(
        bytes_per_key, materialize, all=F.sum("load"), most=F.max("load")
    )

    if not fine and (metrics["most"] or 0) > HOT_ANCHOR_BYTES:
        hot_keys = bytes_per_key.filter(col("load") > HOT_ANCHOR_BYTES)
        deduped = materialize(skew_aware_join(deduped, hot_keys, ["home"], "left"))
        repeats = _find_segment_repeats(
            deduped.filter("load IS NULL"), windows, metrics["all"]
        )
        # Process each length separately: a short window does not bound the bytes that follow it.
        for window in windows:
            data_expr = f"substring(data, 1, int(starts) + {window - 1}) AS data"
            hot_segments = deduped.filter("load IS NOT NULL").selectExpr(
                "key", data_expr, "copies"
            )
            repeats = repeats.unionByName(
                _find_repeat_ranges(hot_segments, [window], fine=True)
            )
    else:
        repeats = _find_segment_repeats(deduped, windows, metrics["all"] or 0)

    segment_offsets = segments.select("key", "offset", "digest")
    joined = skew_aware_join(
        segment_offsets, repeats.withColumnRenamed("key", "digest"), ["digest"]
    )
    return joined.selectExpr(
        "key", "window", "offset + start AS start", "offset + stop AS stop"
    )


@materialized
def _ranges_by_document(docs: DataFrame, window: int, counted: int) -> DataFrame:
    """Return key, repeated `ranges` at length `window`, and repeated byte count at length `counted`."""

    def collect_ranges(length: int) -> Column:
        matching_range = when(col("window") == length, struct("start", "stop"))
        return sort_array(collect_set(matching_range))

    copies = lit(1).cast("bigint")
    texts = docs.select(
        row_key().alias("key"), to_utf8_bytes().alias("data"), copies.alias("copies")
    )
    return (
        _find_repeat_ranges(texts, sorted({window, counted}))
        .groupBy("key")
        .agg(
            collect_ranges(window).alias("ranges"),
            collect_ranges(counted).alias("counted"),
        )
        .selectExpr("key", "ranges", f"{_COVERED_BYTES_EXPR} AS n_repeated")
    )


def _remove_repeated_spans(
    docs: DataFrame, window: int, counted: int, whole_characters: bool
) -> DataFrame:
    """Return each document's `row`, with `n_repeated` and `cut` (spans, kept bytes) if it has repeats."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW}, not {window}")
    if not 1 <= counted <= window:
        raise ValueError(f"report_bytes must be between 1 and {window}, not {counted}")

    @arrow_udf(f"struct<spans: {_SPANS_TYPE}, kept: binary>")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return anchors.remove_spans(texts, ranges, whole_characters)

    rows = to_keyed_rows(docs).join(
        _ranges_by_document(docs, window, counted), "key", "left"
    )
    affected_text = when(F.size("ranges") > 0, to_utf8_bytes("row.text"))
    # Mark the UDF nondeterministic so the optimizer does not run it twice when its result is filtered.
    remove_spans_once = remove_spans.asNondeterministic()
    return rows.select(
        "row", "n_repeated", remove_spans_once(affected_text, "ranges").alias("cut")
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, report_bytes: int | None = None
) -> DataFrame:
    """Return doc_id, n_bytes, the maximal repeated `spans` and the `kept` bytes of each document.

    A byte of the UTF-8 text is repeated if it lies in a substring of `min_bytes` that also occurs
    elsewhere, in the same document or another. All occurrences count, including overlapping ones,
    and matches never cross document boundaries. Spans are half-open byte ranges [start, stop).

    Null, empty and short texts have no spans. Duplicate rows count as repeats of each other, and
    rows with duplicate or null ids are still treated as separate documents.

    Passing a shorter length as `report_bytes` adds `n_repeated`, the number of bytes repeated at
    that length, including those in the spans. It does not affect `spans` or `kept`.
    """
    report_window = min_bytes if report_bytes is None else report_bytes
    result = _remove_repeated_spans(
        docs.select("doc_id", "text"), min_bytes, report_window, whole_characters=False
    ).select(
        "row.doc_id",
        F.length(to_utf8_bytes("row.text")).cast("bigint").alias("n_bytes"),
        coalesce("cut.spans", array().cast(_SPANS_TYPE)).alias("spans"),
        coalesce("cut.kept", to_utf8_bytes("row.text")).alias("kept"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
    )
    return result.drop("n_repeated") if report_bytes is None else result


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each document's text.

    A character is removed if any of its bytes is, so the text stays valid UTF-8. A document is
    dropped if all its text is removed. Other columns and documents without repeats are unchanged.
    """
    deduped_text = coalesce(col("cut.kept").cast("string"), "row.text")
    rows = _remove_repeated_spans(docs, min_bytes, min_bytes, whole_characters=True)
    rows = rows.filter("NOT length(cut.kept) <=> 0")
    return rows.select(col("row").withField("text", deduped_text).alias("row")).select(
        "row.*"
    )
