"""Two-level index that maps URLs to capture locations in web archives.

Captures are CDXJ lines sorted by a URL key that starts with the reversed host, so a site's pages
are contiguous. The lines are stored in compressed blocks, and a sparse directory holds each
block's first key. A lookup binary-searches the directory, then issues range reads for the few
candidate blocks. The index has one part per sort task, and each search task loads one part's
directory at a time.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    struct,
    to_json,
    when,
)

from tallyloom.llm.corpus import resolve_uri, null_to_empty
from tallyloom.llm.kernels import sorted_blocks
from tallyloom.llm.urls import split_url
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.outputs import write_table

BLOCK_LINES = 1000
# Longer keys are truncated and suffixed with a digest of the full key to bound directory size.
MAX_KEY_LENGTH = 512

_PARTS_SCHEMA = "first string, last string, blocks string, directory string"
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, file string, "
    "offset bigint, length bigint"
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def _key(host: Column, suffix: Column) -> Column:
    hostname = regexp_replace(host, r"^.*@|:\d*$", "")
    port = regexp_extract(host, r":(?!80$|443$)\d+$", 0)
    key = concat(array_join(reverse(split(hostname, r"\.")), ","), port, suffix)
    key = regexp_replace(key, r"[\x00-\x20]", "%20")
    truncated_key = concat(left(key, lit(MAX_KEY_LENGTH)), sha2(key, 256))
    return when(length(key) > MAX_KEY_LENGTH, truncated_key).otherwise(key)


def url_key(url: str = "url") -> Column:
    """Build a SURT-style sort key for a URL.

    For example, `https://Blog.example.org:443/a?b#c` becomes `org,example,blog)/a?b`. The scheme,
    user info, default port and fragment are ignored. Non-URL values are appended to an empty host.
    """
    host, path, query = split_url(url)
    suffix = concat(when(path == "", "/").otherwise(path), query)
    suffix = when(null_to_empty(url).contains("://"), suffix).otherwise(
        null_to_empty(url)
    )
    return _key(host, concat(lit(")"), suffix))


class CaptureIndex:
    """CDXJ capture index stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = resolve_uri(spark, f"{path}/files")

    def write(self, captures: DataFrame, timestamp: str) -> None:
        """Overwrite the index. Captures of the same URL may span multiple parts."""
        fields = [field.split()[0] for field in _CAPTURE_SCHEMA.split(",")]
        keyed = captures.select(
            url_key().alias("key"), to_json(struct(*fields)).alias("value")
        )
        lines = (
            keyed.repartitionByRange(
                get_shuffle_partitions(self._spark), "key", "value"
            )
            .sortWithinPartitions("key", "value")
            .select(concat_ws(" ", "key", lit(timestamp), "value").alias("line"))
        )
        write_part = partial(
            sorted_blocks.write_part, uri=self._files, block_lines=BLOCK_LINES
        )
        write_table(lines.mapInArrow(write_part, _PARTS_SCHEMA), self._path, "parts")

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return captures whose key matches any input `url`. Each capture is returned once."""
        keys = urls.select(url_key().alias("low")).distinct()
        return self._between(keys.withColumn("high", col("low")))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the distinct captures for any input `domain` or its subdomains, on any port."""
        domain_keys = domains.select(
            _key(lower("domain"), lit("")).alias("name")
        ).dropna()
        prefixes = domain_keys.select(
            "name", explode(lit([")", ",", ":"])).alias("mark")
        )
        prefixes = prefixes.select(concat("name", "mark").alias("low")).distinct()
        upper_bound = concat("low", lit(_MAX_UNICODE_CHAR))
        return self._between(prefixes.withColumn("high", upper_bound)).distinct()

    def _between(self, ranges: DataFrame) -> DataFrame:
        # Safe to collect: one small row per part, and at most one part per shuffle partition.
        part_rows = (
            self._spark.read.schema(_PARTS_SCHEMA)
            .parquet(f"{self._path}/parts")
            .collect()
        )
        parts = [part.asDict() for part in sorted(part_rows)]
        route = partial(sorted_blocks.route_ranges, parts=parts)
        search = partial(sorted_blocks.search_parts, uri=self._files, parts=parts)
        lines = (
            ranges.mapInArrow(route, "part bigint, low string, high string")
            .repartitionById(max(len(parts), 1), col("part").cast("int"))
            .sortWithinPartitions("part", "low")
            .mapInArrow(search, "line string")
        )
        capture = from_json(split("line", " ", 3)[2], _CAPTURE_SCHEMA)
        return lines.select(inline(array(capture)))
