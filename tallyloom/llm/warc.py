"""Web archives in the WARC format, with payload deduplication and a URL index."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.capture_index import CaptureIndex
from tallyloom.llm.corpus import resolve_uri, sha256, to_utf8_bytes
from tallyloom.llm.kernels import warc_records
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize, scratch_scope

# Requested records in the same file range of this size are read by the same task.
READ_RANGE_BYTES = 2**20


class WebArchive:
    """Reads and writes the WARC files under `path` and their `index`.

    A file is part of the archive only once the index references it. The index is committed last.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = resolve_uri(spark, f"{path}/records")
        self.index = CaptureIndex(spark, f"{path}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Overwrite the archive with one record per page, using its UTF-8 html as the payload.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
        largest id gets a response record and the rest, including duplicate rows, get revisit
        records. Null html becomes an empty payload, a null id sorts lowest, and a null url is
        stored and looked up as null.
        """
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        write_records = partial(
            warc_records.write_records, uri=self._files, date=warc_date
        )

        def write_warc(df: DataFrame) -> DataFrame:
            schema = from_arrow_schema(warc_records.CAPTURE_SCHEMA)
            return materialize(df.mapInArrow(write_records, schema))

        payloads = pages.select(
            col("page_id").cast("bigint"), "url", to_utf8_bytes("html").alias("data")
        )
        payloads = payloads.withColumn("content", sha256("data"))
        dedup_candidates = payloads.where(length("data") >= min_revisit_bytes)
        response_pages = top_k_per_group(
            dedup_candidates, "content", [desc("page_id"), "url"], 1
        ).drop("place")
        if min_revisit_bytes > 0:
            response_pages = response_pages.unionByName(
                payloads.where(length("data") < min_revisit_bytes)
            )

        with scratch_scope():
            responses = write_warc(response_pages)
            key_columns = ["page_id", "url", "content"]
            duplicates = materialize(
                dedup_candidates.select(key_columns).exceptAll(
                    responses.select(key_columns)
                )
            )
            original = struct(
                "page_id", "url", "record_id", "payload_bytes", "payload_digest"
            )
            originals = responses.select("content", original.alias("original"))
            revisits = write_warc(skew_aware_join(duplicates, originals, ["content"]))
            self.index.write(responses.union(revisits), f"{capture_time:%Y%m%d%H%M%S}")

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records located by an `index` lookup, using one range read per record.

        Returns page_id, url (percent-encoded where a URI requires it), record_type, payload_bytes
        and payload_digest (base32 SHA-1). Response records include their `payload`. Revisit records
        have none, and `refers_to` holds the page_id of the original response.
        """
        range_id = expr(f"offset div {READ_RANGE_BYTES}")
        return (
            captures.select("file", "offset", "length")
            .repartition(get_shuffle_partitions(self._spark), "file", range_id)
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(warc_records.read_records, uri=self._files),
                from_arrow_schema(warc_records.RECORD_SCHEMA),
            )
        )
