import base64
import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pytest
from tallyloom.llm.capture_index import url_key
from tallyloom.llm.kernels import sorted_blocks, warc_records
from tallyloom.llm.kernels.files import Folder


def test_url_key_starts_with_reversed_host(spark):
    expected_keys = {
        "https://me@Blog.example.org:443/A?b#c": "org,example,blog)/A?b",
        "http://example.org:8080": "org,example:8080)/",
        "not a url": ")not%20a%20url",
        None: ")",
    }
    urls = spark.createDataFrame(list(zip(expected_keys)), "url string")
    assert dict(urls.select("url", url_key()).collect()) == expected_keys


def test_key_lookup_reads_only_candidate_blocks(tmp_path, monkeypatch):
    lines = [f"key{n // 3:04d} {n}" for n in range(3000)]
    (part_metadata,) = sorted_blocks.write_part(
        [pa.record_batch({"line": lines})], str(tmp_path), 10
    )
    with Folder(str(tmp_path)) as folder:
        reader = sorted_blocks.PartReader(
            folder, *(part_metadata[c][0].as_py() for c in ("blocks", "directory"))
        )
        read_calls, original_read = [], folder.read
        monkeypatch.setattr(
            folder,
            "read",
            lambda *args: read_calls.append(args) or original_read(*args),
        )
        assert list(reader.between("key0503", "key0503")) == lines[1509:1512]
    assert len(read_calls) == 2


def test_corrupted_payload_fails_digest_check(tmp_path):
    page = pa.record_batch(
        {"page_id": [1], "url": ["http://a.org/"], "data": [b"payload"]}
    )
    (captures,) = warc_records.write_records(
        [page], str(tmp_path), "2024-01-01T00:00:00Z"
    )
    (capture,) = captures.to_pylist()
    record = gzip.decompress(
        Path(tmp_path, capture["file"]).read_bytes()[capture["offset"] :]
    )
    # Deliberately corrupt the payload so it no longer matches its digest.
    with pytest.raises(ValueError, match="digest"):
        warc_records.parse_record(
            gzip.compress(record.replace(b"\npayload", b"\npayl0ad"))
        )
