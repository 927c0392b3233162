"""Read and write WARC 1.1 records, using one gzip member per record to allow byte-range reads."""

import base64
import gzip
import hashlib
import uuid
from itertools import chain
from urllib.parse import quote

import pyarrow as pa

from tallyloom.llm.kernels.files import Folder

FILE_BYTES = 2**30
COMPRESSION_LEVEL = 3
_MAX_BUFFERED_BYTES = 2**23
_MAX_BUFFERED_ROWS = 256

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_PLACEHOLDER_URI = "about:invalid"

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "content": pa.binary(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return _PLACEHOLDER_URI if url is None else quote(url, _URI_SAFE_CHARS)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _parse_headers(message: bytes) -> tuple[dict, bytes]:
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _build_compressed_record(
    record_type: str, date: str, headers: dict, body: bytes
) -> tuple[str, bytes]:
    """Build a WARC record and return its generated ID and gzip-compressed bytes."""
    record_id = f"<{uuid.uuid4().urn}>"
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    header_bytes = _format_headers(
        "WARC/1.1", {**base_headers, **headers, "Content-Length": len(body)}
    )
    return record_id, gzip.compress(
        header_bytes + body + b"\r\n\r\n", COMPRESSION_LEVEL, mtime=0
    )


def _build_capture(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's index entry and record: a revisit if `original` is set, else a response."""
    payload = page.pop("data", b"")
    original = page.pop("original", None)
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        record_type = "revisit"
        size = original["payload_bytes"]
        digest = original["payload_digest"]
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
        headers["WARC-Refers-To-Page-ID"] = original["page_id"]
    else:
        record_type = "response"
        size = len(payload)
        digest = _digest(payload)
    headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    headers["Content-Type"] = "application/http;msgtype=response"
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    record_id, compressed = _build_compressed_record(
        record_type,
        date,
        headers,
        _format_headers("HTTP/1.1 200 OK", http_headers) + payload,
    )
    page.update(
        record_id=record_id,
        record_type=record_type,
        payload_bytes=size,
        payload_digest=digest,
    )
    return page, compressed


def write_records(batches, uri: str, date: str):
    """Write pages as WARC records and yield CAPTURE_SCHEMA batches with one row per page.

    Each input row must have page_id, url and either `data` or `original`.
    """
    chunks = (
        b[i : i + _MAX_BUFFERED_ROWS]
        for b in batches
        for i in range(0, b.num_rows, _MAX_BUFFERED_ROWS)
    )
    warcinfo = {
        "Content-Type": "application/warc-fields"
    }, b"format: WARC File Format 1.1\r\n"
    for first_chunk in chunks:
        file_name, stream = Folder(uri).create(".warc.gz")
        with stream:
            stream.write(_build_compressed_record("warcinfo", date, *warcinfo)[1])
            for chunk in chain([first_chunk], chunks):
                captures = []
                for capture, compressed in (
                    _build_capture(page, date) for page in chunk.to_pylist()
                ):
                    location = {
                        "file": file_name,
                        "offset": stream.tell(),
                        "length": stream.write(compressed),
                    }
                    captures.append(capture | location)
                yield pa.RecordBatch.from_pylist(captures, CAPTURE_SCHEMA)
                if stream.tell() >= FILE_BYTES:
                    break


def parse_record(compressed: bytes) -> dict:
    """Parse a compressed response or revisit record into a RECORD_SCHEMA row.

    Raises ValueError if a response's payload does not match its declared digest.
    """
    headers, body = _parse_headers(gzip.decompress(compressed))
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URI
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def read_records(batches, uri: str):
    """Read the record at each (file, offset, length) and yield RECORD_SCHEMA batches."""
    with Folder(uri) as folder:
        records, buffered_bytes = [], 0
        for location in (
            location for batch in batches for location in batch.to_pylist()
        ):
            compressed = folder.read(
                location["file"], location["offset"], location["length"]
            )
            records.append(parse_record(compressed))
            buffered_bytes += location["length"] + records[-1]["payload_bytes"]
            if buffered_bytes >= _MAX_BUFFERED_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
