"""Read gzipped WARC archives into a DataFrame, streaming records to bound task memory."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from kilohour.llm.arrays import SLICE_SIZE

MALFORMED = "malformed"

_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.gz` files at `path` into one row per WARC record.

    Both whole-file and per-record compression are supported. Header names are lowercased. HTTP
    messages are split into `http_head` and `payload`, with the payload size and digest computed
    from the bytes read. WARC fields blocks are also parsed into `fields`. A record that is
    truncated or has no content length gets the type `malformed` and its raw bytes as the payload,
    and parsing continues with the next record or file.
    """
    # Gzip files are not splittable, so a single task reads all of a file's fragments in order.
    fragments = spark.read.text(
        path, lineSep=_RECORD_START.decode(), pathGlobFilter="*.gz"
    )
    return fragments.select(
        "_metadata.file_path", col("value").cast("binary")
    ).mapInArrow(_parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (archive.as_py(), fragment.as_py())
        for batch in batches
        for archive, fragment in zip(*batch.columns)
    )
    buffer, buffer_bytes = [], 0
    for archive, fragments in groupby(rows, itemgetter(0)):
        for record in _parse_records(map(itemgetter(1), fragments)):
            buffer.append(record | {"archive": archive})
            buffer_bytes += len(record["payload"]) + 1000
            if buffer_bytes >= 4 * SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_records(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Reassemble records using Content-Length, since a payload may contain the record delimiter."""
    if preamble := next(fragments):
        yield {"record_type": MALFORMED, "payload": preamble}
    for fragment in fragments:
        record = bytearray(_RECORD_START + fragment)
        while (end := record.find(_BLANK_LINE)) < 0 and _append_next_fragment(
            record, fragments
        ):
            pass
        headers = _parse_header_fields(record[:end].partition(b"\r\n")[2])
        length = dict(headers).get("content-length", "")
        if end >= 0 and length.isdecimal():
            start = end + len(_BLANK_LINE)
            end = end + len(_BLANK_LINE) + int(length)
            while len(record) < end and _append_next_fragment(record, fragments):
                pass
            if len(record) >= end:
                yield _build_record_row(headers, bytes(record[start:end]))
                continue
        yield {"record_type": MALFORMED, "payload": bytes(record)}


def _append_next_fragment(record: bytearray, fragments: Iterator[bytes]) -> bool:
    fragment = next(fragments, None)
    if fragment is not None:
        record += _RECORD_START + fragment
    return fragment is not None


def _build_record_row(header_fields: Iterable[tuple[str, str]], block: bytes) -> dict:
    headers = dict(header_fields)
    content_type = headers.get("content-type", "")
    http_head = None
    fields = None
    if content_type.startswith("application/http"):
        header_bytes, _, block = block.partition(_BLANK_LINE)
        http_head = header_bytes.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        fields = dict(_parse_header_fields(block))
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "fields": fields,
        "payload": block,
        "payload_bytes": len(block),
        "payload_sha256": hashlib.sha256(block).hexdigest(),
    }


def _parse_header_fields(raw_headers: bytes | bytearray) -> list[tuple[str, str]]:
    unfolded = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n"))
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]
