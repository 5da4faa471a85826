from __future__ import annotations

import gzip

from kilohour.llm.captures import assemble_captures
from kilohour.llm.jobs import archive_round_trip
from kilohour.llm.warc_reader import read_records
from tests.comparing import collect_records


def make_warc_record(record_type, record_id, block, *extra_headers):
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *extra_headers,
    ]
    headers += [
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def test_assembles_captures_across_files_with_links_in_either_direction(
    spark, tmp_path
):
    payload = bytes(range(256)) + b"WARC/1.0\r\n\r\n"
    # Synthetic archives with two intentionally malformed records.
    files = {
        "one": [
            make_warc_record(
                "metadata", "m1", b"fetch-ms: 7\r\n", "WARC-Concurrent-To: <r1>"
            ),
            make_warc_record("request", "q1", b"GET /1 HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "request",
                "orphan",
                b"GET /0 HTTP/1.1\r\n\r\n",
                "WARC-Concurrent-To: <r0>",
            ),
            make_warc_record(
                "revisit", "r2", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <r1>"
            ),
            make_warc_record("response", "cut", b"HTTP/1.1 200 OK\r\n\r\nlost")[:-7],
        ],
        "two": [
            b"WARC/1.0\r\nWARC-Type: response\r\n\r\n",
            make_warc_record(
                "response",
                "r1",
                b"HTTP/1.1 200\r\n\r\n" + payload,
                "WARC-Concurrent-To: <q1>",
            ),
            make_warc_record(
                "request", "q2", b"GET /2 HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r2>"
            ),
            make_warc_record("revisit", "r3", b"", "WARC-Refers-To: <elsewhere>"),
        ],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    records = read_records(spark, str(tmp_path))
    assert records.where("record_type = 'malformed'").count() == 2

    first, second, third = collect_records(assemble_captures(records), "capture_id")
    assert first["response"]["payload"] == payload and first["original"] is None
    assert first["request"]["http_head"] == "GET /1 HTTP/1.1"
    assert first["metadata"]["fields"] == [("fetch-ms", "7")]
    assert second["request"]["record_id"] == "<q2>" and second["metadata"] is None
    assert second["original"]["payload_bytes"] == len(payload)
    assert third["request"] is third["original"] is None
