"""Write pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
)

from kilohour.session import materialize

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "page-id"

_LINE_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = r"^(?:[^:/?#]+://([^/?#]*))?/?([^#]*)"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a request, a response or revisit, and a metadata record per page to a new directory.

    `pages` must have `page_id`, `url` and `html`; other columns are ignored. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID gets the response record
    and the others get revisit records referring to it. Rows that tie for the smallest ID or have a
    null ID are written as responses. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Duplicate input rows are written again as the same capture.

    Each task writes one gzip file through Spark's output committer, so task retries leave no
    partial or duplicate output.
    """
    captures = pages.select(
        "page_id",
        regexp_replace(coalesce("url", lit("about:blank")), r"\s", "%20").alias("url"),
        coalesce("html", lit("")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    capture_key = to_json(struct("page_id", "url", "digest"))
    captures = captures.withColumn("capture", sha1(capture_key))
    revisit_targets = materialize(
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .where("page_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "capture", "url")).alias("first"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (
        captures.join(revisit_targets, "digest", "left")
        .withColumn(
            "original", when(col("page_id") > col("first.page_id"), col("first"))
        )
        .select(
            explode(
                array(
                    _build_request_record(date),
                    _build_response_record(date),
                    _build_metadata_record(date),
                )
            )
        )
        .write.option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip", lineSep=2 * _LINE_END)
    )


def _build_request_record(date: str) -> Column:
    host, path = (regexp_extract("url", _URL_PARTS, group) for group in (1, 2))
    block = _format_header(concat(lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host})
    return _build_concurrent_record(
        "request", "application/http;msgtype=request", date, block
    )


def _build_metadata_record(date: str) -> Column:
    block = _format_fields({PAGE_ID_FIELD: col("page_id")})
    return _build_concurrent_record("metadata", "application/warc-fields", date, block)


def _build_concurrent_record(
    warc_type: str, content_type: str, date: str, block: Column
) -> Column:
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": _record_id("capture", warc_type),
        "WARC-Concurrent-To": _record_id("capture", "response"),
        "Content-Type": content_type,
    }
    return _build_record(fields, date, block)


def _build_response_record(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    header = _format_header(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture", "response"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original.capture", "response"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": "application/http;msgtype=response",
    }
    return _build_record(
        fields, date, concat(header, when(is_revisit, "").otherwise(col("payload")))
    )


def _build_record(fields: dict[str, Column | str], date: str, block: Column) -> Column:
    common_fields = {"WARC-Date": date, "WARC-Target-URI": col("url")}
    header = _format_header(
        lit("WARC/1.1"),
        fields | common_fields | {"Content-Length": octet_length(block)},
    )
    return concat(header, block)


def _format_header(start_line: Column, fields: dict[str, Column | str]) -> Column:
    return concat(start_line, lit(_LINE_END), _format_fields(fields), lit(_LINE_END))


def _format_fields(fields: dict[str, Column | str]) -> Column:
    """Format fields as `name: value` lines, skipping null values."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"), lit(_LINE_END))
        for name, value in fields.items()
    )
    return concat_ws("", *lines)


def _record_id(capture_col: str, warc_type: str) -> Column:
    """Build a deterministic, name-based UUID so rewriting the same pages yields the same IDs."""
    digest = sha1(concat(capture_col, lit(warc_type)))
    return regexp_replace(
        digest, "(.{8})(.{4})(...)(...)(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )
