"""Assemble WARC records into captures: a response or revisit with its request and metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    min_by,
    struct,
    when,
)

from kilohour.session import materialize

_RESPONSE_FIELDS = (
    "headers",
    "http_head",
    "payload",
    "payload_bytes",
    "payload_sha256",
)


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit record from `read_records`.

    The output has `capture_id`, `record_type`, `target_uri`, `archive` and the structs `request`,
    `response`, `metadata` and, for a revisit, `original`, which describes the capture that holds
    the payload. Records are joined on `WARC-Concurrent-To` in either direction, so they may appear
    in any order and in different archives.

    Missing related records yield nulls, and orphaned ones are dropped. If a capture has multiple
    request or metadata records, the one with the lowest id is used. Captures are not deduplicated.
    The input is materialized once so that each join reads only the columns it needs.
    """
    records_df = materialize(records_df)
    responses_df = records_df.where(col("record_type").isin("response", "revisit"))
    captures_df = responses_df.withColumnRenamed("record_id", "capture_id").join(
        _get_requests_and_metadata(records_df, responses_df), "capture_id", "left"
    )
    # Build the struct last so column pruning keeps unselected payloads out of the shuffles.
    return _resolve_revisits(captures_df).select(
        "capture_id",
        "record_type",
        "target_uri",
        "archive",
        "request",
        struct(*_RESPONSE_FIELDS).alias("response"),
        "metadata",
        "original",
    )


def _get_requests_and_metadata(
    records_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return the request and metadata record for each capture."""
    related_df = records_df.where(col("record_type").isin("request", "metadata"))
    capture_refs_df = responses_df.select(
        col("record_id").alias("capture_id"),
        explode("concurrent_to").alias("record_id"),
    )
    linked_df = related_df.withColumn(
        "capture_id", explode("concurrent_to")
    ).unionByName(capture_refs_df.join(related_df, "record_id"))

    def first_by_id(record_type: str, content_col: str) -> Column:
        sort_key = when(col("record_type") == record_type, col("record_id"))
        return min_by(struct("record_id", content_col), sort_key).alias(record_type)

    agg_exprs = first_by_id("request", "http_head"), first_by_id("metadata", "fields")
    return materialize(linked_df.groupBy("capture_id").agg(*agg_exprs))


def _resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Join each revisit to its original capture.

    Materializing the originals lets Spark split skewed join partitions when one has many revisits.
    """
    referenced_ids_df = captures_df.select(
        col("refers_to").alias("capture_id")
    ).distinct()
    original_struct = struct(
        "capture_id", "metadata", "payload_bytes", "payload_sha256"
    )
    originals_df = materialize(
        captures_df.join(referenced_ids_df, "capture_id")
        .groupBy(col("capture_id").alias("holder"))
        .agg(first(original_struct).alias("original"))
    )
    # Avoid null-key skew by giving each capture without a reference its own non-matching join key.
    fallback_key = concat(lit("none for "), "capture_id")
    keyed_df = captures_df.withColumn("holder", coalesce("refers_to", fallback_key))
    return keyed_df.join(originals_df, "holder", "left")
