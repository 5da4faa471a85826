"""Jobs that apply each corpus operator to a full table and return row-level reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from kilohour.llm import bpe
from kilohour.llm.captures import assemble_captures
from kilohour.llm.inputs import (
    limit_arrow_batch_size,
    read_texts,
    resolve_tokenizer_path,
)
from kilohour.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from kilohour.llm.licenses import scan_licenses
from kilohour.llm.packing import pack_documents
from kilohour.llm.pii import (
    RULE_BASED_KIND_NAMES,
    find_personal_data,
    fit_span_classifier,
)
from kilohour.llm.quality import fit_quality_model, score_quality
from kilohour.llm.secret_scan import KNOWN_KINDS, find_secrets
from kilohour.llm.simhash import find_near_duplicate_groups
from kilohour.llm.spans import format_spans, filter_by_kind
from kilohour.llm.substrings import remove_duplicate_substrings
from kilohour.llm.tokenizer import ByteTokenizer
from kilohour.llm.top_k import quantize, top_inner_products
from kilohour.llm.warc_reader import read_records
from kilohour.llm.warc_writer import PAGE_ID_FIELD, write_archives
from kilohour.sources.inputs import read_with_inferred_schema
from kilohour.sources.tables import output_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, quantizing to steps of 1/64."""
    embeddings_df = read_with_inferred_schema(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of license names in each document and any notices it contains."""
    scanned_df = scan_licenses(
        read_texts(spark, data_dir), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    name_matches = F.filter(
        "licenses", lambda match: match["template"] < len(NAME_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return the resulting captures."""
    limit_arrow_batch_size(spark)
    archive_dir = (output_folder(spark, output_dir) / "archives").path
    write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
    )
    return assemble_captures(read_records(spark, archive_dir)).select(
        col("metadata.fields")[PAGE_ID_FIELD].cast("long").alias("page_id"),
        coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_sha256", "response.payload_sha256").alias(
            "payload_digest"
        ),
        "record_type",
        col("original.metadata.fields")[PAGE_ID_FIELD].cast("long").alias("refers_to"),
    )


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed by substring deduplication and hash each document's retained text."""
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return remove_duplicate_substrings(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts for the rule-based kinds."""
    docs_df = read_texts(spark, data_dir)
    pii_df = find_personal_data(docs_df, fit_span_classifier(docs_df))
    return _build_span_report(pii_df, col("personal_data"), RULE_BASED_KIND_NAMES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and keep/drop decisions from rules and a model trained on `labels`."""
    docs_df = read_texts(spark, data_dir)
    model = fit_quality_model(
        docs_df, read_with_inferred_schema(spark, data_dir, "labels")
    )
    return score_quality(docs_df, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document, with counts for the known formats."""
    return _build_span_report(
        find_secrets(read_texts(spark, data_dir)), col("secrets"), KNOWN_KINDS
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each segment's sequence and offset."""
    tokenizer = ByteTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return bpe.round_trip(read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    docs_df: DataFrame, spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return docs_df.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
