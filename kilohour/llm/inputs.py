"""Input tables and tokenizer files for the corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kilohour.sources.inputs import read_with_inferred_schema

BATCH_BYTES = 1 << 24

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` from the `documents` table."""
    limit_arrow_batch_size(spark)
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 16 MiB, unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
