"""Shared helpers for text operators, whose input is a table with `doc_id` and `text` columns.

Null text is treated as empty, and every row is a document even if its id is null or duplicated.
Operators that pass input columns through overwrite any that share a name with an output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key() -> Column:
    """Build a non-null join key for a document.

    The key spreads duplicate texts across partitions and distinguishes texts that share an id.
    """
    return struct(
        coalesce(col("doc_id"), xxhash64("text")).alias("id"),
        F.hash("text").alias("hash"),
    )


def non_text_struct(docs_df: DataFrame) -> Column:
    """Build a struct of all columns except `text`, quoting names to allow special characters."""
    quoted_cols = (
        f"`{name.replace('`', '``')}`" for name in docs_df.columns if name != "text"
    )
    return struct(*quoted_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column. The struct is computed once."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
