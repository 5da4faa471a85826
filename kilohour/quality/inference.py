"""Schema inference for CSV files that have no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    size,
    translate,
    when,
)

from kilohour.functions.csv_text import (
    field_text,
    number_values,
    raw_fields,
    text_value,
)
from kilohour.sources.csv_feeds import read_lines

_COLUMN_KEY = ["file_name", "at"]


def infer_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file and column with its inferred type and missing and text value counts.

    Types are inferred from all values: `string` if there is any text or no rows, `bigint` if all
    values are integers and none are missing, and `double` otherwise. Lines with more fields than
    their header are skipped.
    """
    lines = read_lines(spark, path).withColumn("fields", raw_fields(col("line")))
    header_columns = lines.where("line_no = 0").select(
        "file_name", "file_id", posexplode("fields").alias("at", "name")
    )
    count_columns = ["row_count", "missing_count", "text_count"]
    data_type = (
        when((col("text_count") > 0) | (col("row_count") == 0), "string")
        .when(col("whole_count") == col("row_count"), "bigint")
        .otherwise("double")
    )
    return (
        header_columns.join(
            _value_counts(lines.where("line_no > 0")), _COLUMN_KEY, "left"
        )
        .fillna(0, count_columns)
        .select(
            "file_name",
            "file_id",
            (col("at") + 1).alias("column_position"),
            translate(field_text(col("name")), " ", "_").alias("column_name"),
            data_type.alias("data_type"),
            *count_columns,
        )
    )


def _value_counts(lines: DataFrame) -> DataFrame:
    num_missing_fields = size(raw_fields(col("header_line"))) - size("fields")
    padded_fields = concat("fields", array_repeat(lit(""), num_missing_fields))
    cells = (
        lines.where(num_missing_fields >= 0)
        .select("file_name", padded_fields.alias("field"))
        .withColumn("number", number_values(col("field")))
        .select(
            "file_name", posexplode(arrays_zip("field", "number")).alias("at", "cell")
        )
        .withColumn("text", text_value(col("cell.field")))
    )
    text = col("text")
    is_integer = text.rlike(r"\A[+-]?\d+ *\z") & text.try_cast("long").isNotNull()
    return cells.groupBy(_COLUMN_KEY).agg(
        count("*").alias("row_count"),
        count_if(text.isNull()).alias("missing_count"),
        count_if(text.isNotNull() & col("cell.number").isNull()).alias("text_count"),
        count_if(is_integer).alias("whole_count"),
    )
