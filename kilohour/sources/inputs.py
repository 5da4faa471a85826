"""Readers for the input tables in a data folder: Parquet files or tables imported from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilohour.schema import INPUT_SCHEMAS, Feed
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    if _is_imported(spark, data_dir, name):
        return _imported_table(spark, data_dir, name).read().to(INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, input_path(data_dir, name)).exists() or _is_imported(
        spark, data_dir, name
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, data_dir, feed.input_name)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table, inferring its schema. Imported tables use the declared schema."""
    if _is_imported(spark, data_dir, name):
        return read_input(spark, data_dir, name)
    return spark.read.parquet(input_path(data_dir, name))


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _imported_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    return Table(Folder(spark, str(data_dir)), TableSpec(name))


def _is_imported(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in INPUT_SCHEMAS and _imported_table(spark, data_dir, name).exists()
