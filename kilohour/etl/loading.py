"""Write steps of the ETL load: staging extracted rows and writing cleaned tables."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from kilohour.etl.cleaning import (
    clean_feed,
    clean_filled,
    fill,
    filter_invalid_time_rows,
)
from kilohour.etl.tables import (
    cleaned_table_spec,
    overlong_lines_table_spec,
    invalid_time_table_spec,
)
from kilohour.operators.rows import union_all
from kilohour.operators.series import SeriesSpec, series_by_arrival
from kilohour.schema import ENERGY, ENERGY_SCHEMA, FEEDS, WEATHER_SCHEMA, Feed
from kilohour.session import cached, run_for_each, run_concurrently
from kilohour.sources.database import Database
from kilohour.sources.deliveries import (
    overlong_lines,
    parse_deliveries,
    well_formed_rows,
)
from kilohour.sources.folders import Folder
from kilohour.sources.inputs import has_input, read_feed
from kilohour.sources.staging import Staging
from kilohour.sources.tables import Table


def get_feed_staging(root: Folder, feed: Feed) -> Staging:
    return Staging(root / "extracted" / feed.name)


def extract_feed_files(
    files_df: DataFrame, feed: Feed, staging: Staging, root: Folder
) -> int:
    """Stage the rows of a feed's files, quarantine overlong lines and return the row count."""
    return stage_parsed(parse_deliveries(files_df, feed), feed, staging, root)


def stage_parsed(
    parsed_df: DataFrame, feed: Feed, staging: Staging, root: Folder
) -> int:
    """Stage well-formed rows and quarantine the rest, caching the input to parse it only once."""
    with cached(parsed_df):
        row_count = staging.replace(well_formed_rows(parsed_df))
        Table(root, overlong_lines_table_spec(feed)).replace(overlong_lines(parsed_df))
    return row_count


def write_cleaned(
    raw_df: DataFrame, feed: Feed, series: SeriesSpec, table: Table, root: Folder
) -> None:
    """Overwrite `table` with cleaned rows and quarantine invalid-timestamp rows under `root`.

    Both outputs share one forward fill, which is cached rather than written out to preserve its
    partitioning.
    """
    with ExitStack() as cache_stack:
        filled_parts = [
            (cache_stack.enter_context(cached(fill(part_df, feed, spec))), spec)
            for part_df, spec in series.parts(raw_df)
        ]
        cleaned_df = union_all(
            clean_filled(filled_df, feed, spec) for filled_df, spec in filled_parts
        )
        invalid_df = union_all(
            filter_invalid_time_rows(filled_df) for filled_df, _ in filled_parts
        )
        run_concurrently(
            root.spark,
            lambda: table.replace(cleaned_df),
            lambda: Table(root, invalid_time_table_spec(feed)).replace(invalid_df),
        )


def store_feed(data_dir: str, feed: Feed, root: Folder) -> DataFrame:
    """Clean a raw feed into its table under `root`, unless already loaded, and return its rows."""
    if not has_input(root.spark, data_dir, feed.input_name):
        return read_loaded_table(root.spark, data_dir, feed)
    raw_df = read_feed(root.spark, data_dir, feed)
    table = Table(root, cleaned_table_spec(feed))
    write_cleaned(raw_df, feed, series_by_arrival(raw_df), table, root)
    return table.read()


def store_feeds(data_dir: str, root: Folder) -> list[DataFrame]:
    """Overwrite the energy and weather tables and return them, in that order."""
    return run_for_each(
        root.spark, lambda feed: store_feed(data_dir, feed, root), FEEDS
    )


def read_cleaned_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's cleaned rows as a lazy plan, so Spark can prune what a job does not use.

    If `data_dir` has no raw feed, treat it as the output of an earlier load and read its table.
    """
    if not has_input(spark, data_dir, feed.input_name):
        return read_loaded_table(spark, data_dir, feed)
    return clean_feed(read_feed(spark, data_dir, feed), feed)


def read_loaded_table(
    spark: SparkSession, source: str | Database, feed: Feed
) -> DataFrame:
    """Read a feed's cleaned table from a folder or database. Fail on a missing table or column."""
    schema = ENERGY_SCHEMA if feed == ENERGY else WEATHER_SCHEMA
    if isinstance(source, Database):
        return source.read(spark, feed.name, schema)
    return (
        Table(Folder(spark, str(source)), cleaned_table_spec(feed))
        .read()
        .select(schema.names)
    )


def read_cleaned_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the cleaned energy and weather DataFrames, in that order, without writing them."""
    return run_for_each(
        spark, lambda feed: read_cleaned_feed(spark, data_dir, feed), FEEDS
    )
