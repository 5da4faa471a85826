"""Streaming queries over the raw feeds and the delivered files.

A feed's batches must arrive in ascending `seq` order; rows within a batch may be in any order.
No watermarks are set, because late rows must always be processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from kilohour.etl.incremental import BatchCleaner, refresh_joined, refresh_statistics
from kilohour.etl.tables import (
    ENERGY_WEATHER,
    WEATHER_AGGREGATES,
    overlong_lines_table_spec,
)
from kilohour.functions.clock import hours_between, parse_local_timestamp
from kilohour.operators.rows import union_all
from kilohour.operators.series import series_by_arrival
from kilohour.schema import ENERGY, FEEDS, MARKET, TIME, WEATHER, Feed
from kilohour.session import cached, run_for_each, run_concurrently
from kilohour.sources.deliveries import (
    LINE_KEY,
    overlong_lines,
    parse_deliveries,
    well_formed_rows,
)
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec
from kilohour.streaming.inboxes import batch_writer

INGESTION_LOG = TableSpec("ingestion_log", ("file_id",))
LATE_ROWS = TableSpec("late_energy_rows", ("seq",))
MAX_EVENT_TIMES = TableSpec("state/energy_newest_times", (MARKET,))
LATE_AFTER_HOURS = 24


def staged_table(feed: Feed) -> TableSpec:
    return TableSpec(f"staged_{feed.name}", LINE_KEY)


def ingest_files(files: DataFrame, root: Folder) -> DataStreamWriter:
    """Append each delivered file's rows to its feed's staging table and log per-file statistics."""

    def stage_feed(batch_df: DataFrame, feed: Feed, label: str) -> DataFrame:
        """Stage or quarantine a feed's lines, then read back one row per written line."""
        staging = Table(root, staged_table(feed))
        quarantine = Table(root, overlong_lines_table_spec(feed))
        with cached(parse_deliveries(batch_df, feed)) as parsed_df:
            staging.append(well_formed_rows(parsed_df), label)
            quarantine.append(overlong_lines(parsed_df), label)
        event_time = parse_local_timestamp(col(feed.time_column)).alias(TIME)
        staged_df = staging.written(label).select(
            "file_id", lit(True).alias("staged"), event_time
        )
        quarantined_df = quarantine.written(label).select(
            "file_id", lit(False).alias("staged")
        )
        return staged_df.unionByName(quarantined_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines = union_all(
            run_for_each(
                root.spark, lambda feed: stage_feed(batch_df, feed, label), FEEDS
            )
        )
        file_stats = lines.groupBy("file_id").agg(
            count_if("staged").alias("rows_staged"),
            count_if(~col("staged")).alias("lines_quarantined"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
        known_feed_files = batch_df.where(
            col("feed").isin([feed.name for feed in FEEDS])
        )
        joined_df = known_feed_files.select("file_id", MARKET, "feed").join(
            file_stats, "file_id", "left"
        )
        log_entries = joined_df.fillna(0, ["rows_staged", "lines_quarantined"])
        Table(root, INGESTION_LOG).append(log_entries, label)

    return batch_writer(files, root, "ingest_files", process_batch)


def clean_energy_rows(energy_df: DataFrame, root: Folder) -> DataStreamWriter:
    """Append cleaned rows to the energy table. Lags are not backfilled, so rows are final."""
    cleaner = BatchCleaner(root, ENERGY, backfill=False)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        cleaner.add(batch_df, series_by_arrival(batch_df), label)

    return batch_writer(
        energy_df.drop(*ENERGY.unloaded_columns), root, "clean_energy", process_batch
    )


def report_late_rows(energy_df: DataFrame, root: Folder) -> DataStreamWriter:
    """Append energy rows that arrive more than a day behind their market's max event time.

    A watermark cannot detect these: it is shared by all markets and only advances between batches.
    """
    late_rows_table = Table(root, LATE_ROWS)
    max_times_table = Table(root, MAX_EVENT_TIMES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        series = series_by_arrival(batch_df)
        running_max_df = series.with_columns(
            batch_df, {"newest_time": series.running_max(col(TIME))}
        )
        max_times_df = batch_df.groupBy(MARKET).agg(F.max(TIME).alias("newest_time"))
        if max_times_table.exists(before=label):
            previous_df = max_times_table.read(before=label).withColumnRenamed(
                "newest_time", "earlier"
            )
            overall_max = greatest("newest_time", "earlier")
            running_max_df = series.attach(
                running_max_df, previous_df, "left"
            ).withColumn("newest_time", overall_max)
            max_times_df = max_times_df.join(previous_df, MARKET, "left").select(
                MARKET, overall_max.alias("newest_time")
            )
        hours_late = hours_between(col(TIME), col("newest_time"))
        late_df = running_max_df.where(hours_late > LATE_AFTER_HOURS).select(
            "seq", MARKET, TIME, "newest_time", hours_late.alias("hours_late")
        )
        run_concurrently(
            root.spark,
            lambda: late_rows_table.append(late_df, label),
            lambda: max_times_table.upsert(max_times_df, label),
        )

    event_times = energy_df.select(
        "seq", MARKET, parse_local_timestamp(col(ENERGY.time_column)).alias(TIME)
    )
    return batch_writer(event_times, root, "late_rows", process_batch)


def aggregate_weather(weather_df: DataFrame, root: Folder) -> DataStreamWriter:
    """Write cleaned rows to the weather table and upsert statistics for the affected hours."""
    cleaner = BatchCleaner(root, WEATHER)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        cleaner.add(batch_df, series_by_arrival(batch_df), label)
        refresh_statistics(cleaner.table, Table(root, WEATHER_AGGREGATES), label)

    return batch_writer(
        weather_df.drop(*WEATHER.unloaded_columns),
        root,
        "aggregate_weather",
        process_batch,
    )


def join_energy_and_weather(
    energy_df: DataFrame, weather_df: DataFrame, root: Folder
) -> DataStreamWriter:
    """Clean both feeds and upsert the joined hours that changed. Either feed may lag the other.

    One query reads both sources, so the joined table has a single writer and a single checkpoint.
    """
    cleaners = {feed: BatchCleaner(root, feed, backfill=False) for feed in FEEDS}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        def clean_feed(feed: Feed) -> None:
            columns = ["seq", MARKET, *feed.loaded_columns]
            feed_df = batch_df.where(col("feed") == feed.name).select(columns)
            cleaners[feed].add(feed_df, series_by_arrival(feed_df), label)

        run_for_each(root.spark, clean_feed, FEEDS)
        joined_table = Table(root, ENERGY_WEATHER)
        refresh_joined(
            cleaners[ENERGY].table, cleaners[WEATHER].table, joined_table, label
        )

    tagged_energy, tagged_weather = (
        df.drop(*feed.unloaded_columns).withColumn("feed", lit(feed.name))
        for feed, df in ((ENERGY, energy_df), (WEATHER, weather_df))
    )
    combined_df = tagged_energy.unionByName(tagged_weather, allowMissingColumns=True)
    return batch_writer(combined_df, root, "join_energy_and_weather", process_batch)
