"""Jobs that profile and validate the feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, count_if, explode, lit

from kilohour.etl.loading import read_cleaned_feed, read_cleaned_feeds
from kilohour.operators.rows import union_all
from kilohour.quality import coverage, profiling, validation
from kilohour.schema import ENERGY, FEEDS, MARKET, WEATHER, Feed
from kilohour.session import run_for_each
from kilohour.sources.inputs import read_with_inferred_schema, read_feed
from kilohour.sources.tables import TableSpec, output_folder, overwrite_table

log = logging.getLogger(__name__)


def _for_both_feeds(
    spark: SparkSession, build_report: Callable[[Feed], DataFrame]
) -> DataFrame:
    def build_labeled_report(feed: Feed) -> DataFrame:
        return build_report(feed).select(lit(feed.name).alias("feed"), "*")

    return union_all(run_for_each(spark, build_labeled_report, FEEDS))


def profile_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw feeds: every stored column's type, row count and missing values."""
    return _for_both_feeds(
        spark,
        lambda feed: profiling.column_profile(
            read_with_inferred_schema(spark, data_dir, feed.input_name)
        ),
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of every raw measure to detect stuck sensors."""
    return _for_both_feeds(
        spark, lambda feed: profiling.approx_profile(read_feed(spark, data_dir, feed))
    )


def city_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and cleaned weather rows per city to reveal duplicates and spelling variants."""
    return profiling.ranked_city_counts(
        {
            "raw": read_feed(spark, data_dir, WEATHER),
            "clean": read_cleaned_feed(spark, data_dir, WEATHER),
        }
    )


def feed_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's first and last five raw rows to check where deliveries start and end."""
    return _for_both_feeds(
        spark,
        lambda feed: profiling.head_and_tail(read_feed(spark, data_dir, feed), feed),
    )


def validate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both feeds' schemas and rows, quarantine invalid rows and list rule violations."""
    root = output_folder(spark, output_dir)
    raw_dfs = run_for_each(
        spark,
        lambda feed: read_with_inferred_schema(spark, data_dir, feed.input_name),
        FEEDS,
    )
    dfs_by_feed = dict(zip(FEEDS, raw_dfs))
    for feed, df in dfs_by_feed.items():
        validation.check_schema(df, feed)

    def quarantine_invalid_rows(feed: Feed) -> DataFrame:
        observation = Observation()
        rules = validation.build_validation_rules(feed)
        violation_counts = (
            count_if(array_contains("rules", rule)).alias(rule) for rule in rules
        )
        invalid_df = validation.find_invalid_rows(dfs_by_feed[feed], feed).observe(
            observation, *violation_counts
        )
        quarantined_df = overwrite_table(
            invalid_df, root, TableSpec(f"quarantine/{feed.name}_rule_breaks")
        )
        log.info("Rows of the %s feed per broken rule: %s", feed.name, observation.get)
        return quarantined_df.select("seq", explode("rules").alias("rule"), MARKET)

    return _for_both_feeds(spark, quarantine_invalid_rows)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate hours and classify each as a repeat, a conflict or a clock change."""
    return _for_both_feeds(
        spark,
        lambda feed: validation.find_duplicate_readings(
            read_feed(spark, data_dir, feed), feed
        ),
    )


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forward-fill counts and run lengths for each energy measure."""
    return coverage.summarize_forward_fills(read_feed(spark, data_dir, ENERGY), ENERGY)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in every cleaned series, which row-based lags and windows silently ignore."""
    return _for_both_feeds(
        spark,
        lambda feed: coverage.find_time_gaps(read_feed(spark, data_dir, feed), feed),
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile energy and weather: count hours dropped by the join and usable for forecasting."""
    return coverage.monthly_join_coverage(*read_cleaned_feeds(spark, data_dir))
