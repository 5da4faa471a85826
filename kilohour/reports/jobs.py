"""Jobs that build the dashboard's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from kilohour.etl.joining import (
    build_feature_frame,
    weather_statistics,
    join_mean_weather,
)
from kilohour.etl.loading import read_cleaned_feed, read_cleaned_feeds
from kilohour.operators.correlation import column_correlations
from kilohour.reports import shapes, summaries
from kilohour.risk.metrics import daily_risk
from kilohour.schema import ENERGY, MARKET, MODEL_MEASURES, TIME
from kilohour.session import materialize, create_local_dataframe
from kilohour.sources.inputs import read_input
from kilohour.sources.tables import Table, TableSpec, output_folder, overwrite_table

DAILY_SUMMARY = TableSpec("dashboard_daily_summary", (MARKET, "day"), "day", "year")
SHAPE_CENTROIDS = TableSpec("daily_shape_centres", ("cluster",))


def dashboard_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily summary table of price, load, renewable output, weather and risk."""
    energy, weather = read_cleaned_feeds(spark, data_dir)
    summary = summaries.daily_summary(
        join_mean_weather(energy, weather), daily_risk(energy)
    )
    return overwrite_table(summary, output_folder(spark, output_dir), DAILY_SUMMARY)


def generation_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each market's monthly renewable generation by source."""
    return summaries.monthly_generation_mix(read_cleaned_feed(spark, data_dir, ENERGY))


def capture_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each renewable source's capture price per MWh with the monthly mean price."""
    return summaries.monthly_capture_prices(read_cleaned_feed(spark, data_dir, ENERGY))


def day_ahead_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly day-ahead forecast errors for solar, wind, load and price."""
    return summaries.monthly_day_ahead_errors(
        read_cleaned_feed(spark, data_dir, ENERGY)
    )


def price_profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's typical price and its spread for every hour of the week."""
    return summaries.weekly_price_profile(read_input(spark, data_dir, "price_history"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature correlations per market to identify price drivers and redundant features."""
    energy, weather = read_cleaned_feeds(spark, data_dir)
    features = build_feature_frame(energy, weather_statistics(weather))
    return column_correlations(features, MARKET, year(TIME), MODEL_MEASURES)


def price_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, risk and weather by the renewable share of load."""
    joined_df = join_mean_weather(*read_cleaned_feeds(spark, data_dir))
    return summaries.share_band_summary(
        materialize(summaries.assign_share_bands(joined_df))
    )


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster market days by the shape of their price curve and save the centroids."""
    shapes_df = materialize(
        shapes.daily_shapes(read_input(spark, data_dir, "price_history"))
    )
    clustered_df, centroids = shapes.cluster_shapes(shapes_df)
    centroids_df = create_local_dataframe(
        spark, list(enumerate(centroids)), "cluster int, centre array<double>"
    )
    Table(output_folder(spark, output_dir), SHAPE_CENTROIDS).replace(centroids_df)
    return clustered_df.drop("shape")
