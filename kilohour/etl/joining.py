"""Aggregate weather across a market's cities and join it with the energy table.

Weather is aggregated to one row per market and hour before any join. This avoids fanning out
energy rows and keeps a market with many cities from becoming a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kilohour.functions.values import all_not_null
from kilohour.schema import HOUR_KEY, MODEL_MEASURES, WEATHER_MEANS, WEATHER_STATISTICS


def weather_statistics(weather_df: DataFrame) -> DataFrame:
    """Compute the hourly mean, maximum and sample standard deviation of each weather measure."""
    agg_exprs = (expr(sql).alias(name) for name, sql in WEATHER_STATISTICS.items())
    return weather_df.groupBy(*HOUR_KEY).agg(*agg_exprs)


def weather_statistics_sql(table: str) -> str:
    """Return the SQL equivalent of `weather_statistics` over a catalog table, for use in a view."""
    group_key = ", ".join(HOUR_KEY)
    agg_exprs = ", ".join(
        f"{sql} AS {name}" for name, sql in WEATHER_STATISTICS.items()
    )
    return f"SELECT {group_key}, {agg_exprs} FROM {table} GROUP BY {group_key}"


def join_mean_weather(energy_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Inner-join energy rows with hourly mean weather, dropping unmatched hours."""
    means_df = weather_statistics(weather_df).select(*HOUR_KEY, *WEATHER_MEANS)
    return energy_df.join(means_df, list(HOUR_KEY))


def build_feature_frame(energy_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left-join hourly weather statistics with energy measures, which are null if unmatched."""
    return stats_df.join(energy_df, list(HOUR_KEY), "left").select(
        *HOUR_KEY, *MODEL_MEASURES
    )


def build_complete_features(energy_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Build the feature frame, keeping only rows with no null measures."""
    return build_feature_frame(energy_df, weather_statistics(weather_df)).where(
        all_not_null(MODEL_MEASURES)
    )
