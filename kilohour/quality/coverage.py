"""Coverage checks for forward-filled values, missing hours and rows unmatched by the join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from kilohour.etl.cleaning import clean_feed
from kilohour.etl.joining import weather_statistics
from kilohour.functions.clock import hours_between, month_of
from kilohour.functions.values import all_not_null, nan_to_null
from kilohour.operators.rows import aggregate_and_unpivot
from kilohour.operators.series import series_by_arrival, series_by_time
from kilohour.schema import (
    CITY,
    ENERGY_MEASURES,
    HOUR_KEY,
    MARKET,
    TIME,
    WEATHER_STATISTICS,
    Feed,
)


def summarize_forward_fills(df: DataFrame, feed: Feed) -> DataFrame:
    """Summarize forward-filled values and runs of consecutive fills per market and measure.

    The fill distance is the number of rows since the last non-missing value. A run starts at
    distance 1, and its length is its maximum distance.
    """
    series = series_by_arrival(df)
    index = col("index")
    not_null_flags = {
        name: nan_to_null(col(name)).isNotNull() for name in feed.readings
    }
    flagged_df = series.blocked(
        df.withColumns(not_null_flags).select(MARKET, "seq", *not_null_flags)
    )
    indexed_df = series.with_columns(flagged_df, {"index": series.row_index()})
    last_valid_index_df = series.with_columns(
        indexed_df,
        {name: series.running_max(when(col(name), index)) for name in not_null_flags},
    )

    def build_fill_aggregates(name: str) -> dict[str, Column]:
        fill_distance = index - col(name)
        return {
            "n_rows": count("*"),
            "n_leading": count_if(fill_distance.isNull()),
            "n_filled": count_if(fill_distance > 0),
            "n_runs": count_if(fill_distance == 1),
            "longest_run": coalesce(F.max(fill_distance), lit(0)),
        }

    return aggregate_and_unpivot(
        last_valid_index_df, [MARKET], "measure", feed.readings, build_fill_aggregates
    )


def find_time_gaps(df: DataFrame, feed: Feed) -> DataFrame:
    """Clean a raw feed and return consecutive timestamps that are more than an hour apart."""
    # Cleaned names are never blank, so an empty string is a safe key sentinel for a null city.
    city = coalesce(CITY, lit("")) if feed.place_columns else lit("")
    timestamps = clean_feed(df, feed).select(*HOUR_KEY, city.alias(CITY))
    series = series_by_time(df, CITY)
    gap_hours = hours_between(col("last_seen"), col(TIME))
    return (
        series.with_columns(timestamps, {"last_seen": series.lag(col(TIME))})
        .where(gap_hours > 1)
        .select(
            MARKET,
            nullif(CITY, lit("")).alias(CITY),
            "last_seen",
            col(TIME).alias("next_seen"),
            (ceil(gap_hours) - 1).alias("hours_missing"),
        )
    )


def monthly_join_coverage(energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the hours that are matched, unmatched and usable for forecasts per market and month."""
    in_energy = col("in_energy")
    in_weather = col("in_weather")
    energy_hours = energy.select(
        *HOUR_KEY, all_not_null(ENERGY_MEASURES).alias("in_energy")
    )
    weather_hours = weather_statistics(weather).select(
        *HOUR_KEY, all_not_null(WEATHER_STATISTICS).alias("in_weather")
    )
    return (
        energy_hours.join(weather_hours, list(HOUR_KEY), "full")
        .groupBy(MARKET, month_of(col(TIME)).alias("month_start"))
        .agg(
            count_if(in_energy.isNotNull() & in_weather.isNotNull()).alias("n_both"),
            count_if(in_weather.isNull()).alias("n_energy_only"),
            count_if(in_energy.isNull()).alias("n_weather_only"),
            count_if(in_energy & in_weather).alias("n_usable"),
        )
    )
