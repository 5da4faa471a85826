"""Stricter alternatives to the standard cleaning, based on event time instead of file order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kilohour.etl.cleaning import midpoint_temperature, normalize
from kilohour.functions.clock import (
    DAY,
    HOUR,
    floor_to_hour,
    hours_between,
    parse_offset_minutes,
    parse_local_timestamp,
)
from kilohour.functions.values import sum_of
from kilohour.operators.rows import first_per_key
from kilohour.operators.series import series_by_time, forward_fill
from kilohour.operators.trailing import TrailingAggregate, with_trailing_aggregates
from kilohour.schema import (
    CITY,
    ENERGY,
    HOUR_KEY,
    MARKET,
    PRICE,
    TIME,
    WEATHER,
    WEATHER_SCHEMA,
)

CALENDAR_LAG_DAYS = (1, 7, 30)
HOURS_PER_CHUNK = 1_024


def forward_fill_by_city(raw_weather_df: DataFrame) -> DataFrame:
    """Forward-fill weather readings within each city, in time order.

    Duplicates are dropped before the fill. `n_filled` counts the values filled in each row.
    """
    n_missing = sum_of(col(name).isNull().cast("int") for name in WEATHER.readings)
    valid_df = normalize(raw_weather_df, WEATHER).dropna(subset=[TIME, CITY])
    deduped_df = first_per_key(valid_df, WEATHER.key, ["seq"]).withColumn(
        "n_missing", n_missing
    )
    filled_df = forward_fill(
        deduped_df, series_by_time(raw_weather_df, CITY), WEATHER.readings
    )
    return filled_df.withColumn("avg_temp", midpoint_temperature()).select(
        *WEATHER_SCHEMA.names, (col("n_missing") - n_missing).alias("n_filled")
    )


def has_utc_time() -> Column:
    """Return whether a raw energy row has a valid timestamp with a UTC offset."""
    raw_time = col(ENERGY.time_column)
    return (
        parse_local_timestamp(raw_time).isNotNull()
        & parse_offset_minutes(raw_time).isNotNull()
    )


def align_to_utc(raw_energy_df: DataFrame) -> DataFrame:
    """Keep the first energy row per market and UTC timestamp, without forward-filling.

    Deduplicating in UTC preserves both readings of the hour that repeats when DST ends.
    """
    offset = parse_offset_minutes(col(ENERGY.time_column))
    utc_df = (
        normalize(raw_energy_df.where(has_utc_time()), ENERGY)
        .withColumn("offset_minutes", offset)
        .withColumn(
            "utc_time", col(TIME) - col("offset_minutes") * lit(timedelta(minutes=1))
        )
    )
    return first_per_key(utc_df, [MARKET, "utc_time"], ["seq"]).select(
        MARKET, "utc_time", TIME, "offset_minutes", *ENERGY.readings
    )


def resample_hourly(prices_df: DataFrame) -> DataFrame:
    """Resample to whole hours between each market's first and last price, forward-filling gaps."""
    valid_df = prices_df.select(*HOUR_KEY, PRICE).dropna()
    series = series_by_time(valid_df)
    lagged_df = series.with_columns(
        valid_df, {"previous": series.lag(struct(TIME, PRICE))}
    )
    # Each row generates the whole hours in the interval (previous timestamp, current timestamp].
    last_hour = floor_to_hour(col(TIME))
    n_hours = coalesce(
        hours_between(floor_to_hour(col("previous")[TIME]), last_hour).cast("long"),
        (last_hour == col(TIME)).cast("long"),
    )
    intervals_df = lagged_df.withColumns({"last_hour": last_hour, "n_hours": n_hours})
    hourly_df = _explode_range(
        intervals_df.where(col("n_hours") > 0), col("n_hours"), "hours_back"
    )
    hour = col("last_hour") - col("hours_back") * lit(HOUR)
    is_filled = hour < col(TIME)
    source = when(is_filled, col("previous")).otherwise(struct(TIME, PRICE))
    return hourly_df.select(
        MARKET,
        hour.alias(TIME),
        source[PRICE].alias(PRICE),
        source[TIME].alias("source_time"),
        is_filled.alias("is_filled"),
    )


def _explode_range(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row with `index_col` from 0 to `count` - 1, in chunks to bound array size."""
    chunks_df = df.withColumn(
        "_from", explode(sequence(lit(0), count - 1, lit(HOURS_PER_CHUNK)))
    )
    chunk_end = least(col("_from") + HOURS_PER_CHUNK, count) - 1
    return chunks_df.withColumn(
        index_col, explode(sequence(col("_from"), chunk_end))
    ).drop("_from")


def with_calendar_lags(
    prices_df: DataFrame, lag_days: tuple[int, ...] = CALENDAR_LAG_DAYS
) -> DataFrame:
    """Add the prices at exactly the same wall-clock time `lag_days` earlier, or null if missing."""
    lags = {
        f"price_{n}d_ago": TrailingAggregate(F.max(PRICE), n * DAY, n * DAY)
        for n in lag_days
    }
    return with_trailing_aggregates(
        prices_df.select(*HOUR_KEY, PRICE), [MARKET], col(TIME), lags
    )
