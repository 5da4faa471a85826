"""Summary reports over the energy table, the joined table and the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    least,
    lit,
    stddev_samp,
    try_divide,
    weekday,
    when,
)

from kilohour.functions.clock import day_of, month_of
from kilohour.functions.statistics import root_mean_square
from kilohour.operators.percentiles import exact_percentiles
from kilohour.operators.rows import aggregate_and_unpivot
from kilohour.risk.frames import DAILY, TAIL_PERCENT
from kilohour.risk.metrics import filter_valid_prices
from kilohour.schema import (
    DAY_AHEAD_PRICE,
    GENERATION,
    MARKET,
    PRICE,
    TIME,
    WEATHER_MEANS,
)

# Maps each quantity to its (actual, day-ahead forecast) columns.
DAY_AHEAD_QUANTITIES = {
    "solar": ("generation_solar", "forecast_solar_day_ahead"),
    "wind": ("generation_wind_onshore", "forecast_wind_onshore_day_ahead"),
    "load": ("total_load_actual", "total_load_forecast"),
    "price": (PRICE, DAY_AHEAD_PRICE),
}
SHARE_BANDS = 10

_DAILY_MEANS = {
    "avg_price": PRICE,
    "avg_price_difference": "price_difference",
    "avg_load": "total_load_actual",
    "avg_renewable_generation": "total_renewable_generation",
    **{name: name for name in WEATHER_MEANS},
}


def daily_summary(joined_df: DataFrame, daily_risk_df: DataFrame) -> DataFrame:
    """Compute daily averages per market and left join the daily risk metrics."""
    join_keys = [MARKET, DAILY.column]
    avg_exprs = (avg(source).alias(name) for name, source in _DAILY_MEANS.items())
    by_day = joined_df.groupBy(MARKET, day_of(col(TIME)).alias(DAILY.column))
    risk_df = daily_risk_df.select(*join_keys, DAILY.volatility, "var_95", "cvar_95")
    return by_day.agg(count("*").alias("n_hours"), *avg_exprs).join(
        risk_df, join_keys, "left"
    )


def monthly_generation_mix(energy_df: DataFrame) -> DataFrame:
    """Compute each source's monthly generation and its share of the renewable total."""

    def mix_aggs(source: str) -> dict[str, Column]:
        generation = coalesce(F.sum(source), lit(0.0))
        share = try_divide(generation, F.sum("total_renewable_generation"))
        return {"generation": generation, "share": share}

    return aggregate_and_unpivot(
        energy_df, _market_month(), "source", GENERATION, mix_aggs
    )


def monthly_capture_prices(energy_df: DataFrame) -> DataFrame:
    """Compute each source's capture price (revenue per MWh) and its ratio to the monthly mean.

    Only hours with a non-null price and positive generation contribute to the capture price.
    """

    def capture_aggs(source: str) -> dict[str, Column]:
        volume = when(col(PRICE).isNotNull() & (col(source) > 0), col(source))
        capture_price = F.sum(volume * col(PRICE)) / F.sum(volume)
        return {
            "avg_price": avg(PRICE),
            "capture_price": capture_price,
            "capture_rate": try_divide(capture_price, avg(PRICE)),
        }

    return aggregate_and_unpivot(
        energy_df, _market_month(), "source", GENERATION, capture_aggs
    )


def monthly_day_ahead_errors(energy_df: DataFrame) -> DataFrame:
    """Compute the monthly bias, MAE and RMSE of each day-ahead forecast (actual - forecast)."""

    def error_aggs(quantity: str) -> dict[str, Column]:
        actual, forecast = DAY_AHEAD_QUANTITIES[quantity]
        error = col(actual) - col(forecast)
        return {
            "n_hours": count(error),
            "bias": avg(error),
            "mae": avg(F.abs(error)),
            "rmse": root_mean_square(error),
        }

    return aggregate_and_unpivot(
        energy_df, _market_month(), "quantity", DAY_AHEAD_QUANTITIES, error_aggs
    )


def weekly_price_profile(prices_df: DataFrame) -> DataFrame:
    """Compute price statistics per market for each hour of the week. Monday is day 1."""
    return (
        filter_valid_prices(prices_df)
        .groupBy(
            MARKET,
            (weekday(TIME) + 1).alias("day_of_week"),
            hour(TIME).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("n_prices"),
            avg(PRICE).alias("avg_price"),
            F.min(PRICE).alias("low"),
            F.max(PRICE).alias("high"),
            stddev_samp(PRICE).alias("volatility"),
        )
    )


def assign_share_bands(joined_df: DataFrame) -> DataFrame:
    """Bin hours with a price and positive load into 10% bands by renewable share of load."""
    load = col("total_load_actual")
    raw_band = floor(try_divide(SHARE_BANDS * col("total_renewable_generation"), load))
    band = greatest(lit(0), least(lit(SHARE_BANDS), raw_band)).cast("int")
    return joined_df.where(col(PRICE).isNotNull() & (load > 0)).select(
        MARKET, band.alias("share_band"), PRICE, "avg_temp", "avg_wind_speed"
    )


def share_band_summary(banded_df: DataFrame) -> DataFrame:
    """Summarize price, risk and weather per market and band. Scans `banded_df` multiple times."""
    keys = (MARKET, "share_band")
    stats_df = banded_df.groupBy(*keys).agg(
        avg(PRICE).alias("avg_price"),
        stddev_samp(PRICE).alias("volatility"),
        avg("avg_temp").alias("avg_temp"),
        avg("avg_wind_speed").alias("avg_wind_speed"),
    )
    var_df = exact_percentiles(
        banded_df, keys, PRICE, {"var_95": TAIL_PERCENT}, "n_hours"
    )
    return stats_df.join(var_df, list(keys)).select(
        *keys,
        "n_hours",
        "avg_price",
        "volatility",
        "var_95",
        "avg_temp",
        "avg_wind_speed",
    )


def _market_month() -> list[Column]:
    return [col(MARKET), month_of(col(TIME)).alias("month_start")]
