"""Transformations that build the risk tables.

The input is the energy table or the price history: `market_id`, `date_time` and price columns,
unique per market and timestamp. Unless noted otherwise, metrics are computed on price levels, not
returns, with no sign inversion or annualization, and window frames have no minimum size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hour,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from kilohour.functions.clock import HOUR
from kilohour.functions.statistics import array_mean, sorted_percentile
from kilohour.functions.values import FLOAT_TOLERANCE
from kilohour.operators.trailing import TrailingAggregate, with_trailing_aggregates
from kilohour.risk.frames import (
    DAILY,
    FRAME,
    HOURLY_LOOKBACK,
    TAIL_PERCENT,
    WEEKLY,
    Period,
    hourly_frames,
    period_frames,
    tail_risk,
)
from kilohour.schema import DAY_AHEAD_PRICE, HOUR_KEY, MARKET, PRICE, TIME
from kilohour.sources.tables import TableSpec

HOURLY_RISK = TableSpec("risk_metrics_hourly", HOUR_KEY, TIME)
DAILY_RISK = TableSpec(
    "risk_metrics_daily", (MARKET, DAILY.column), DAILY.column, "year"
)
WEEKLY_RISK = TableSpec(
    "risk_metrics_weekly", (MARKET, WEEKLY.column), WEEKLY.column, "year"
)

CONFIDENCE_LEVELS = (90, 95, 99)


def filter_valid_prices(prices_df: DataFrame) -> DataFrame:
    """Select market, timestamp and price, dropping rows with a null timestamp or price."""
    is_valid = col(TIME).isNotNull() & col(PRICE).isNotNull()
    return prices_df.where(is_valid).select(*HOUR_KEY, PRICE)


def price_bar() -> dict[str, Column]:
    """Return the mean and OHLC price aggregates. Open and close do not skip null prices."""
    return {
        "avg_price": avg(PRICE),
        "low": F.min(PRICE),
        "high": F.max(PRICE),
        "op": min_by(PRICE, TIME),
        "cp": max_by(PRICE, TIME),
    }


def day_is_complete() -> Column:
    """Return an aggregate that checks whether a day has rows in both its first and last hour."""
    return (hour(F.min(TIME)) == 0) & (hour(F.max(TIME)) == 23)


def hourly_risk(
    prices_df: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    percent: int = TAIL_PERCENT,
) -> DataFrame:
    """Compute risk metrics over each price's trailing 24 hours, including the current row."""
    frames_df = hourly_frames(
        prices_df.select(*HOUR_KEY, PRICE), PRICE, lookback=lookback
    )
    return tail_risk(frames_df, percent)


def daily_risk(
    prices_df: DataFrame, period: Period = DAILY, percent: int = TAIL_PERCENT
) -> DataFrame:
    """Compute price bars and risk for complete days. Incomplete days count only in later frames."""
    period_aggs = {**price_bar(), "is_complete": day_is_complete()}
    frames_df = period_frames(prices_df, col(PRICE), period, period_aggs).where(
        "is_complete"
    )
    return tail_risk(frames_df, percent).drop("is_complete")


def weekly_risk(
    prices_df: DataFrame, period: Period = WEEKLY, percent: int = TAIL_PERCENT
) -> DataFrame:
    """Compute weekly price bars and risk metrics, including partial weeks."""
    return tail_risk(period_frames(prices_df, col(PRICE), period, price_bar()), percent)


def daily_change_risk(prices_df: DataFrame) -> DataFrame:
    """Compute daily risk metrics on the differences between prices exactly one hour apart."""
    lag_aggs = {"previous": TrailingAggregate(F.max(PRICE), HOUR, HOUR)}
    lagged_df = with_trailing_aggregates(
        prices_df.select(*HOUR_KEY, PRICE), [MARKET], col(TIME), lag_aggs
    )
    frames_df = period_frames(lagged_df, col(PRICE) - col("previous"), DAILY)
    counted_df = frames_df.select(
        MARKET, DAILY.column, _frame_size("n_changes"), DAILY.volatility, FRAME
    )
    return tail_risk(counted_df, tie_margin=FLOAT_TOLERANCE)


def weekly_spread_risk(prices_df: DataFrame) -> DataFrame:
    """Compute weekly risk metrics on the spread (actual minus day-ahead price)."""
    spread = col(PRICE) - col(DAY_AHEAD_PRICE)
    frames_df = period_frames(prices_df, spread, WEEKLY, {"avg_spread": avg(spread)})
    counted_df = frames_df.select(
        MARKET,
        WEEKLY.column,
        "avg_spread",
        _frame_size("n_spreads"),
        WEEKLY.volatility,
        FRAME,
    )
    return tail_risk(counted_df, tie_margin=FLOAT_TOLERANCE)


def daily_tail_risk(
    prices_df: DataFrame, levels: tuple[int, ...] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Compute daily VaR and tail mean at each confidence level, for the lower and upper tails."""
    frame = col(FRAME)
    tail_specs = array(
        *(
            struct(
                lit(level).alias("confidence"),
                lit(tail).alias("tail"),
                lit(percent).alias("percent"),
            )
            for level in levels
            for tail, percent in (("low", 100 - level), ("high", level))
        )
    )
    threshold = col("value_at_risk")
    tail_prices = when(
        col("tail") == "low",
        F.filter(frame, lambda price: price <= threshold + FLOAT_TOLERANCE),
    ).otherwise(F.filter(frame, lambda price: price >= threshold - FLOAT_TOLERANCE))
    return (
        period_frames(prices_df, col(PRICE), DAILY)
        .select(MARKET, DAILY.column, frame, inline(when(size(frame) > 0, tail_specs)))
        .withColumn("value_at_risk", sorted_percentile(frame, col("percent")))
        .withColumn("beyond", tail_prices)
        .withColumn("tail_mean", array_mean(col("beyond")))
        .withColumn("n_tail", size("beyond").cast("long"))
        .drop(FRAME, "percent", "beyond")
    )


def index_risk(prices_df: DataFrame) -> DataFrame:
    """Compute hourly risk of the equal-weight all-market index, without time zone conversion."""
    by_time = filter_valid_prices(prices_df).groupBy(TIME)
    index_df = by_time.agg(
        count("*").alias("n_markets"), avg(PRICE).alias("index_price")
    )
    return tail_risk(
        hourly_frames(index_df, "index_price", keys=()), tie_margin=FLOAT_TOLERANCE
    )


def _frame_size(name: str) -> Column:
    return size(FRAME).cast("long").alias(name)
