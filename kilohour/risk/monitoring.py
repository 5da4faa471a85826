"""Risk monitoring: VaR breaches, price spikes and market volatility rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from kilohour.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    day_of,
    midnight_of,
    month_of,
    week_of,
)
from kilohour.functions.statistics import array_sum, sample_stddev, sorted_percentile
from kilohour.functions.values import FLOAT_TOLERANCE
from kilohour.operators.rows import top_per_key
from kilohour.operators.series import series_by_time, forward_fill
from kilohour.operators.trailing import (
    TrailingAggregate,
    with_trailing_aggregates,
    with_trailing_moments,
)
from kilohour.risk.frames import (
    DAILY,
    FRAME,
    TAIL_PERCENT,
    WEEKLY,
    period_frames,
    tail_risk,
)
from kilohour.risk.metrics import day_is_complete, filter_valid_prices
from kilohour.schema import MARKET, PRICE, TIME

SPIKE_Z_SCORE = 3.0
SPIKE_MIN_PRICES = 24
RANKING_DECIMALS = 6

# Two-sided 95% critical value of the standard normal distribution.
_COVERAGE_CRITICAL_VALUE = 1.959964


def daily_var_breaches(prices_df: DataFrame) -> DataFrame:
    """Return each complete day's VaR, its `tested` prices and the `shortfalls` of any breaches.

    The midnight price is part of the day's VaR window, so only later prices are tested.
    """
    timestamp, var = col(TIME), col("var_95")
    period_aggs = {
        "is_complete": day_is_complete(),
        "tested": collect_list(
            when(timestamp > midnight_of(day_of(timestamp)), col(PRICE))
        ),
    }
    is_testable = col("is_complete") & (size("tested") > 0) & (size(FRAME) > 0)
    daily_df = tail_risk(
        period_frames(prices_df, col(PRICE), DAILY, period_aggs).where(is_testable)
    )
    shortfalls = transform("tested", lambda price: var - price)
    return daily_df.withColumn(
        "shortfalls", F.filter(shortfalls, lambda x: x > FLOAT_TOLERANCE)
    )


def monthly_var_breaches(prices_df: DataFrame) -> DataFrame:
    """Aggregate VaR breach frequency and severity over complete days, per market and month."""
    daily_breaches = size("shortfalls")
    var = col("var_95")
    n_tested = F.sum(size("tested"))
    n_breaches = F.sum(daily_breaches)
    return (
        daily_var_breaches(prices_df)
        .groupBy(MARKET, month_of(col(DAILY.column)).alias("month_start"))
        .agg(
            n_tested.alias("n_tested"),
            n_breaches.alias("n_breaches"),
            (n_breaches / n_tested).alias("breach_rate"),
            count_if(daily_breaches > 0).alias("breach_days"),
            try_divide(F.sum(array_sum(col("shortfalls"))), n_breaches).alias(
                "mean_shortfall"
            ),
            try_divide(
                F.sum(daily_breaches * (var - col("cvar_95"))), n_breaches
            ).alias("expected_shortfall"),
        )
    )


def var_coverage(daily_df: DataFrame) -> DataFrame:
    """Test each market's breach rate in `daily_var_breaches` output against the expected rate.

    Breaches cluster, so hours are not independent trials. The variance of excess breaches is
    estimated from weekly totals, floored at the variance under perfect intraday correlation.
    """
    n_tested = col("n_tested")
    n_breaches = col("n_breaches")
    expected_rate = TAIL_PERCENT / 100
    weekly_df = daily_df.groupBy(MARKET, week_of(col(DAILY.column))).agg(
        F.sum(size("tested")).alias("n_tested"),
        F.sum(size("shortfalls")).alias("n_breaches"),
        F.sum(size("tested") ** 2 * expected_rate * (1 - expected_rate)).alias(
            "least_variance"
        ),
    )
    excess_breaches = n_breaches - expected_rate * n_tested
    variance = greatest(F.sum(excess_breaches**2), F.sum("least_variance"))
    coverage_df = weekly_df.groupBy(MARKET).agg(
        F.sum(n_tested).alias("n_tested"),
        F.sum(n_breaches).alias("n_breaches"),
        (F.sum(n_breaches) / F.sum(n_tested)).alias("breach_rate"),
        (F.sum(excess_breaches) / sqrt(variance)).alias("z_score"),
    )
    return coverage_df.withColumn(
        "is_rejected", F.abs("z_score") > _COVERAGE_CRITICAL_VALUE
    )


def breach_episodes(prices_df: DataFrame) -> DataFrame:
    """Group consecutive hours priced below the VaR of their preceding 24 hours into episodes."""
    valid_df = filter_valid_prices(prices_df)
    timestamp = col(TIME)
    series = series_by_time(valid_df)
    trailing_aggs = {
        FRAME: TrailingAggregate(collect_list(PRICE), DAY, HOUR),
        "previous_row": TrailingAggregate(F.max(TIME), HOUR, MICROSECOND),
    }
    shortfall = sorted_percentile(col(FRAME), TAIL_PERCENT) - col(PRICE)
    # Drop non-breaches with explode. With a filter, predicate pushdown would repeat the array sort.
    breaches_df = (
        with_trailing_aggregates(valid_df, [MARKET], timestamp, trailing_aggs)
        .withColumn(FRAME, sort_array(FRAME))
        .withColumn(
            "shortfall", explode(when(shortfall > FLOAT_TOLERANCE, array(shortfall)))
        )
        .drop(FRAME)
    )
    lagged_df = series.with_columns(
        series.blocked(breaches_df), {"previous_breach": series.lag(timestamp)}
    )
    is_consecutive = coalesce(col("previous_breach") == col("previous_row"), lit(False))
    with_starts_df = lagged_df.withColumn(
        "start_time", when(~is_consecutive, timestamp)
    )
    return (
        forward_fill(with_starts_df, series, ["start_time"])
        .groupBy(MARKET, "start_time")
        .agg(
            F.max(TIME).alias("end_time"),
            count("*").alias("n_hours"),
            F.min(PRICE).alias("lowest_price"),
            F.sum("shortfall").alias("total_shortfall"),
        )
    )


def detect_spikes(prices_df: DataFrame) -> DataFrame:
    """Return prices more than three standard deviations from the preceding week's mean."""
    price, moments = col(PRICE), col("week")
    mean = col("trailing_mean")
    volatility = col("trailing_volatility")
    return (
        with_trailing_moments(
            filter_valid_prices(prices_df), [MARKET], col(TIME), price, WEEK, "week"
        )
        .where(moments["n"] >= SPIKE_MIN_PRICES)
        .withColumns(
            {
                "trailing_mean": moments["mean"],
                "trailing_volatility": sample_stddev(moments),
            }
        )
        .withColumn("z_score", try_divide(price - mean, volatility))
        .where(F.abs("z_score") > SPIKE_Z_SCORE)
        .drop("week")
    )


def top_volatile_markets(weekly_risk_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each week's most volatile markets with their previous week's rank among all markets.

    Avoids a full sort per week: the top markets come from a top-k selection, and each previous rank
    is the count of markets ranked at or above that market. `weekly_risk_df` is scanned multiple
    times, so materialize it first.
    """
    week_col = WEEKLY.column
    volatility = col(WEEKLY.volatility)
    sort_key = struct((-F.round(volatility, RANKING_DECIMALS)).alias("calm"), MARKET)
    candidates_df = weekly_risk_df.where(volatility.isNotNull()).withColumn(
        "standing", sort_key
    )
    top_df = top_per_key(
        candidates_df, [week_col], ["standing"], top_k, "volatility_rank"
    )
    prev_week_df = candidates_df.select(
        date_add(week_col, WEEK.days).alias(week_col), MARKET, "standing"
    )
    # Both broadcasts have at most `top_k` rows per calendar week, regardless of market count.
    top_prev_week_df = prev_week_df.join(
        broadcast(top_df), [week_col, MARKET], "left_semi"
    )
    prev_ranks_df = (
        prev_week_df.select(week_col, col("standing").alias("rival"))
        .join(broadcast(top_prev_week_df), week_col)
        .groupBy(week_col, MARKET)
        .agg(count_if(col("rival") <= col("standing")).alias("previous_rank"))
    )
    return top_df.join(prev_ranks_df, [week_col, MARKET], "left").select(
        week_col,
        col("volatility_rank").cast("long"),
        MARKET,
        volatility,
        "var_95",
        "cvar_95",
        "previous_rank",
    )
