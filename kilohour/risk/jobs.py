"""Risk jobs that read the price history, falling back to the previously loaded energy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilohour.etl.loading import read_cleaned_feed
from kilohour.risk import distribution, metrics, monitoring, volatility
from kilohour.schema import ENERGY, INPUT_SCHEMAS
from kilohour.session import materialize
from kilohour.sources.inputs import has_input, read_input
from kilohour.sources.tables import TableSpec, output_folder, overwrite_table

DAILY_PRICE_SKETCHES = TableSpec("daily_price_sketches", ("period_start",))


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_input(spark, data_dir, "price_history"):
        return read_input(spark, data_dir, "price_history")
    return read_cleaned_feed(spark, data_dir, ENERGY).select(
        INPUT_SCHEMAS["price_history"].names
    )


def risk_metrics_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly risk table: each price with its 24-hour volatility, VaR and CVaR."""
    risk_df = metrics.hourly_risk(_read_prices(spark, data_dir))
    return overwrite_table(
        risk_df, output_folder(spark, output_dir), metrics.HOURLY_RISK
    )


def risk_metrics_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily risk table: price bars with seven-day volatility, VaR and CVaR."""
    risk_df = metrics.daily_risk(_read_prices(spark, data_dir))
    return overwrite_table(
        risk_df, output_folder(spark, output_dir), metrics.DAILY_RISK
    )


def risk_metrics_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weekly risk table: price bars with four-week volatility, VaR and CVaR."""
    risk_df = metrics.weekly_risk(_read_prices(spark, data_dir))
    return overwrite_table(
        risk_df, output_folder(spark, output_dir), metrics.WEEKLY_RISK
    )


def price_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily risk metrics of hourly price changes instead of price levels."""
    return metrics.daily_change_risk(_read_prices(spark, data_dir))


def spread_risk_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly risk of a day-ahead position: actual minus day-ahead price."""
    return metrics.weekly_spread_risk(_read_prices(spark, data_dir))


def risk_both_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VaR and tail means at 90%, 95% and 99% confidence for sellers and buyers."""
    return metrics.daily_tail_risk(_read_prices(spark, data_dir))


def market_index_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly risk of the equal-weight price index of all markets."""
    return metrics.index_risk(_read_prices(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily VaR: breach frequency and severity per market and month."""
    return monitoring.monthly_var_breaches(_read_prices(spark, data_dir))


def var_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag markets whose daily VaR breach rate differs significantly from 5%."""
    return monitoring.var_coverage(
        monitoring.daily_var_breaches(_read_prices(spark, data_dir))
    )


def var_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hourly breaches of the trailing VaR into episodes."""
    return monitoring.breach_episodes(_read_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that are outliers relative to their market's preceding week."""
    return monitoring.detect_spikes(_read_prices(spark, data_dir))


def most_volatile_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's ten most volatile markets with their previous week's rank."""
    return monitoring.top_volatile_markets(
        materialize(metrics.weekly_risk(_read_prices(spark, data_dir)))
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts faster than fixed windows."""
    return volatility.compute_ewma_volatility(_read_prices(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each market's price changes and forecast the next hour's volatility."""
    return volatility.fit_garch(_read_prices(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles over the full history, per market and overall."""
    return distribution.market_percentiles(_read_prices(spark, data_dir))


def approx_price_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a price sketch per day and estimate daily, monthly and overall percentiles from it."""
    sketches_df = distribution.daily_sketches(_read_prices(spark, data_dir))
    stored_df = overwrite_table(
        sketches_df, output_folder(spark, output_dir), DAILY_PRICE_SKETCHES
    )
    return distribution.approx_percentiles(stored_df)


def approx_pooled_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly VaR and CVaR over the pooled prices of all markets."""
    return distribution.pooled_weekly_risk(_read_prices(spark, data_dir))
