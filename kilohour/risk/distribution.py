"""Price percentiles over unbounded groups: a market's full history, or all markets pooled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from kilohour.functions.clock import WEEK, day_of, midnight_of, month_of, week_of
from kilohour.operators.percentiles import exact_percentiles
from kilohour.operators.rows import union_all
from kilohour.risk.frames import TAIL_PERCENT, WEEKLY
from kilohour.risk.metrics import filter_valid_prices
from kilohour.schema import MARKET, PRICE, TIME
from kilohour.session import materialize

EXACT_PERCENTILES = {"p01": 1, "p05": 5, "p50": 50, "p95": 95, "p99": 99}
APPROX_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95}

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence, and practically
# always below 0.5%. It uses about 50 KB regardless of the number of input prices.
SKETCH_SIZE = 2_048


def market_percentiles(prices_df: DataFrame) -> DataFrame:
    """Compute exact percentiles per market, plus an overall row with a null `market_id`."""
    scopes = array(struct(col(MARKET)), struct(lit(None).cast("long").alias(MARKET)))
    scoped_df = filter_valid_prices(prices_df).select(
        explode(scopes).alias("scope"), PRICE
    )
    percentiles_df = exact_percentiles(
        scoped_df, ("scope",), PRICE, EXACT_PERCENTILES, "n_prices"
    )
    # Merge in a zero-count placeholder so the overall row exists even when the input is empty.
    placeholder_df = prices_df.sparkSession.range(1).select(
        lit(0).cast("long").alias("n_prices")
    )
    return (
        percentiles_df.withColumn(MARKET, col("scope")[MARKET])
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(MARKET)
        .agg(*(F.max(name).alias(name) for name in ("n_prices", *EXACT_PERCENTILES)))
    )


def daily_sketches(prices_df: DataFrame) -> DataFrame:
    """Build one mergeable KLL sketch of prices per day, across all markets."""
    return (
        filter_valid_prices(prices_df)
        .groupBy(day_of(col(TIME)).alias("period_start"))
        .agg(_price_sketch())
    )


def approx_percentiles(daily_df: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall percentiles from the output of `daily_sketches`."""
    start = col("period_start")
    monthly_df = daily_df.groupBy(month_of(start).alias("period_start")).agg(
        _merged_sketch()
    )
    overall_df = monthly_df.groupBy(lit(None).cast("date").alias("period_start")).agg(
        _merged_sketch()
    )
    grain_dfs = {"day": daily_df, "month": monthly_df, "all": overall_df}
    sketches_df = union_all(
        df.withColumn("grain", lit(grain)) for grain, df in grain_dfs.items()
    )
    return sketches_df.select(
        "grain",
        start,
        kll_sketch_get_n_double("sketch").alias("n_prices"),
        *(
            _approx_percentile(percent).alias(name)
            for name, percent in APPROX_PERCENTILES.items()
        ),
    )


def pooled_weekly_risk(prices_df: DataFrame) -> DataFrame:
    """Compute weekly risk over the pooled prices of all markets. Only VaR is approximate.

    The first pass builds weekly sketches and merges them per window frame to estimate VaR. The
    second pass computes each frame's exact count, volatility and mean at or below that VaR.
    """
    week_col = WEEKLY.column
    price = col(PRICE)
    var = col("var_95")
    price_week = week_of(col(TIME))
    keyed_prices_df = filter_valid_prices(prices_df).select(
        price_week.alias("own_week"),
        (col(TIME) == midnight_of(price_week)).alias("opens"),
        PRICE,
    )
    sketch_keys = ["own_week", "opens"]
    sketches_df = keyed_prices_df.groupBy(sketch_keys).agg(_price_sketch())
    # A price is in the next four weeks' frames, plus its own week's if it falls on the week start.
    first_offset = when(col("opens"), 0).otherwise(WEEK.days)
    days_ahead = explode(
        sequence(first_offset, lit(WEEKLY.lookback.days), lit(WEEK.days))
    )
    frame_sketches_df = materialize(
        sketches_df.withColumn("ahead", days_ahead).withColumn(
            week_col, date_add("own_week", "ahead")
        )
    )
    thresholds_df = (
        frame_sketches_df.join(
            frame_sketches_df.select(col("own_week").alias(week_col)),
            week_col,
            "left_semi",
        )
        .groupBy(week_col)
        .agg(_merged_sketch(), collect_list(struct(*sketch_keys)).alias("parts"))
        .select(
            week_col, _approx_percentile(TAIL_PERCENT).alias("var_95"), inline("parts")
        )
    )
    # Safe to broadcast: at most nine small rows per calendar week, regardless of market count.
    return (
        keyed_prices_df.join(broadcast(thresholds_df), sketch_keys)
        .groupBy(week_col)
        .agg(
            count("*").alias("n_prices"),
            stddev_samp(price).alias(WEEKLY.volatility),
            F.max(var).alias("var_95"),
            least(avg(when(price <= var, price)), F.max(var)).alias("cvar_95"),
        )
    )


def _price_sketch() -> Column:
    return kll_sketch_agg_double(PRICE, SKETCH_SIZE).alias("sketch")


def _merged_sketch() -> Column:
    return kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")


def _approx_percentile(percent: int) -> Column:
    return kll_sketch_get_quantile_double("sketch", lit(percent / 100))
