"""Trailing window frames of prices and the risk metrics computed from them.

A frame is a sorted array of non-null values in the `frame` column. It covers a fixed time range of
one series with one row per timestamp, so its size is bounded: 24, 145 or 673 hourly values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    flatten,
    least,
    sort_array,
    stddev_samp,
    when,
)

from kilohour.functions.clock import DAY, HOUR, WEEK, day_of, midnight_of, week_of
from kilohour.functions.statistics import (
    array_mean,
    merge_moments,
    moments,
    sample_stddev,
    sorted_percentile,
)
from kilohour.operators.trailing import TrailingAggregate, with_trailing_aggregates
from kilohour.schema import MARKET, TIME

FRAME = "frame"
TAIL_PERCENT = 5
HOURLY_LOOKBACK = 23 * HOUR


@dataclass(frozen=True)
class Period:
    """A reporting period. Its window frame ends at the period's starting midnight, inclusive."""

    column: str
    start_of: Callable[[Column], Column]
    lookback: timedelta
    volatility: str


DAILY = Period("day", day_of, 6 * DAY, "volatility_7d")
WEEKLY = Period("week_start", week_of, 4 * WEEK, "volatility_4w")


def period_frames(
    df: DataFrame,
    value: Column,
    period: Period,
    period_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the window frame and its volatility for each market and period in the input.

    `period_aggs` adds aggregates over the rows within the period. Values are collected once per
    period and concatenated into frames, which avoids shuffling a row for every frame it is in.
    """
    timestamp = col(TIME)
    period_start = period.start_of(timestamp)
    opening_value = when(timestamp == midnight_of(period_start), value)
    periods_df = (
        df.where(timestamp.isNotNull())
        .groupBy(MARKET, period_start.alias(period.column))
        .agg(
            collect_list(value).alias("_values"),
            moments(value).alias("_moments"),
            collect_list(opening_value).alias("_opening"),
            moments(opening_value).alias("_opening_moments"),
            *(aggregate.alias(name) for name, aggregate in (period_aggs or {}).items()),
        )
    )
    trailing_aggs = {
        name: TrailingAggregate(collect_list(name), period.lookback, DAY)
        for name in ("_values", "_moments")
    }
    volatility = F.aggregate(
        "_moments", col("_opening_moments"), merge_moments, sample_stddev
    )
    return (
        with_trailing_aggregates(
            periods_df, [MARKET], midnight_of(col(period.column)), trailing_aggs
        )
        .withColumn(FRAME, sort_array(concat(flatten("_values"), "_opening")))
        .withColumn(period.volatility, volatility)
        .drop(*trailing_aggs, "_opening", "_opening_moments")
    )


def hourly_frames(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (MARKET,),
    lookback: timedelta = HOURLY_LOOKBACK,
) -> DataFrame:
    """Add each row's trailing frame of `value_col` (24 hours by default) and `volatility_1d`."""
    trailing_aggs = {
        FRAME: TrailingAggregate(collect_list(value_col), lookback),
        "volatility_1d": TrailingAggregate(stddev_samp(value_col), lookback),
    }
    return with_trailing_aggregates(df, keys, col(TIME), trailing_aggs).withColumn(
        FRAME, sort_array(FRAME)
    )


def tail_risk(
    frames_df: DataFrame, percent: int = TAIL_PERCENT, tie_margin: float = 0.0
) -> DataFrame:
    """Replace each frame with its VaR (lower-tail percentile) and CVaR (mean at or below VaR).

    Output columns are suffixed with the confidence level, e.g. `var_95` and `cvar_95`. Values up to
    `tie_margin` above VaR count as ties. Use it for derived values such as differences, where
    floating-point error makes equal amounts differ slightly.
    """
    confidence = 100 - percent
    var = col(f"var_{confidence}")
    return (
        frames_df.withColumn(
            f"var_{confidence}", sorted_percentile(col(FRAME), percent)
        )
        .withColumn("_tail", F.filter(FRAME, lambda value: value <= var + tie_margin))
        .withColumn(f"cvar_{confidence}", least(array_mean(col("_tail")), var))
        .drop(FRAME, "_tail")
    )
