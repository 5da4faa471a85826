"""Walk-forward backtest of a small price model that is retrained weekly.

A least-squares fit and its error can both be computed from moments. Prices are therefore
aggregated once per market and week, and each week's model is fitted from running totals over
those few rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, sqrt, try_divide

from kilohour.forecast.baselines import RIDGE_PENALTY
from kilohour.functions.clock import HOUR, week_of
from kilohour.functions.statistics import root_mean_square
from kilohour.functions.values import all_not_null, sum_of
from kilohour.operators.trailing import TrailingAggregate, with_trailing_aggregates
from kilohour.schema import DAY_AHEAD_PRICE, MARKET, PRICE, TIME

MIN_TRAIN_CASES = 168

_VARIABLES = ("actual", "ahead", "previous")
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))


def walk_forward(prices_df: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Compute the weekly RMSE of a ridge model and of a naive previous-price baseline.

    Each week's model is fitted on all earlier weeks. Its features are the previous hour's price
    and the day-ahead price.
    """
    weekly_df = _with_training_moments(_weekly_moments(prices_df))
    fitted_df = _with_ridge_weights(
        weekly_df.where(col("n_train") >= MIN_TRAIN_CASES), penalty
    )
    return fitted_df.select(
        MARKET,
        "week_start",
        "n_train",
        "n_test",
        _model_rmse().alias("model_rmse"),
        "naive_rmse",
    )


def _weekly_moments(prices_df: DataFrame) -> DataFrame:
    renamed_df = prices_df.withColumnsRenamed(
        {PRICE: "actual", DAY_AHEAD_PRICE: "ahead"}
    )
    lags = {"previous": TrailingAggregate(F.max("actual"), HOUR, HOUR)}
    samples_df = with_trailing_aggregates(renamed_df, [MARKET], col(TIME), lags).where(
        all_not_null(_VARIABLES)
    )
    return samples_df.groupBy(MARKET, week_of(col(TIME)).alias("week_start")).agg(
        count("*").alias("n_test"),
        root_mean_square(col("actual") - col("previous")).alias("naive_rmse"),
        *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(covar_pop(a, b).alias(f"test_{a}_{b}") for a, b in _VARIABLE_PAIRS),
    )


def _with_training_moments(weekly_df: DataFrame) -> DataFrame:
    """Add the covariances over all prior weeks and this week's mean shifts relative to those weeks.

    Means are centered on the market's first week to avoid losing precision at high price levels.
    """
    market_window = Window.partitionBy(MARKET).orderBy("week_start")
    train_window = market_window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n_test")
    means = {name: col(f"mean_{name}") for name in _VARIABLES}

    def train_mean(value: Column) -> Column:
        return F.sum(n * value).over(train_window) / F.sum(n).over(train_window)

    centered_means = {
        f"mean_{name}": value - F.first(value).over(market_window)
        for name, value in means.items()
    }
    covariances = {
        f"train_{a}_{b}": train_mean(_covariance("test", a, b) + means[a] * means[b])
        - train_mean(means[a]) * train_mean(means[b])
        for a, b in _VARIABLE_PAIRS
    }
    mean_shifts = {
        f"shift_{name}": value - train_mean(value) for name, value in means.items()
    }
    return weekly_df.withColumns(centered_means).withColumns(
        {"n_train": F.sum(n).over(train_window), **covariances, **mean_shifts}
    )


def _with_ridge_weights(weekly_df: DataFrame, penalty: float) -> DataFrame:
    """Add the ridge weights, solving the 2x2 normal equations by Cramer's rule."""
    diag_ahead, diag_previous = (
        _covariance("train", name, name) + penalty for name in ("ahead", "previous")
    )
    off_diag = _covariance("train", "ahead", "previous")
    rhs_ahead, rhs_previous = (
        _covariance("train", "actual", name) for name in ("ahead", "previous")
    )
    determinant = diag_ahead * diag_previous - off_diag * off_diag
    return weekly_df.withColumns(
        {
            "weight_ahead": try_divide(
                rhs_ahead * diag_previous - rhs_previous * off_diag, determinant
            ),
            "weight_previous": try_divide(
                rhs_previous * diag_ahead - rhs_ahead * off_diag, determinant
            ),
            "weight_actual": lit(-1.0),
        }
    )


def _model_rmse() -> Column:
    """Compute the RMSE from the three variables' moments, as the residual is their weighted sum."""
    weights = {name: col(f"weight_{name}") for name in _VARIABLES}
    bias = sum_of(weights[name] * col(f"shift_{name}") for name in _VARIABLES)
    variance = sum_of(
        weights[a] * weights[b] * _covariance("test", a, b)
        for a, b in product(_VARIABLES, repeat=2)
    )
    return sqrt(F.abs(variance) + bias * bias)


def _covariance(split: str, first: str, second: str) -> Column:
    return col("_".join([split, *sorted([first, second])]))
