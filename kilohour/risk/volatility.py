"""Volatility models that give more weight to recent price changes: EWMA and GARCH(1,1).

Both are recursions over a full series, and both are computed in parallel over its segments.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    when,
)

from kilohour.functions.values import integer_divide
from kilohour.operators.batches import map_batches, append_columns
from kilohour.operators.segments import (
    SEGMENT,
    split_into_segments,
    repartition_segments,
)
from kilohour.operators.series import SeriesSpec, series_by_time
from kilohour.risk.metrics import filter_valid_prices
from kilohour.schema import HOUR_KEY, MARKET, PRICE

EWMA_DECAY = 0.94
GARCH_MIN_CHANGES = 168
GARCH_SEGMENT_LENGTH = 16_384

# The grid search covers all multiples of 1 / _GRID_STEPS with alpha + beta < 1.
_GRID_STEPS = 100
# Warm-up rows. The initial state is then negligible even for the largest beta: 0.99 ** 5000 < 1e-21.
_GARCH_MEMORY = 5_000
_ROWS_PER_PASS = 1_024
_FACTORS_PER_LOG = 16


def _price_changes(prices_df: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Compute consecutive price differences, even across time gaps, with a zero-based `step`."""
    valid_df = filter_valid_prices(prices_df)
    price = col(PRICE)
    series = series_by_time(valid_df)
    lagged_df = series.with_columns(
        valid_df, {"row": series.row_index(), "before": series.lag(price)}
    )
    changes_df = lagged_df.where(col("row") > 0).select(
        *HOUR_KEY,
        (col("row") - 1).alias("step"),
        (price - col("before")).alias("price_change"),
    )
    return changes_df, series


def compute_ewma_volatility(
    prices_df: DataFrame, decay: float = EWMA_DECAY
) -> DataFrame:
    """Compute the exponentially weighted volatility up to and including each price change.

    Within a segment the recursion is a cumulative sum with growing weights, and the segment length
    keeps those below 1e150. Each segment carries over state from the previous two; older terms are
    dropped because they have decayed by a factor of 1e-300.
    """
    segment_length = max(1, int(-150 / math.log10(decay)))
    step = col("step")
    squared_change = col("price_change") ** 2
    contribution = when(step == 0, squared_change).otherwise(
        (1 - decay) * squared_change
    )
    weight = F.pow(lit(decay), -(step % segment_length))
    changes_df = _price_changes(prices_df)[0].withColumns(
        {
            "stretch": integer_divide(step, segment_length),
            "growth": weight,
            "weighted": contribution * weight,
        }
    )
    segment_decay = F.pow(lit(decay**segment_length), col("ahead"))
    carryover_df = (
        changes_df.groupBy(MARKET, "stretch")
        .agg(F.sum("weighted").alias("weighted"))
        .withColumn("ahead", explode(array(lit(1), lit(2))))
        .groupBy(MARKET, (col("stretch") + col("ahead")).alias("stretch"))
        .agg(F.sum(col("weighted") * segment_decay).alias("inherited"))
    )
    window = Window.partitionBy(MARKET, "stretch").orderBy(step)
    variance = (col("own") + coalesce("inherited", lit(0.0))) / col("growth")
    return (
        changes_df.join(carryover_df, [MARKET, "stretch"], "left")
        .withColumn(
            "own",
            F.sum("weighted").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .select(*HOUR_KEY, "price_change", sqrt(variance).alias("ewma_volatility"))
    )


def fit_garch(
    prices_df: DataFrame, segment_length: int = GARCH_SEGMENT_LENGTH
) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting per market and forecast volatility one step ahead.

    The likelihood can have multiple local optima, so this runs a full grid search over alpha and
    beta. Each segment is scored independently, and the losses are then summed per market.
    """
    changes_df, series = _price_changes(prices_df)
    squared_change = col("price_change") ** 2
    totals_df = series.with_columns(
        changes_df,
        {
            "n_changes": series.total(lit(1)),
            "sum_of_squares": series.total(squared_change),
        },
    )
    eligible_df = (
        totals_df.where(
            (col("n_changes") >= GARCH_MIN_CHANGES) & (col("sum_of_squares") > 0)
        )
        .withColumn("base_variance", col("sum_of_squares") / col("n_changes"))
        .withColumn("shock", squared_change / col("base_variance"))
    )
    market_cols = ["n_changes", "base_variance"]
    segments_df = split_into_segments(
        eligible_df,
        [MARKET],
        col("step"),
        ["shock"],
        segment_length,
        _GARCH_MEMORY,
        market_cols,
    )
    scores_df = map_batches(
        repartition_segments(segments_df),
        _score_segments,
        f"{MARKET} long, {SEGMENT} long, n_changes long, base_variance double, "
        "alpha double, beta double, loss_sum double, next_variance double",
    )
    base_variance = col("base_variance")
    candidates_df = scores_df.groupBy(MARKET, *market_cols, "alpha", "beta").agg(
        (F.sum("loss_sum") / col("n_changes") + log(base_variance)).alias("loss"),
        sqrt(max_by("next_variance", SEGMENT) * base_variance).alias("next_volatility"),
    )
    best_fit = F.min(struct("loss", "alpha", "beta", "next_volatility")).alias("best")
    return (
        candidates_df.groupBy(MARKET, *market_cols)
        .agg(best_fit)
        .select(
            MARKET,
            *market_cols,
            "best.alpha",
            "best.beta",
            "best.loss",
            "best.next_volatility",
        )
    )


def _score_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Score the grid for each segment, keeping only the best fit if it covers a whole market."""
    grids = []
    for segment_index, n_changes, shocks in zip(
        *segments.select([SEGMENT, "n_changes", "shock"]).columns
    ):
        grid = _score_grid(
            shocks.values.to_numpy(), _GARCH_MEMORY if segment_index.as_py() else 0
        )
        is_full_series = len(shocks) == n_changes.as_py()
        grids.append(grid[[grid[:, 2].argmin()]] if is_full_series else grid)
    row_indices = np.repeat(np.arange(segments.num_rows), [len(grid) for grid in grids])
    scores = dict(
        zip(("alpha", "beta", "loss_sum", "next_variance"), np.vstack(grids).T)
    )
    return append_columns(segments.drop_columns("shock").take(row_indices), **scores)


def _score_grid(shocks: np.ndarray, warm_up: int) -> np.ndarray:
    """Return (alpha, beta, summed loss, next variance) rows, with the base variance scaled to 1.

    `shocks` are squared changes divided by the base variance. The variance is `1 + alpha * excess`,
    where the `excess` recursion depends only on beta, so it runs once per beta instead of per pair.
    """
    grid_values = np.arange(_GRID_STEPS) / _GRID_STEPS
    excess = np.zeros((len(shocks) + 1, _GRID_STEPS))
    for index, centered_shock in enumerate(shocks - 1):
        excess[index + 1] = grid_values * excess[index] + centered_shock
    grid = []
    for beta_index, excess_path in enumerate(np.ascontiguousarray(excess.T)):
        alphas = grid_values[: _GRID_STEPS - beta_index]
        losses = _summed_losses(alphas, excess_path[warm_up:-1], shocks[warm_up:])
        betas = np.full_like(alphas, grid_values[beta_index])
        grid.append(
            np.column_stack([alphas, betas, losses, 1 + alphas * excess_path[-1]])
        )
    return np.vstack(grid)


def _summed_losses(
    alphas: np.ndarray, excess: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    """Return the sum of `log(variance) + shock / variance` for each alpha.

    Takes logs of products to reduce log evaluations. Padding has variance 1 and adds no loss.
    """
    excess, shocks = (
        np.pad(x, (0, -len(x) % _FACTORS_PER_LOG)) for x in (excess, shocks)
    )
    terms = np.vander(excess, 2)
    weights = np.vander(alphas, 2).T
    losses = np.zeros_like(alphas)
    for start in range(0, len(shocks), _ROWS_PER_PASS):
        chunk = slice(start, start + _ROWS_PER_PASS)
        variance = terms[chunk] @ weights
        products = variance.reshape(_FACTORS_PER_LOG, -1, len(alphas)).prod(axis=0)
        losses += np.log(products).sum(axis=0) + shocks[chunk] @ np.reciprocal(
            variance, variance
        )
    return losses
