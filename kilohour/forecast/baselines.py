"""Baseline forecasts for benchmarking the LSTM, and drift metrics for diagnosing poor results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    posexplode,
    posexplode_outer,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from kilohour.forecast.samples import (
    SAMPLE_COLUMNS,
    TEST,
    TRAIN,
    ForecastData,
    SampleBatch,
    explode_samples,
    sample_value,
)
from kilohour.forecast.scaling import element_for, measure_names
from kilohour.forecast.scoring import actual_and_predicted
from kilohour.functions.statistics import array_sum, root_mean_square
from kilohour.functions.values import FLOAT_TOLERANCE, collect_in_order
from kilohour.operators.batches import flat_values, map_batches
from kilohour.schema import DAY_AHEAD_PRICE, MARKET, MODEL_FEATURES, PRICE
from kilohour.sources.tables import TableSpec

RIDGE_PENALTY = 0.001
LINEAR_MODELS = TableSpec("linear_price_models", (MARKET,))


def evaluate_naive_forecasts(data: ForecastData) -> DataFrame:
    """Compute the per-market RMSE of four naive forecasts on the same test samples as the LSTM."""
    price = col(PRICE)
    series = data.series
    seq_len = data.sequence_length
    lags = {
        "previous_row": series.lag(price),
        "previous_day": series.lag(price, seq_len),
    }
    forecasts_df = series.with_columns(data.rows, lags).withColumn(
        "day_ahead", col(DAY_AHEAD_PRICE)
    )
    actual = when((col("split") == TEST) & (col("split_index") >= seq_len), price)
    errors = {
        name: root_mean_square(actual - col(name)) for name in (*lags, "day_ahead")
    }
    # The MSE of a constant forecast is the variance of the actuals plus the squared bias.
    bias = avg(actual) - avg(when(col("split") == TRAIN, price))
    errors["train_mean"] = sqrt(var_pop(actual) + bias * bias)
    return (
        forecasts_df.groupBy(MARKET)
        .agg(
            count(actual).alias("n_samples"),
            *(e.alias(name) for name, e in errors.items()),
        )
        .where(col("n_samples") > 0)
        .unpivot([MARKET, "n_samples"], list(errors), "baseline", "rmse_price")
        .join(data.bounds, MARKET)
        .withColumn("rmse_scaled", col("rmse_price") / element_for("span", PRICE))
        .select(MARKET, "baseline", "n_samples", "rmse_price", "rmse_scaled")
    )


def compute_feature_drift(data: ForecastData) -> DataFrame:
    """Count out-of-range test rows and compute the mean shift, per market and measure."""
    is_test, value = col("is_test"), col("value")
    test_value = when(is_test, value)
    return (
        data.scaled_vectors()
        .withColumn("is_test", col("split") == TEST)
        .select(MARKET, is_test, posexplode_outer("scaled").alias("place", "value"))
        .groupBy(MARKET, "place")
        .agg(
            count_if(is_test).alias("n_test"),
            count_if(test_value < -FLOAT_TOLERANCE).alias("n_below"),
            count_if(test_value > 1 + FLOAT_TOLERANCE).alias("n_above"),
            (avg(test_value) - avg(when(~is_test, value))).alias("mean_shift"),
        )
        .withColumn("place", measure_names()[col("place")])
        .withColumnRenamed("place", "measure")
    )


def fit_linear_models(data: ForecastData, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge regression per market that predicts the label from the last row of its window.

    Each task pre-aggregates its samples into a small Gram matrix per market, so only those
    matrices are shuffled to solve the normal equations. The intercept is not regularized.
    """

    def solve_ridge(batch: pa.RecordBatch) -> pa.RecordBatch:
        size = len(MODEL_FEATURES) + 2
        gram_matrices = flat_values(batch["products"]).reshape(-1, size, size)
        moments = gram_matrices / gram_matrices[:, :1, :1]
        penalties = np.diag([0.0] + [penalty] * len(MODEL_FEATURES))
        coefs = np.linalg.solve(moments[:, :-1, :-1] + penalties, moments[:, :-1, -1:])[
            ..., 0
        ]
        return pa.record_batch(
            {
                MARKET: batch[MARKET],
                "intercept": coefs[:, 0],
                "weights": list(coefs[:, 1:]),
            }
        )

    segments_df = (
        data.segments(TRAIN)
        .select(MARKET, *SAMPLE_COLUMNS)
        .sortWithinPartitions(MARKET)
    )
    gram_df = (
        map_batches(
            segments_df,
            _compute_gram_matrices,
            f"{MARKET} long, products array<double>",
        )
        .select(MARKET, posexplode("products").alias("cell", "product"))
        .groupBy(MARKET, "cell")
        .agg(F.sum("product").alias("total"))
        .groupBy(MARKET)
        .agg(collect_in_order(col("cell"), col("total")).alias("products"))
    )
    return map_batches(
        gram_df, solve_ridge, f"{MARKET} long, intercept double, weights array<double>"
    )


def predict_linear(models_df: DataFrame, data: ForecastData) -> DataFrame:
    """Return actual and predicted values for each test sample whose market has a linear model."""
    terms = zip_with(
        sample_value("features", 1), "weights", lambda value, weight: value * weight
    )
    return (
        explode_samples(data.segments(TEST, per_market=models_df))
        .withColumn("predicted_scaled", col("intercept") + array_sum(terms))
        .select(actual_and_predicted())
    )


def _compute_gram_matrices(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the outer products of (1, features of the window's last row, label) for each market."""
    samples = SampleBatch.of(segments)
    ones = np.ones(len(samples.labels))
    augmented_matrix = np.column_stack(
        [ones, samples.features[samples.label_rows - 1], samples.labels]
    )
    market_ids, offsets = np.unique(
        segments[MARKET].to_numpy()[samples.owners], return_index=True
    )
    gram_matrices = [
        (block.T @ block).ravel() for block in np.split(augmented_matrix, offsets[1:])
    ]
    return pa.record_batch({MARKET: market_ids, "products": gram_matrices})
