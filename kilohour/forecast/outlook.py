"""Forecast future hourly prices from each market's latest rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size

from kilohour.forecast.lstm import Network
from kilohour.forecast.model import PriceModel
from kilohour.forecast.samples import get_latest_rows
from kilohour.forecast.scaling import measure_array, unscale_value
from kilohour.forecast.scoring import WINDOWS_PER_PASS
from kilohour.functions.clock import HOUR
from kilohour.functions.values import collect_in_order
from kilohour.operators.batches import flat_values, map_batches, append_columns
from kilohour.schema import (
    DAY_AHEAD_PRICE,
    MARKET,
    MODEL_MEASURES,
    PRICE,
    PRICE_LAGS,
    TIME,
)

HOURS_PER_DAY = 24

_MEASURE_INDEX = {measure: index for index, measure in enumerate(MODEL_MEASURES)}


def predict_next_hour(model: PriceModel, usable_df: DataFrame) -> DataFrame:
    """Predict the next hour's price for each market with a full window of usable rows."""
    predicted = col("predictions")[0]
    return _forecast_by_market(model, usable_df, model.sequence_length, hours=1).select(
        MARKET,
        "window_start",
        "window_end",
        (col("window_end") + lit(HOUR)).alias("forecast_time"),
        predicted.alias("predicted_scaled"),
        unscale_value(predicted, PRICE).alias("predicted_price"),
    )


def predict_next_day(model: PriceModel, usable_df: DataFrame) -> DataFrame:
    """Predict each market's next 24 hourly prices autoregressively.

    Each future row reuses the weather, generation and load from 24 rows earlier. Its price, price
    difference and lag features are derived from the predictions.
    """
    history_length = max(model.sequence_length, HOURS_PER_DAY, *PRICE_LAGS.values())
    forecast_df = _forecast_by_market(model, usable_df, history_length, HOURS_PER_DAY)
    horizon = col("step") + 1
    return forecast_df.select(
        "*", posexplode("predictions").alias("step", "predicted")
    ).select(
        MARKET,
        horizon.alias("horizon"),
        (col("window_end") + horizon * lit(HOUR)).alias("forecast_time"),
        unscale_value(col("predicted"), PRICE).alias("predicted_price"),
    )


def _forecast_by_market(
    model: PriceModel, usable_df: DataFrame, history_length: int, hours: int
) -> DataFrame:
    """Return one row of scaled `predictions` per market with at least `history_length` rows."""
    history_df = (
        get_latest_rows(usable_df, history_length)
        .groupBy(MARKET)
        .agg(
            F.min(TIME).alias("window_start"),
            F.max(TIME).alias("window_end"),
            collect_in_order(col(TIME), measure_array()).alias("history"),
        )
        .where(size("history") == history_length)
        .join(model.bounds.select(MARKET, "low", "span"), MARKET)
    )
    network = model.network
    steps = model.sequence_length

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [
            flat_values(batch[name]).reshape(batch.num_rows, -1, len(MODEL_MEASURES))
            for name in ("history", "low", "span")
        ]
        split_indices = range(WINDOWS_PER_PASS, batch.num_rows, WINDOWS_PER_PASS)
        minibatches = zip(*(np.split(array, split_indices) for array in arrays))
        network_fp64 = network.in_double_precision()
        predictions = np.vstack(
            [
                _predict_autoregressive(network_fp64, *args, steps, hours)
                for args in minibatches
            ]
        )
        return append_columns(
            batch.drop_columns("history"), predictions=list(predictions)
        )

    return map_batches(
        history_df,
        predict_batch,
        f"{MARKET} long, window_start timestamp_ntz, window_end timestamp_ntz, "
        "low array<double>, span array<double>, predictions array<double>",
    )


def _predict_autoregressive(
    network: Network,
    history: np.ndarray,
    low: np.ndarray,
    span: np.ndarray,
    steps: int,
    hours: int,
) -> np.ndarray:
    """Return scaled predictions (market, hour) from unscaled `history` (market, row, measure)."""
    price_index = _MEASURE_INDEX[PRICE]
    predictions = []
    for _ in range(hours):
        if predictions:
            last_price = (
                low[:, 0, price_index] + predictions[-1] * span[:, 0, price_index]
            )
            history = np.concatenate(
                [history[:, 1:], _build_next_row(history, last_price)[:, None]], axis=1
            )
        window = (history[:, -steps:] - low) / span
        predictions.append(network.predict(np.delete(window, price_index, axis=2)))
    return np.column_stack(predictions)


def _build_next_row(history: np.ndarray, price: np.ndarray) -> np.ndarray:
    row = history[:, -HOURS_PER_DAY].copy()
    row[:, _MEASURE_INDEX[PRICE]] = price
    row[:, _MEASURE_INDEX["price_difference"]] = (
        price - row[:, _MEASURE_INDEX[DAY_AHEAD_PRICE]]
    )
    for name, lag in PRICE_LAGS.items():
        row[:, _MEASURE_INDEX[name]] = history[:, -lag, _MEASURE_INDEX[PRICE]]
    return row
