"""Forecast value at risk (VaR) as the 5% quantile of the next price, given its input window.

The model follows filtered historical simulation (Barone-Adesi et al., 1999). The next price move
is normalised by the window's mean absolute hourly move. A linear model shared by all markets
predicts the expected move from the window's prices and its last row of weather, generation and
load. Adding the 5% quantile of the residuals gives the VaR threshold.
Modelling moves rather than levels keeps the model calibrated when prices leave the training range.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, percentile_approx

from kilohour.forecast.samples import SEQUENCE_LENGTH, explode_samples, sample_value
from kilohour.functions.values import sum_of
from kilohour.operators.batches import map_batches
from kilohour.risk.frames import TAIL_PERCENT
from kilohour.schema import MARKET, MODEL_FEATURES, PRICE, TIME
from kilohour.session import materialize
from kilohour.sources.folders import Folder, VersionedFolder

_PRICE_INPUTS = (
    "hour_before",
    "day_before",
    "window_mean",
    "window_low",
    "window_high",
)
INPUTS = ("constant", *_PRICE_INPUTS, *MODEL_FEATURES)

# Minimum move unit, as a fraction of the market's price range. Avoids division by zero for
# halted markets.
_MIN_UNIT = 0.002
_RANK_ACCURACY = 10_000
_RIDGE = 0.001


@dataclass(frozen=True)
class QuantileModel:
    weights: dict[str, float]
    error_quantile: float

    @classmethod
    def fit(cls, segments_df: DataFrame) -> QuantileModel | None:
        """Fit the model on all samples in the segments. Return None if there are no samples."""
        columns = (*INPUTS, "move")
        samples_df = materialize(
            _build_regression_samples(segments_df).select(*columns)
        )
        products_df = map_batches(
            samples_df, _compute_gram_matrix, "cell long, product double"
        )
        sums = (
            products_df.groupBy("cell")
            .sum("product")
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )
        if not len(sums):
            return None
        moments = sums.reshape(len(columns), -1) / sums[0]
        regularised_gram = moments[:-1, :-1] + _RIDGE * np.eye(len(INPUTS))
        coefficients = np.linalg.solve(regularised_gram, moments[:-1, -1])
        weights = dict(zip(INPUTS, coefficients.tolist()))
        residual = col("move") - _expected_move(weights)
        quantile = percentile_approx(residual, TAIL_PERCENT / 100, _RANK_ACCURACY)
        return cls(weights, samples_df.agg(quantile).first()[0])

    def predict(self, segments_df: DataFrame) -> DataFrame:
        """Return each sample's actual price, predicted VaR and breach flag (price below VaR)."""
        move = _expected_move(self.weights) + self.error_quantile
        var_threshold = col("price_low") + (col("last") + col("unit") * move) * col(
            "price_span"
        )
        actual = sample_value(PRICE)
        return _build_regression_samples(segments_df).select(
            MARKET,
            sample_value(TIME).alias(TIME),
            actual.alias("actual_price"),
            var_threshold.alias("predicted_var_95"),
            (actual < var_threshold).alias("is_breach"),
        )

    def save(self, folder: Folder, bounds_df: DataFrame) -> None:
        with VersionedFolder(folder).overwrite("model", asdict(self)) as staging_folder:
            bounds_df.write.parquet((staging_folder / "bounds").path)

    @classmethod
    def load(cls, folder: Folder) -> tuple[QuantileModel, DataFrame]:
        """Load the latest model version and its scaling bounds from a folder."""
        version = VersionedFolder(folder).latest()
        return cls(**version.details()), folder.spark.read.parquet(
            (version.folder / "bounds").path
        )


def _build_regression_samples(segments_df: DataFrame) -> DataFrame:
    """Return one row per sample with the inputs and target `move`, relative to the last price.

    Features are clipped to their fitted range to limit the effect of drift on the VaR threshold.
    """
    prices = [
        sample_value("label", lag).cast("double")
        for lag in range(SEQUENCE_LENGTH, 0, -1)
    ]
    total_abs_move = sum_of(
        F.abs(later - earlier) for earlier, later in zip(prices, prices[1:])
    )
    levels = {
        "hour_before": prices[-2],
        "day_before": prices[0],
        "window_mean": sum_of(prices) / len(prices),
        "window_low": least(*prices),
        "window_high": greatest(*prices),
        "move": sample_value("label"),
    }
    samples_df = explode_samples(segments_df).withColumns(
        {
            "last": prices[-1],
            "unit": total_abs_move / (len(prices) - 1) + _MIN_UNIT,
            "constant": lit(1.0),
        }
    )
    moves = {
        name: (level - col("last")) / col("unit") for name, level in levels.items()
    }
    latest_features = {
        name: expr(f"least(greatest(double(features[at - 1][{index}]), 0D), 1D)")
        for index, name in enumerate(MODEL_FEATURES)
    }
    return samples_df.withColumns(moves | latest_features)


def _compute_gram_matrix(cases: pa.RecordBatch) -> pa.RecordBatch:
    """Return the batch's Gram matrix (`X.T @ X`), flattened to one row per cell."""
    matrix = np.column_stack([column.to_numpy() for column in cases.columns])
    products = (matrix.T @ matrix).ravel()
    return pa.record_batch({"cell": np.arange(len(products)), "product": products})


def _expected_move(weights: dict[str, float]) -> Column:
    return sum_of(col(name) * weight for name, weight in weights.items())
