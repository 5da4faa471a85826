"""Build sliding-window samples: 24 consecutive feature rows labelled with the next price.

Adjacent samples overlap in all but one row, so they are packed into segments. A segment is a
contiguous range of rows from one market and split, with the arrays `date_time`, `price_actual`,
`label` (the scaled price) and `features`, and the window length `steps`. Each row after the first
`steps` labels one sample. This keeps shuffles and caches close to the size of the source table
instead of 24 times as large.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    size,
    when,
)

from kilohour.forecast.scaling import (
    element_for,
    fit_bounds,
    measure_array,
    scale_measures,
    unscale_value,
    drop_label,
)
from kilohour.functions.values import all_not_null, integer_divide
from kilohour.operators.batches import flat_values
from kilohour.operators.rows import top_per_key
from kilohour.operators.segments import SEGMENT, split_into_segments
from kilohour.operators.series import SeriesSpec, series_by_time
from kilohour.schema import HOUR_KEY, MARKET, MODEL_MEASURES, PRICE, TIME
from kilohour.session import materialize

log = logging.getLogger(__name__)

SEQUENCE_LENGTH = 24
SAMPLES_PER_SEGMENT = 128
SAMPLE_COLUMNS = ("steps", "label", "features")
TRAIN = "train"
VALIDATION = "validation"
UNUSED = "unused"
TEST = "test"


def store_usable_rows(features_df: DataFrame) -> DataFrame:
    """Materialize the feature rows with no null measures and log how many were dropped."""
    observation = Observation()
    is_usable = all_not_null(MODEL_MEASURES)
    observed_df = features_df.observe(
        observation, count("*").alias("all"), count_if(~is_usable).alias("lost")
    )
    usable_df = materialize(observed_df.where(is_usable))
    log.info(
        "Left out %(lost)d of %(all)d forecasting rows for null measures",
        observation.get,
    )
    return usable_df


def split_by_time(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add `row_index`, `split` and `split_index` (the row's index within its split).

    The last 20% of each market's rows, rounded up, form the test split. Earlier rows are split
    80/20 into train and validation. Both sizes are rounded down, which can leave one row unused.
    """
    indexed_df = series.with_columns(
        df, {"row_index": series.row_index(), "_size": series.total(lit(1))}
    )
    index = col("row_index")
    test_start = integer_divide(col("_size") * 4, 5)
    validation_start = integer_divide(test_start * 4, 5)
    unused_start = validation_start + integer_divide(test_start, 5)
    split, split_start = lit(TRAIN), lit(0)
    for name, boundary in (
        (VALIDATION, validation_start),
        (UNUSED, unused_start),
        (TEST, test_start),
    ):
        split = when(index >= boundary, name).otherwise(split)
        split_start = when(index >= boundary, boundary).otherwise(split_start)
    return indexed_df.withColumns(
        {"split": split, "split_index": index - split_start}
    ).drop("_size")


def fit_bounds_before_test(features_df: DataFrame) -> DataFrame:
    """Fit just the `ForecastData` bounds, shuffling only key columns to find the test periods."""
    usable_df = store_usable_rows(features_df)
    series = series_by_time(usable_df)
    test_df = split_by_time(usable_df.select(*HOUR_KEY), series).where(
        col("split") == TEST
    )
    test_starts_df = materialize(
        test_df.groupBy(MARKET).agg(F.min(TIME).alias("test_start"))
    )
    return fit_bounds(
        usable_df.join(test_starts_df, MARKET).where(col(TIME) < col("test_start"))
    )


@dataclass(frozen=True)
class ForecastData:
    """Usable feature rows with their split assignments and scaling bounds."""

    rows: DataFrame
    series: SeriesSpec
    bounds: DataFrame
    sequence_length: int = SEQUENCE_LENGTH

    @classmethod
    def from_features(cls, features_df: DataFrame) -> ForecastData:
        """Split the features by time and fit bounds on all usable rows before the test period."""
        usable_df = store_usable_rows(features_df)
        series = series_by_time(usable_df)
        split_df = split_by_time(series.blocked(usable_df), series)
        return cls(split_df, series, fit_bounds(split_df.where(col("split") != TEST)))

    def with_bounds(self, bounds_df: DataFrame) -> ForecastData:
        return replace(self, bounds=bounds_df)

    def with_sequence_length(self, sequence_length: int) -> ForecastData:
        return replace(self, sequence_length=sequence_length)

    def where(self, condition: Column) -> ForecastData:
        """Filter the rows without refitting the bounds."""
        return replace(self, rows=self.rows.where(condition))

    def scaled_vectors(self) -> DataFrame:
        """Join the bounds and add the `scaled` measure array, dropping markets without bounds."""
        joined_df = self.series.attach(self.rows, self.bounds)
        return joined_df.withColumn("scaled", scale_measures(measure_array()))

    def scaled_rows(self) -> DataFrame:
        """Return the rows with a column per scaled measure and the inverse-transformed price."""
        return self.scaled_vectors().select(
            *HOUR_KEY,
            "split",
            *(
                element_for("scaled", measure).alias(measure)
                for measure in MODEL_MEASURES
            ),
            unscale_value(element_for("scaled", PRICE), PRICE).alias("price_restored"),
        )

    def train_means(self) -> DataFrame:
        """Return each market's training mean of every scaled measure as the array `means`."""
        grouped_train = self.rows.where(col("split") == TRAIN).groupBy(MARKET)
        means_df = grouped_train.agg(measure_array("avg").alias("means")).join(
            self.bounds, MARKET
        )
        return means_df.select(MARKET, scale_measures(col("means")).alias("means"))

    def segments(self, *splits: str, per_market: DataFrame | None = None) -> DataFrame:
        """Build segments for the given splits, with `price_low` and `price_span` for unscaling.

        If `per_market` is given, its columns are joined to each segment and unmatched markets are
        dropped.
        """
        extra_columns = [] if per_market is None else per_market.drop(MARKET).columns
        bounds_df = (
            self.bounds if per_market is None else self.bounds.join(per_market, MARKET)
        )
        scaled_df = (
            self.where(col("split").isin(*splits))
            .with_bounds(bounds_df)
            .scaled_vectors()
        )
        inputs_df = scaled_df.withColumns(
            {
                "features": drop_label(col("scaled")).cast("array<float>"),
                "label": element_for("scaled", PRICE).cast("float"),
                "price_low": element_for("low", PRICE),
                "price_span": element_for("span", PRICE),
            }
        )
        segments_df = split_into_segments(
            inputs_df,
            keys=[MARKET, "split"],
            index=col("split_index"),
            columns=[TIME, PRICE, "label", "features"],
            length=SAMPLES_PER_SEGMENT,
            overlap=self.sequence_length,
            constants=["price_low", "price_span", *extra_columns],
        )
        return segments_df.withColumn("steps", lit(self.sequence_length)).where(
            sample_count() > 0
        )


def sample_count() -> Column:
    """Return the number of samples in a segment."""
    return size("label") - col("steps")


def explode_samples(segments_df: DataFrame) -> DataFrame:
    """Explode segments into one row per sample, with the label's array index in `at`."""
    label_indices = sequence("steps", size("label") - 1)
    return segments_df.withColumn("at", explode(label_indices))


def sample_value(array_column: str, lag: Column | int = 0) -> Column:
    """Return the array element `lag` rows before the label. Requires `explode_samples` rows."""
    return col(array_column)[col("at") - lag]


def sample_index() -> Column:
    """Return the zero-based index of an `explode_samples` row within its market and split."""
    return col(SEGMENT) * SAMPLES_PER_SEGMENT + col("at") - col("steps")


def windows(segments_df: DataFrame) -> DataFrame:
    """Return one row per sample, each with its own copy of the input window."""
    steps = col("steps")
    return explode_samples(segments_df).select(
        MARKET,
        sample_value(TIME).alias(TIME),
        "split",
        sample_value(TIME, steps).alias("window_start"),
        sample_value(TIME, 1).alias("window_end"),
        F.slice("features", col("at") - steps + 1, steps).alias("x"),
        sample_value("label").alias("y"),
    )


def get_latest_rows(usable_df: DataFrame, num_rows: int) -> DataFrame:
    """Return each market's latest `num_rows` usable rows, or all of them if it has fewer."""
    measures_df = usable_df.select(*HOUR_KEY, *MODEL_MEASURES)
    return top_per_key(measures_df, [MARKET], [desc(TIME)], num_rows, "_age").drop(
        "_age"
    )


class SampleBatch(NamedTuple):
    """A task's segments as NumPy arrays. Windows are extracted on demand."""

    features: np.ndarray
    labels: np.ndarray
    label_rows: np.ndarray
    owners: np.ndarray
    steps: int

    @classmethod
    def of(cls, segments: pa.RecordBatch | pa.Table) -> SampleBatch:
        """Build a batch from `SAMPLE_COLUMNS`. `features` is per row, other arrays per sample."""
        steps = segments["steps"][0].as_py()
        lengths = pc.list_value_length(segments["label"]).to_numpy()
        segment_indices = np.repeat(np.arange(len(lengths)), lengths)
        row_offsets = (
            np.arange(len(segment_indices))
            - (np.cumsum(lengths) - lengths)[segment_indices]
        )
        label_rows = np.flatnonzero(row_offsets >= steps)
        features = flat_values(segments["features"]).reshape(len(segment_indices), -1)
        labels = flat_values(segments["label"])
        return cls(
            features, labels[label_rows], label_rows, segment_indices[label_rows], steps
        )

    def windows(self, sample_indices: Sequence[int] | slice) -> np.ndarray:
        return self.features[
            self.label_rows[sample_indices, None] + np.arange(-self.steps, 0)
        ]
