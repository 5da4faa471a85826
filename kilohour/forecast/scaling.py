"""Min-max scaling per market.

Bounds have one row per market with `n_rows` and the arrays `low`, `high` and `span`, in
`MODEL_MEASURES` order. MLlib's scaler is not used because it cannot scale per group and maps a
constant measure to 0.5 rather than 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from kilohour.functions.values import FLOAT_TOLERANCE
from kilohour.schema import MARKET, MODEL_MEASURES, PRICE
from kilohour.sources.tables import TableSpec

BOUND_NAMES = ("low", "high", "span")
BOUNDS = TableSpec("minmax_bounds", (MARKET,))


def measure_array(aggregate: str = "") -> Column:
    """Build an array of all measures, optionally applying an SQL aggregate (e.g. `min`) to each."""
    return expr(
        f"array({', '.join(f'{aggregate}({name})' for name in MODEL_MEASURES)})"
    )


def measure_names() -> Column:
    return expr(f"array({', '.join(map(repr, MODEL_MEASURES))})")


def element_for(array_column: str, measure: str) -> Column:
    """Return the element for `measure` from a per-measure array column, such as `span`."""
    return expr(f"{array_column}[{MODEL_MEASURES.index(measure)}]")


def drop_label(measures: Column) -> Column:
    """Remove the price label from an array of all measures, leaving the features."""
    label_index = MODEL_MEASURES.index(PRICE)
    return concat(
        F.slice(measures, 1, label_index),
        F.slice(measures, label_index + 2, len(MODEL_MEASURES)),
    )


def fit_bounds(df: DataFrame) -> DataFrame:
    """Compute the range of every measure per market. A constant measure gets a span of 1."""
    min_max_df = df.groupBy(MARKET).agg(
        count("*").alias("n_rows"),
        measure_array("min").alias("low"),
        measure_array("max").alias("high"),
    )
    return _with_spans(min_max_df)


def bounds_from_rows(long_df: DataFrame) -> DataFrame:
    """Build bounds from one row per market and `measure`, dropping markets missing a measure."""
    position = array_position(measure_names(), col("measure"))
    grouped = long_df.where(position > 0).groupBy(MARKET)
    markets_df = grouped.agg(
        sort_array(collect_set(struct(position, "low", "high"))).alias("all")
    )
    complete_df = markets_df.where(size("all") == len(MODEL_MEASURES))
    unknown_count = lit(None).cast("long").alias("n_rows")
    return _with_spans(complete_df.select(MARKET, unknown_count, "all.low", "all.high"))


def _with_spans(min_max_df: DataFrame) -> DataFrame:
    span = zip_with(
        "low",
        "high",
        lambda low, high: when(high - low < FLOAT_TOLERANCE, 1).otherwise(high - low),
    )
    return min_max_df.withColumn("span", span)


def bounds_by_measure(bounds_df: DataFrame) -> DataFrame:
    """Explode the bounds into one row per market and measure."""
    measures = measure_names().alias("measure")
    long_df = bounds_df.select(
        MARKET, "n_rows", inline(arrays_zip(measures, *BOUND_NAMES))
    )
    return long_df.select(MARKET, "measure", "n_rows", *BOUND_NAMES)


def scale_measures(measures: Column) -> Column:
    """Scale an array of all measures to [0, 1] using the row's bounds, without clipping."""
    return transform(
        measures, lambda value, i: (value - col("low")[i]) / col("span")[i]
    )


def unscale_value(value: Column, measure: str) -> Column:
    """Convert a scaled value back to the measure's original unit."""
    return element_for("low", measure) + value * element_for("span", measure)
