"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from kilohour.functions.statistics import interpolate, percentile_rank
from kilohour.functions.values import all_not_null
from kilohour.operators.series import SeriesSpec

# Blocks are log-scaled, each with a relative width of about 1 / BLOCKS_PER_LOG_UNIT.
BLOCKS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    keys: tuple[str, ...],
    column: str,
    percents: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, with the value count in `count_col`.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This instead
    counts each distinct value, derives its ranks from a running sum partitioned by value range,
    and passes only the values at the target ranks to the final aggregate. Rows with a null key or
    value are dropped.
    """
    value, freq, cum_freq, total = (
        col(name) for name in (column, "_copies", "_end", "_size")
    )
    block = floor(signum(value) * log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)
    series = SeriesSpec(keys, value, block)
    non_null_df = df.where(all_not_null([*keys, column]))
    ranked_df = series.with_columns(
        non_null_df.groupBy(*keys, column).agg(count("*").alias("_copies")),
        {"_end": series.running_sum(freq), "_size": series.total(freq)},
    )

    def value_at(index: Column) -> Column:
        return F.max(when((cum_freq - freq <= index) & (index < cum_freq), value))

    def compute_percentile(percent: int) -> Column:
        index, fraction = percentile_rank(total, percent)
        return interpolate(value_at(index), value_at(index + 1), F.max(fraction))

    return ranked_df.groupBy(*keys).agg(
        F.sum(freq).alias(count_col),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percents.items()
        ),
    )
