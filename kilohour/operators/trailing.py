"""Trailing time-window aggregates that avoid range joins and single-task processing of a series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, sequence, when

from kilohour.functions.clock import MICROSECOND, epoch_micros
from kilohour.functions.statistics import merge_moments, moments
from kilohour.functions.values import integer_divide

# Each block spans this many lookback periods, so about 3% of the rows are shuffled twice.
LOOKBACKS_PER_BLOCK = 32


class TrailingAggregate(NamedTuple):
    """An aggregate over the window frame from `oldest` to `newest` before each row, inclusive."""

    aggregate: Column
    oldest: timedelta
    newest: timedelta = timedelta(0)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    timestamp: Column,
    frames: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Add one column per frame, partitioned by `keys`. Rows with a null timestamp are dropped.

    Rows are bucketed into time blocks. Those near the end of a block are replicated into the next
    block, whose frames include them. All frames then share one shuffle by key and block.
    """
    lookback = max(frame.oldest for frame in frames.values()) // MICROSECOND
    width = max(lookback, 1) * LOOKBACKS_PER_BLOCK
    micros = col("_at")
    source_block = integer_divide(micros, width)
    exploded_df = df.withColumn("_at", epoch_micros(timestamp)).withColumn(
        "_block",
        explode(sequence(source_block, integer_divide(micros + lookback, width))),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(micros)
    columns = {
        name: aggregate.over(
            window.rangeBetween(-(oldest // MICROSECOND), -(newest // MICROSECOND))
        )
        for name, (aggregate, oldest, newest) in frames.items()
    }
    return (
        exploded_df.withColumns(columns)
        .where(col("_block") == source_block)
        .drop("_at", "_block")
    )


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    timestamp: Column,
    value: Column,
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the `moments` of `value` over `[timestamp - lookback, timestamp)` for each row.

    Spark recomputes a sliding frame for every row, which is slow for long frames. With time split
    into buckets one lookback wide, each frame is a suffix of one bucket plus a prefix of the next.
    Both are running aggregates, so the cost per row is independent of the frame length.
    """
    width = lookback // MICROSECOND
    micros = col("_at")
    is_original = col("_ahead") == 0
    offset = pmod(micros, width)
    exploded_df = (
        df.where(timestamp.isNotNull())
        .withColumn("_at", epoch_micros(timestamp))
        .withColumn("_ahead", explode(array(lit(0), lit(width))))
        .withColumns({"_offset": offset, "_stretch": micros - offset + col("_ahead")})
    )
    window = Window.partitionBy(*keys, "_stretch")
    start = Window.unboundedPreceding
    partials = {
        "_newer": moments(
            when(is_original, value), window.orderBy("_offset").rangeBetween(start, -1)
        ),
        "_older": moments(when(~is_original, value), window.orderBy(desc("_offset"))),
    }
    merged = merge_moments(col("_older"), col("_newer"))
    return (
        exploded_df.withColumns(partials)
        .where(is_original)
        .select(*df.columns, merged.alias(output_col))
    )
