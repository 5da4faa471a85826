"""Split series into overlapping array segments, for work better suited to NumPy than SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from kilohour.functions.values import integer_divide
from kilohour.schema import MARKET
from kilohour.session import task_slots

SEGMENT = "segment"


def split_into_segments(
    df: DataFrame,
    keys: Sequence[str],
    index: Column,
    columns: Sequence[str],
    length: int,
    overlap: int,
    constants: Sequence[str] = (),
) -> DataFrame:
    """Split each series into numbered segments, collecting `columns` into arrays in `index` order.

    `index` must be a contiguous, zero-based row index within each series. Segment `s` holds up to
    `overlap + length` rows starting at row `s * length`, so its first `overlap` rows are shared
    with the previous segment. Segments containing only shared rows are dropped. `constants` are
    pass-through columns with one value per series.
    """
    first_segment = greatest(integer_divide(index - overlap, length), lit(0))
    exploded_df = df.withColumn(
        SEGMENT, explode(sequence(first_segment, integer_divide(index, length)))
    )
    segments = exploded_df.groupBy(*keys, SEGMENT).agg(
        count("*").alias("_size"),
        sort_array(collect_list(struct(index.alias("_index"), *columns))).alias(
            "_rows"
        ),
        *(first(name).alias(name) for name in constants),
    )
    return segments.where((col(SEGMENT) == 0) | (col("_size") > overlap)).select(
        *keys,
        SEGMENT,
        *constants,
        *(col("_rows")[name].alias(name) for name in columns),
    )


def round_robin_partition_id(n_partitions: int) -> Column:
    """Return a partition ID that assigns each market's segments round-robin to `n_partitions`."""
    return pmod(F.hash(MARKET) + col(SEGMENT), n_partitions).cast("int")


def repartition_segments(
    segments: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Repartition segments evenly, defaulting to one partition per task slot.

    Adaptive query execution would coalesce them by byte size, which understates their compute cost.
    """
    n_partitions = n_partitions or task_slots(segments.sparkSession)
    return segments.repartitionById(
        n_partitions, round_robin_partition_id(n_partitions)
    )
