"""Top-N selection, deduplication and multi-column aggregation helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key sends at most `n` rows from each
    task. This holds up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. `dropDuplicates` would keep an arbitrary one."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[Column | str],
    name_col: str,
    names: Iterable[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and name, with the aggregates from `build_aggs(name)`.

    The input is aggregated in wide format, so only the results are unpivoted.
    """
    entries = [
        struct(
            lit(name).alias(name_col),
            *(agg_expr.alias(column) for column, agg_expr in build_aggs(name).items()),
        )
        for name in names
    ]
    wide_df = df.groupBy(*keys).agg(array(*entries).alias("_entries"))
    return wide_df.select("*", inline("_entries")).drop("_entries")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
