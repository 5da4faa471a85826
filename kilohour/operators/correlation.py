"""Pairwise Pearson correlations between the columns of a wide table, per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    split,
    sqrt,
    try_divide,
    when,
)

from kilohour.functions.values import FLOAT_TOLERANCE
from kilohour.operators.batches import map_batches

_UNIVARIATE_STATS = ("mean", "squares", "low", "high")
_MOMENTS = (
    "n",
    "products",
    *(f"{name}_{side}" for side in "ab" for name in _UNIVARIATE_STATS),
)


def column_correlations(
    df: DataFrame, key: str, bucket: Column, columns: Sequence[str]
) -> DataFrame:
    """Return one correlation per bigint `key` value and column pair, using pairwise-complete rows.

    `bucket` splits a key's rows into chunks small enough for one task. Each task computes partial
    moments with a few matrix products, where SQL would need hundreds of aggregates per row, and
    the moments are then merged. The result is null if either column is constant over a pair's rows.
    """
    names = sorted(columns)
    moments = map_batches(
        df.repartition(key, bucket).select(key, *names).sortWithinPartitions(key),
        partial(_batch_moments, key=key, names=names),
        f"{key} long, pair long, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    n = col("n")
    window = Window.partitionBy(key, "pair")
    mean_offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(F.sum(n * col(f"mean_{side}")).over(window), F.sum(n).over(window))
        for side in "ab"
    }

    def pool_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            col(moment_col) + n * col(f"offset_{left}") * col(f"offset_{right}")
        )

    def has_variance(side: str) -> Column:
        return F.max(f"high_{side}") - F.min(f"low_{side}") >= FLOAT_TOLERANCE

    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    coefficient = try_divide(pool_moment("products", "a", "b"), denominator)
    correlation = when(
        has_variance("a") & has_variance("b"),
        greatest(lit(-1.0), least(lit(1.0), coefficient)),
    )
    pair_names = split(
        lit(",".join(",".join(pair) for pair in combinations(names, 2))), ","
    )
    return (
        moments.withColumns(mean_offsets)
        .groupBy(key, "pair")
        .agg(F.sum(n).cast("long").alias("n_rows"), correlation.alias("correlation"))
        .select(
            key,
            pair_names[2 * col("pair")].alias("measure_a"),
            pair_names[2 * col("pair") + 1].alias("measure_b"),
            "n_rows",
            "correlation",
        )
    )


def _batch_moments(
    batch: pa.RecordBatch, key: str, names: Sequence[str]
) -> pa.RecordBatch:
    values = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in names]
    )
    keys, starts = np.unique(batch[key].to_numpy(), return_index=True)
    moments = np.hstack(
        [_pair_moments(group) for group in np.split(values, starts[1:])]
    )
    n_pairs = moments.shape[1] // len(keys)
    key_cols = {
        key: np.repeat(keys, n_pairs),
        "pair": np.tile(np.arange(n_pairs), len(keys)),
    }
    return pa.record_batch(key_cols | dict(zip(_MOMENTS, moments)))


def _pair_moments(values: np.ndarray) -> np.ndarray:
    """Compute the moments of every column pair, batching columns that share a null mask."""
    n_cols = values.shape[1]
    not_null = ~np.isnan(values)
    cols_by_mask: dict[bytes, list[int]] = {}
    for column in range(n_cols):
        cols_by_mask.setdefault(not_null[:, column].tobytes(), []).append(column)
    n, products, mean, squares = np.zeros((4, n_cols, n_cols))
    mins = np.full((n_cols, n_cols), np.inf)
    maxs = np.full((n_cols, n_cols), -np.inf)
    for left, right in product(cols_by_mask.values(), repeat=2):
        complete_rows = values[not_null[:, left[0]] & not_null[:, right[0]]]
        if len(complete_rows):
            a = complete_rows[:, left]
            b = complete_rows[:, right]
            cells = np.ix_(left, right)
            centred = a - a.mean(axis=0)
            n[cells], products[cells] = len(complete_rows), centred.T @ (
                b - b.mean(axis=0)
            )
            mean[cells], squares[cells] = (
                a.mean(axis=0)[:, None],
                (centred**2).sum(axis=0)[:, None],
            )
            mins[cells], maxs[cells] = a.min(axis=0)[:, None], a.max(axis=0)[:, None]
    univariate_stats = (mean, squares, mins, maxs)
    matrices = (
        n,
        products,
        *univariate_stats,
        *(matrix.T for matrix in univariate_stats),
    )
    return np.stack([matrix[np.triu_indices(n_cols, 1)] for matrix in matrices])
