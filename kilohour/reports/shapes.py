"""K-means clustering of market days by the shape of their hourly price curve."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    desc,
    expr,
    from_json,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from kilohour.functions.clock import day_of, floor_to_hour
from kilohour.functions.statistics import array_sum
from kilohour.operators.batches import flat_values, map_batches, append_columns
from kilohour.risk.metrics import filter_valid_prices
from kilohour.schema import MARKET, PRICE, TIME

HOURS = range(24)
NUM_CLUSTERS = 6

# Clustering has converged once at most this fraction of days would be reassigned.
_CONVERGENCE_THRESHOLD = 0.008
_MAX_ITERATIONS = 200


def daily_shapes(prices: DataFrame) -> DataFrame:
    """Return min-max scaled curves for days with 24 on-the-hour prices that are not all equal."""
    hour = F.hour(TIME)
    low = col("low")
    high = col("high")
    hourly_prices = filter_valid_prices(prices).where(
        col(TIME) == floor_to_hour(col(TIME))
    )
    daily_curves = hourly_prices.groupBy(MARKET, day_of(col(TIME)).alias("day")).agg(
        count("*").alias("n_hours"),
        F.min(PRICE).alias("low"),
        F.max(PRICE).alias("high"),
        array(*(F.max(when(hour == h, col(PRICE))) for h in HOURS)).alias("curve"),
    )
    shape = transform("curve", lambda price: (price - low) / (high - low))
    return daily_curves.where((col("n_hours") == len(HOURS)) & (low < high)).select(
        MARKET, "day", low, high, shape.alias("shape")
    )


def cluster_shapes(
    shapes_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> tuple[DataFrame, np.ndarray]:
    """Cluster materialized shapes and return the assignments and the centroids.

    The returned DataFrame has `cluster` and `distance` columns in place of `shape`.

    Runs k-means with one Spark job per iteration. The result has `num_clusters` non-empty clusters
    (or one per distinct shape, if fewer), each centroid is the mean of its members, and nearly
    every day is assigned to its nearest centroid. MLlib's k-means guarantees none of this, and
    fails when there are fewer distinct shapes than clusters.
    """
    points = shapes_df.select("shape")
    prev_centroids = None
    centroids = _init_centroids(shapes_df, num_clusters, seed)
    for _ in range(_MAX_ITERATIONS):
        new_centroids, reassigned_fraction = _update_centroids(
            points, prev_centroids, centroids
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return _assign_clusters(shapes_df, prev_centroids, centroids), centroids
        # Reseeded centroids are not cluster means, so an empty cluster must delay convergence.
        prev_centroids = centroids if len(new_centroids) == len(centroids) else None
        while len(new_centroids) < len(centroids):
            new_centroids = np.vstack(
                [
                    new_centroids,
                    _select_top_shape(points, _min_squared_distance(new_centroids)),
                ]
            )
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} steps")


def _init_centroids(shapes_df: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Choose initial centroids from all days using k-means++ (Arthur and Vassilvitskii, 2007).

    Dividing each weight by an exponential variate and taking the maximum samples a day with
    probability proportional to its weight.
    """
    centroids = np.empty((0, len(HOURS)))
    for draw in range(num_clusters):
        uniform = (
            F.hash(MARKET, "day", lit(seed), lit(draw)) + 2.0**31 + 0.5
        ) / 2.0**32
        weight = _min_squared_distance(centroids) if len(centroids) else lit(1.0)
        centroids = np.vstack(
            [centroids, _select_top_shape(shapes_df, weight / -log(uniform))]
        )
    return centroids


def _select_top_shape(shapes_df: DataFrame, score: Column) -> np.ndarray:
    """Return the top-scoring shape as a one-row matrix, or no rows if no score is positive."""
    scored_df = shapes_df.select(score.alias("merit"), "shape").orderBy(
        desc("merit"), "shape"
    )
    best = [row.shape for row in scored_df.take(1) if row.merit > 0]
    return np.array(best).reshape(-1, len(HOURS))


def _min_squared_distance(centroids: np.ndarray) -> Column:
    """Return the squared distance from each shape to its nearest centroid."""

    def compute_squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        return array_sum(squared_diffs)

    centroid_array = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return array_min(transform(centroid_array, compute_squared_distance))


def _update_centroids(
    points: DataFrame, prev_centroids: np.ndarray | None, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty clusters and the fraction of days that were reassigned."""

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shapes = _to_matrix(batch["shape"])
        cluster_ids = _nearest_centroid(shapes, centroids)
        is_reassigned = cluster_ids != (
            -1 if prev_centroids is None else _nearest_centroid(shapes, prev_centroids)
        )
        return pa.record_batch(
            {"cluster": cluster_ids, "moved": is_reassigned, "shape": batch["shape"]}
        )

    mean_shape = expr(f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})")
    cluster_stats = (
        map_batches(
            points, assign_batch, "cluster long, moved boolean, shape array<double>"
        )
        .groupBy("cluster")
        .agg(
            count("*").alias("size"),
            count_if("moved").alias("moved"),
            mean_shape.alias("mean"),
        )
        .toArrow()
        .sort_by("cluster")
    )
    num_reassigned, num_points = (
        sum(cluster_stats[name].to_pylist()) for name in ("moved", "size")
    )
    return _to_matrix(cluster_stats["mean"]), num_reassigned / max(num_points, 1)


def _assign_clusters(
    shapes_df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Assign days using `prev_centroids` and add distances to the cluster means in `centroids`."""

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shapes = _to_matrix(batch["shape"])
        cluster_ids = _nearest_centroid(shapes, prev_centroids).astype(np.int32)
        distances = np.linalg.norm(shapes - centroids[cluster_ids], axis=1)
        return append_columns(
            batch.drop_columns("shape"), cluster=cluster_ids, distance=distances
        )

    passthrough_ddl = shapes_df.drop("shape").schema.toDDL()
    return map_batches(
        shapes_df, assign_batch, f"{passthrough_ddl}, cluster int, distance double"
    )


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flat_values(shapes).reshape(-1, len(HOURS))


def _squared_distances(shapes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.sum((shapes - centroid) ** 2, axis=1) for centroid in centroids], axis=1
    )


def _nearest_centroid(shapes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _squared_distances(shapes, centroids).argmin(axis=1)
