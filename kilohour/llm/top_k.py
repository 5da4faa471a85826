"""Exact top-k maximum inner product search, using one M-tree per vector shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from kilohour.llm.arrays import owners, concat_ranges
from kilohour.llm.mtree import MTree

SHARD_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 12


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each task searches one
    shard for one block of queries and emits `k` rows per query, so neither input has to fit in
    memory on a single node.

    Integer vectors give exact `long` scores, which must not overflow; other types give doubles.
    Ties are broken by the smaller id, and a query returns fewer than `k` rows if it has fewer
    candidates. Vectors with the query's own id are excluded. Duplicate candidates are ranked
    separately, while queries are deduplicated. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Shorter vectors are zero-padded.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() / shard_vectors), parallelism)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)

    vector_rows = _filter_valid_vectors(vectors, element_type).withColumns(
        {
            "is_query": lit(False),
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_rows = _filter_valid_vectors(queries, element_type).distinct()
    query_rows = query_rows.withColumns(
        {
            "is_query": lit(True),
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k)

    local_top_k = (
        vector_rows.unionByName(query_rows)
        .withColumn("variant", when(col("is_query"), xxhash64("embedding")))
        .groupBy("shard", "block")
        .applyInArrow(
            search, f"query_id long, variant long, vec_id long, score {element_type}"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def _is_finite(value: Column) -> Column:
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return typed_df.where(col("vec_id").isNotNull() & forall("embedding", _is_finite))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("vec_id", "embedding"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by("vec_id")
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    embeddings = cell["embedding"].combine_chunks()
    query_idx = np.flatnonzero(is_query)
    vector_idx = np.flatnonzero(~is_query)
    hit_query_idx = hit_vector_idx = scores = np.empty(0, np.int64)
    if len(query_idx) and len(vector_idx):
        matrix = _padded_matrix(embeddings)
        ranking = MTree(ids[vector_idx], matrix[vector_idx]).search(
            ids[query_idx], matrix[query_idx], k
        )
        is_hit = ranking.rows != ranking.vacant
        hit_query_idx = query_idx[np.nonzero(is_hit)[0]]
        hit_vector_idx = vector_idx[ranking.rows[is_hit]]
        scores = ranking.scores[is_hit]
    return pa.table(
        {
            "query_id": ids[hit_query_idx],
            "variant": cell["variant"].take(hit_query_idx),
            "vec_id": ids[hit_vector_idx],
            "score": pa.array(scores).cast(embeddings.type.value_type),
        }
    )


def _padded_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack the embeddings into a zero-padded matrix.

    Doubles multiply much faster than integers, so they are used whenever the results stay exact.
    """
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[owners(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = values
    float_matrix = matrix.astype(float)
    return (
        float_matrix if np.square(float_matrix).sum(axis=1).max() < 2.0**52 else matrix
    )
