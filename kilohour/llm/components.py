"""Distributed connected components for graphs with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from kilohour.session import materialize

_BATCHES_PER_CONTRACTION = 50


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node in the `(node, parent)` edges.

    The root is the component's smallest node. In each iteration, tasks first contract their local
    edges into stars. Each node then selects its smallest parent, and every edge is redirected to
    those parents, which halves the tree depth. The edges of a high-degree node never need to fit
    in one task: they only go through partial aggregations and joins that Spark can split. Each
    iteration is materialized, so losing an executor costs at most one iteration.
    """
    edges_df = edges_df.withColumn("moved", lit(True))
    while True:
        edges_df = materialize(
            edges_df.mapInArrow(
                _contract_links, "node long, parent long, moved boolean"
            )
        )
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        if edges_df.where("moved").isEmpty():
            return min_parents_df
        edges_df = _shortcut_links(edges_df, min_parents_df)


def _shortcut_links(edges_df: DataFrame, min_parents_df: DataFrame) -> DataFrame:
    is_tree_edge = col("parent") == col("root")
    new_parent = coalesce("grandparent", "parent")
    return (
        edges_df.join(min_parents_df, "node")
        .join(min_parents_df.toDF("parent", "grandparent"), "parent", "left")
        .select(
            when(is_tree_edge, col("node")).otherwise(col("root")).alias("node"),
            new_parent.alias("parent"),
            (~is_tree_edge | col("grandparent").isNotNull()).alias("moved"),
        )
    )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(batch_group)
        nodes, roots = contract_to_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        moved = np.full(len(nodes), bool(pc.any(edges["moved"]).as_py()))
        yield pa.record_batch({"node": nodes, "parent": roots, "moved": moved})


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
