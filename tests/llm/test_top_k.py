from __future__ import annotations

import math

import numpy as np
import pytest

from kilohour.llm.jobs import embedding_neighbours
from kilohour.llm.mtree import MTree


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("page_size", [1, 8, 64])
def test_mtree_search_is_exact_and_prunes_most_clustered_vectors(page_size):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = np.round(np.repeat(centroids, 100, axis=0) + rng.normal(0, 5, (3000, 8)))
    ids = np.arange(len(vectors))
    ranking = MTree(ids, vectors, page_size).search(ids[::50], vectors[::50], 5)

    scores = vectors[::50] @ vectors.T
    scores[np.arange(60), ids[::50]] = -np.inf
    np.testing.assert_array_equal(
        ranking.rows, np.argsort(-scores, kind="stable")[:, :5]
    )
    assert ranking.computed < scores.size / 3
