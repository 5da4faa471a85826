"""An M-tree index over one shard of vectors, with batched best-first search.

The inner product is not a metric, so vectors are augmented with an extra component that equalises
their norms; for queries, that component is zero. The nearest neighbours are then the vectors with
the highest inner product, and the triangle inequality holds (Ciaccia, Patella and Zezula, 1997).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

PAGE_SIZE = 256

_FAN_OUT = 32
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Leaves hold data vectors; internal nodes hold one routing vector per child.

    Each entry stores its distance to this page's parent routing vector and the covering radius of
    its subtree.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: tuple[Page, ...] = ()


class TopKResults:
    """The running top `k` rows for each query. Empty slots hold the sentinel row index `vacant`."""

    def __init__(self, n_queries: int, k: int, dtype: np.dtype, vacant: int) -> None:
        min_score = -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max
        self.scores = np.full((n_queries, k), min_score, dtype)
        self.rows = np.full((n_queries, k), vacant)
        self.vacant = vacant
        self.computed = 0

    def offer(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates, given as parallel arrays, breaking score ties by lowest row index."""
        affected = np.unique(query_indices)
        k = self.rows.shape[1]
        query_indices = np.append(np.repeat(affected, k), query_indices)
        rows = np.append(self.rows[affected], rows)
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((rows, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.rows[affected], self.scores[affected] = rows[top_k], scores[top_k]


class MTree:
    """An M-tree bulk-loaded from a matrix of vectors, with one id per row."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_lengths = _squared_lengths(vectors)
        self._squared_length = squared_lengths.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._squared_length - squared_lengths)]
        )
        self._random = np.random.default_rng(0)
        rows = np.arange(len(vectors))
        self._root = self._load(rows, self._distances(rows, rows[:1])[:, 0])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResults:
        """Return each query's top `k` rows by inner product, excluding rows with the query's id.

        Pages are queued in a min-heap by distance lower bound, each with the queries whose results
        it could improve. Stored distances prune queries and entries before products are computed.
        """
        results = TopKResults(len(queries), k, queries.dtype, vacant=len(self._vectors))
        squared_length_sums = _squared_lengths(queries) + self._squared_length

        def to_distances(query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_length_sums[query_indices, None] - 2.0 * scores, 0)
            )

        all_queries = np.arange(len(queries))
        tiebreaker = count()
        root_distances = to_distances(all_queries, queries @ self._vectors[:1].T)[:, 0]
        heap = [(0.0, next(tiebreaker), self._root, all_queries, root_distances)]
        while heap:
            _, _, page, active_queries, parent_distances = heapq.heappop(heap)
            search_radii = to_distances(
                active_queries, results.scores[active_queries, -1:]
            )
            search_radii += _FLOAT_TOLERANCE * np.sqrt(
                squared_length_sums[active_queries, None]
            )
            is_candidate = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
                <= search_radii
            )
            has_candidates = is_candidate.any(axis=1)
            entries = np.flatnonzero(is_candidate.any(axis=0))
            active_queries = active_queries[has_candidates]
            search_radii = search_radii[has_candidates]
            rows = page.rows[entries]
            scores = queries[active_queries] @ self._vectors[rows].T
            results.computed += scores.size

            if not page.children:
                query_idx, entry_idx = np.nonzero(
                    scores >= results.scores[active_queries, -1:]
                )
                not_self_match = (
                    query_ids[active_queries[query_idx]] != self._ids[rows[entry_idx]]
                )
                query_idx = query_idx[not_self_match]
                entry_idx = entry_idx[not_self_match]
                results.offer(
                    active_queries[query_idx],
                    rows[entry_idx],
                    scores[query_idx, entry_idx],
                )
                continue
            for entry, entry_distances in zip(
                entries, to_distances(active_queries, scores).T
            ):
                lower_bounds = entry_distances - page.radii[entry]
                if (in_range := lower_bounds <= search_radii[:, 0]).any():
                    child_state = (
                        page.children[entry],
                        active_queries[in_range],
                        entry_distances[in_range],
                    )
                    heapq.heappush(
                        heap,
                        (lower_bounds[in_range].min(), next(tiebreaker), *child_state),
                    )
        return results

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= self._page_size:
            return Page(rows, parent_distances, np.zeros(len(rows)))
        fan_out = min(_FAN_OUT, self._page_size + 1, 2 * len(rows) // self._page_size)
        pivots = self._random.choice(len(rows), fan_out, replace=False)
        distances = self._distances(rows, rows[pivots])
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(rows):
            # Distance cannot separate duplicate vectors, so assign rows round-robin.
            assignments = np.arange(len(rows)) % fan_out
        used_entries = np.unique(assignments)
        groups = [
            (rows[assignments == entry], distances[assignments == entry, entry])
            for entry in used_entries
        ]
        return Page(
            rows[pivots[used_entries]],
            parent_distances[pivots[used_entries]],
            np.array([pivot_distances.max() for _, pivot_distances in groups]),
            tuple(self._load(*group) for group in groups),
        )

    def _distances(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        products = self._points[rows] @ self._points[other_rows].T
        return np.sqrt(np.maximum(2 * (self._squared_length - products), 0))


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)
