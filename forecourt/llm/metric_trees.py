"""Per-shard M-tree (Ciaccia, Patella and Zezula, 1997) over integer vectors, with best-first search.

Maximum inner product search is reduced to nearest-neighbour search by lifting: each vector gets an extra component
that raises its norm to the maximum, and queries get 0 there. The nearest lifted vector has the highest inner product.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 16
# Bounds are computed in floating point and relaxed by this fraction of the vector norms. Scores are exact.
TOLERANCE = 1e-6
MAX_EXACT_DOUBLE = 2.0**52
MAX_EXACT_LONG = 2.0**62
NO_SCORE = np.iinfo(np.int64).min + 1
# Lower scores are clamped to this value, which is harmless unless it ends up in a query's top k.
UNDERFLOW_SCORE = NO_SCORE + 1
OVERFLOW_MESSAGE = "An inner product with vector %d overflows 64 bits"


class Page(NamedTuple):
    """A tree node. Leaf entries are the indexed vectors, and internal entries are routing vectors for child pages.

    ``targets`` holds vector IDs or child page numbers. ``radii`` holds the covering radius of each entry's subtree,
    and ``parent_distances`` holds the distance from each entry to this page's routing vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _cluster_points(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Split row indices into about ``num_clusters`` groups with a few k-means steps, or evenly if those are skewed."""
    centroids = points[np.linspace(0, len(points) - 1, num_clusters).astype(int)]
    for _ in range(4):
        labels = np.argmin(_squared_norms(centroids) - 2 * points @ centroids.T, axis=1)
        groups = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.array([points[group].mean(axis=0) for group in groups])
    if max(map(len, groups)) > 0.9 * len(points):
        return np.array_split(
            np.argsort(_squared_norms(points - points[0]), kind="stable"), num_clusters
        )
    return groups


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a tree from the top down. Page 0 is the root."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])

    def compute_distances(rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(_squared_norms(points[rows] - points[pivot]))

    def find_nearest_to_centroid(rows: np.ndarray) -> int:
        return rows[_squared_norms(points[rows] - points[rows].mean(axis=0)).argmin()]

    pages, subtrees = [], [(np.arange(len(ids)), 0)]
    for rows, parent in subtrees:
        if is_leaf := len(rows) <= page_size:
            entries, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            groups = [
                rows[group]
                for group in _cluster_points(
                    points[rows], min(FANOUT, math.ceil(len(rows) / page_size))
                )
            ]
            entries = np.array([find_nearest_to_centroid(group) for group in groups])
            targets = len(subtrees) + np.arange(len(groups))
            radii = np.array(
                [
                    compute_distances(group, entry).max()
                    for group, entry in zip(groups, entries)
                ]
            )
            subtrees += zip(groups, entries)
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                points[entries, -1],
                radii,
                compute_distances(entries, parent),
            )
        )
    return pages


class Search:
    """Find the top ``k`` ``scores`` and ``ids`` for a batch of queries in a single tree traversal.

    Pages are queued in a heap, ordered by their smallest lower bound across queries. A page is pruned for a query once
    its lower bound exceeds that query's k-th best distance. ``computed`` counts the inner products actually evaluated.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        queries: np.ndarray,
        own_ids: np.ndarray | None,
        k: int,
    ):
        self.pages = pages
        self.queries = queries
        self.own_ids = own_ids
        self.k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        # The squared distance from a query to a lifted vector is base - 2 * their inner product.
        self.base = (
            _squared_norms(queries)
            + _squared_norms(pages[0].vectors[:1])
            + pages[0].lifts[0] ** 2
        )
        self.factors = (
            queries.astype(np.float64)
            if self.base.max() < MAX_EXACT_DOUBLE
            else queries
        )
        self.reach = np.full(len(queries), np.inf)
        self.computed = 0

    def run(self) -> "Search":
        """Visit pages in best-first order until none can improve any query's results."""
        all_queries = np.arange(len(self.queries))
        heap = [
            (
                0.0,
                0,
                all_queries,
                np.zeros(len(all_queries)),
                np.zeros(len(all_queries)),
            )
        ]
        while heap:
            _, page_idx, active, bounds, parent_dist = heapq.heappop(heap)
            page = self.pages[page_idx]
            in_radius = bounds <= self.reach[active]
            active = active[in_radius]
            parent_dist = parent_dist[in_radius]
            # Prune entries by the triangle inequality on stored distances before computing any inner products.
            is_candidate = (
                np.abs(parent_dist[:, None] - page.parent_distances) - page.radii
                <= self.reach[active, None]
            )
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            self.computed += len(active) * len(entries)
            if page.is_leaf:
                ids = page.targets[entries]
                self._offer(
                    active, ids, self._exact_scores(active, ids, page.vectors[entries])
                )
                continue
            scores = (
                self.factors[active].astype(np.float64, copy=False)
                @ page.vectors[entries].T
            )
            for entry, distance in zip(entries, self._distances(active, scores.T)):
                bound = distance - page.radii[entry]
                if (overlaps := bound <= self.reach[active]).any():
                    child_state = (
                        page.targets[entry],
                        active[overlaps],
                        bound[overlaps],
                        distance[overlaps],
                    )
                    heapq.heappush(heap, (bound[overlaps].min(), *child_state))
        return self

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.base[query_idx] - 2.0 * scores, 0))

    def _exact_scores(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Score the queries against a leaf, recomputing possible overflows with arbitrary-precision integers."""
        scores = (self.factors[query_idx] @ vectors.T).astype(np.int64)
        if (self.base[query_idx] >= MAX_EXACT_LONG).any():
            bounds = np.sqrt(
                np.outer(
                    _squared_norms(self.queries[query_idx]), _squared_norms(vectors)
                )
            )
            for row, column in zip(*np.nonzero(bounds >= MAX_EXACT_LONG)):
                if self.own_ids is None or self.own_ids[query_idx[row]] != ids[column]:
                    score = self.queries[query_idx[row]].astype(object) @ vectors[
                        column
                    ].astype(object)
                    if score >= 2**63:
                        raise OverflowError(OVERFLOW_MESSAGE % ids[column])
                    scores[row, column] = max(score, UNDERFLOW_SCORE)
        return scores

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a leaf's scores into each query's top k, breaking ties by lowest ID, and shrink its search radius."""
        if self.own_ids is not None:
            scores[self.own_ids[query_idx, None] == ids] = NO_SCORE
        row, column = np.nonzero(scores >= self.scores[query_idx, -1:])
        if not len(row):
            return
        updated = query_idx[np.unique(row)]
        candidate_queries = np.concatenate([np.repeat(updated, self.k), query_idx[row]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[column]])
        order = np.lexsort((ids, -scores, candidate_queries))
        top_k = order[
            np.searchsorted(candidate_queries[order], updated)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        kth_score = self.scores[updated, -1]
        search_radius = self._distances(updated, kth_score) + TOLERANCE * np.sqrt(
            self.base[updated]
        )
        self.reach[updated] = np.where(kth_score == NO_SCORE, np.inf, search_radius)


def group_queries_by_root_entry(root: Page, queries: np.ndarray) -> list[np.ndarray]:
    """Group query indices by nearest root entry, so that each group can share a traversal order."""
    nearest = np.argmax(queries.astype(np.float64) @ root.vectors[:FANOUT].T, axis=1)
    return [np.flatnonzero(nearest == entry) for entry in np.unique(nearest)]
