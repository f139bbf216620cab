"""An M-tree for integer maximum inner product search (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, so each vector gets an extra component that brings it to the
maximum norm, and the query gets a 0. A higher product then means a smaller Euclidean distance.
Distances are computed on the unit sphere and used only for pruning; scores remain integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

PAGE_ENTRIES = 128

# Rounding errors must never prune an entry that ties with the k-th result.
_PRUNING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry stores a vector, its distance to the parent routing vector, its
    covering radius, and a target: the child page index or, in a leaf, the vector's id.
    """

    is_leaf: bool
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class SearchResult:
    ids: np.ndarray
    scores: np.ndarray
    products_computed: int


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as ``pages``, with the root last. ``longest`` is the maximum vector norm."""

    pages: list[Page]
    longest: float

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ) -> MTree:
        """Bulk load by recursive farthest-first clustering until each cluster fits in a page."""
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        max_sq_norm = max(sq_norms.max(), 1)
        points = np.column_stack(
            [vectors, np.sqrt(max_sq_norm - sq_norms)]
        ) / math.sqrt(max_sq_norm)
        pages: list[Page] = []

        def add_page(rows: np.ndarray, parent: int) -> int:
            is_leaf = len(rows) <= page_entries
            entries = rows
            radii = np.zeros(len(rows))
            targets = ids[rows]
            if not is_leaf:
                clusters = [
                    rows[indices]
                    for indices in _cluster_points(points[rows], page_entries)
                ]
                entries = np.array(
                    [
                        cluster[_find_central_point(points[cluster])]
                        for cluster in clusters
                    ]
                )
                children = list(zip(clusters, entries))
                radii = np.array(
                    [
                        _distances(points[cluster], points[e]).max()
                        for cluster, e in children
                    ]
                )
                targets = np.array(
                    [add_page(cluster, entry) for cluster, entry in children]
                )
            parent_distances = _distances(points[entries], points[parent])
            pages.append(
                Page(is_leaf, vectors[entries], parent_distances, radii, targets)
            )
            return len(pages) - 1

        add_page(np.arange(len(ids)), 0)
        return cls(pages, math.sqrt(max_sq_norm))

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> SearchResult:
        """Return the top ``k`` entries using best-first search; ties go to the lowest id."""
        dimensions = self.pages[-1].vectors.shape[1]
        query = np.pad(query[:dimensions], (0, max(dimensions - len(query), 0)))
        scale = self.longest * max(math.sqrt(query @ query), 1)

        def score_to_distance(score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 - 2 * (score / scale), 0))

        ids = scores = np.empty(0, np.int64)
        search_radius, products_computed = math.inf, 0
        queue = [(0.0, 0.0, len(self.pages) - 1)]
        while queue and queue[0][0] <= search_radius:
            _, routing_distance, page_index = heapq.heappop(queue)
            page = self.pages[page_index]
            # Use stored distances and the triangle inequality to prune before computing products.
            (candidates,) = (
                np.abs(page.to_parent - routing_distance) - page.radii <= search_radius
            ).nonzero()
            products = page.vectors[candidates] @ query
            targets = page.targets[candidates]
            products_computed += len(candidates)

            if not page.is_leaf:
                distances = score_to_distance(products)
                lower_bounds = distances - page.radii[candidates]
                for entry in zip(
                    lower_bounds.tolist(), distances.tolist(), targets.tolist()
                ):
                    if entry[0] <= search_radius:
                        heapq.heappush(queue, entry)
            elif len(ids) < k or (products >= scores[-1]).any():
                allowed = targets != excluded_id
                ids = np.append(ids, targets[allowed])
                scores = np.append(scores, products[allowed])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    search_radius = score_to_distance(scores[-1]) + _PRUNING_TOLERANCE
        return SearchResult(ids, scores, products_computed)


def _cluster_points(points: np.ndarray, page_entries: int) -> list[np.ndarray]:
    """Choose centres by farthest-first traversal and assign each point to the nearest one."""
    num_clusters = min(page_entries, 2 * math.ceil(len(points) / page_entries))
    max_similarity = points @ points[0]
    labels = np.zeros(len(points), np.int64)
    for centre in range(1, num_clusters):
        similarity = points @ points[max_similarity.argmin()]
        labels[similarity > max_similarity] = centre
        max_similarity = np.maximum(max_similarity, similarity)

    sizes = np.bincount(labels)
    if sizes.max() > 0.9 * len(points):
        # Duplicate vectors cannot be separated by distance, so split evenly instead.
        return np.array_split(np.argsort(labels, kind="stable"), num_clusters)
    return [np.flatnonzero(labels == centre) for centre in np.flatnonzero(sizes)]


def _find_central_point(points: np.ndarray) -> int:
    return (points @ points.sum(axis=0)).argmax()


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)
