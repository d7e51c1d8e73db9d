"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of vectors.

Vectors are augmented with one extra coordinate so that all vectors in a shard have the same norm. Euclidean distance
from a query then decreases as the inner product increases, so the triangle inequality applies. Every entry stores its
distance to the routing vector of its page, and routing entries also store the covering radius of their subtree.
"""

import heapq
from collections import deque
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NO_CHILD = -1
# Pruning bounds are relaxed by this fraction of the vector norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6


class TreeEntries(NamedTuple):
    """Entries in page order; page 0 is the root. A leaf entry has :data:`NO_CHILD` and a radius of zero."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


class SearchResult(NamedTuple):
    ids: np.ndarray
    scores: np.ndarray
    products_computed: int


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> TreeEntries:
    """Build a tree top-down: sample routing vectors, assign each vector to the nearest one, and repeat per group."""
    squared_norms = _squared_lengths(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])

    def get_distances(members: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[pivot], axis=1)

    pages = []
    queue = deque([(0, np.arange(len(ids)))])
    while queue:
        pivot, members = queue.popleft()
        entries, children, radii = (
            members,
            np.full(len(members), NO_CHILD),
            np.zeros(len(members)),
        )
        if len(members) > page_size:
            groups = _split(points, members, page_size)
            entries = np.array([_find_most_central(points, group) for group in groups])
            children = len(pages) + len(queue) + 1 + np.arange(len(groups))
            radii = np.array(
                [
                    get_distances(group, entry).max()
                    for entry, group in zip(entries, groups, strict=True)
                ]
            )
            queue.extend(zip(entries, groups, strict=True))
        parent_dists = (
            get_distances(entries, pivot) if pages else np.zeros(len(entries))
        )
        pages.append(
            (
                np.full(len(entries), len(pages)),
                children,
                radii,
                parent_dists,
                ids[entries],
                vectors[entries],
            )
        )
    return TreeEntries(*map(np.concatenate, zip(*pages, strict=True)))


class MTree:
    def __init__(self, entries: TreeEntries) -> None:
        offsets = np.searchsorted(entries.page, np.arange(entries.page[-1] + 2))
        self.pages = [
            TreeEntries(*(column[start:end] for column in entries))
            for start, end in pairwise(offsets)
        ]
        self.squared_length = _squared_lengths(entries.vector).max()

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> SearchResult:
        """Find the top ``k`` vectors by inner product using best-first search, breaking ties by smallest id."""
        squared_norm_sum = self.squared_length + _squared_lengths(query)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        search_radius, products_computed = np.inf, 0
        queue = [(0.0, 0, 0.0)]
        while queue and queue[0][0] <= search_radius:
            _, page_id, pivot_distance = heapq.heappop(queue)
            page = self.pages[page_id]
            candidates = np.flatnonzero(
                np.abs(pivot_distance - page.parent_distance) - page.radius
                <= search_radius
            )
            products = page.vector[candidates] @ query
            products_computed += len(candidates)
            distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * products, 0))
            lower_bounds = distances - page.radius[candidates]
            in_range = np.flatnonzero(lower_bounds <= search_radius)
            if page.child[0] != NO_CHILD:
                for i in in_range:
                    heapq.heappush(
                        queue,
                        (lower_bounds[i], page.child[candidates[i]], distances[i]),
                    )
            elif len(in_range):
                in_range = in_range[page.vec_id[candidates[in_range]] != excluded_id]
                ids = np.append(ids, page.vec_id[candidates[in_range]])
                scores = np.append(scores, products[in_range])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    search_radius = np.sqrt(
                        max(squared_norm_sum - 2.0 * scores[-1], 0)
                    ) + _TOLERANCE * np.sqrt(squared_norm_sum)
        return SearchResult(ids, scores, products_computed)


def _split(points: np.ndarray, members: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Group vectors around evenly sampled seeds, falling back to equal-sized groups if the result is too skewed."""
    num_groups = min(page_size, -(-2 * len(members) // page_size))
    seeds = members[np.linspace(0, len(members) - 1, num_groups).astype(int)]
    nearest_seed = (points[members] @ points[seeds].T).argmax(axis=1)
    sorted_members = members[np.argsort(nearest_seed, kind="stable")]
    sizes = np.bincount(nearest_seed)
    if sizes.max() > 0.9 * len(members):
        return np.array_split(sorted_members, num_groups)
    return np.split(sorted_members, np.cumsum(sizes[sizes > 0])[:-1])


def _find_most_central(points: np.ndarray, group: np.ndarray) -> int:
    return group[(points[group] @ points[group].mean(axis=0)).argmax()]


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)
