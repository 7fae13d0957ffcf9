"""An M-tree (Ciaccia, Patella and Zezula, 1997) for batched maximum inner product search.

Vectors are augmented with an extra coordinate that places them on a sphere, where a query's nearest neighbour has
the largest inner product (Bachrach et al., 2014). Distances are used only for pruning; ranking uses inner products.
"""

import heapq
import itertools
from typing import NamedTuple

import numpy as np

# Tolerance added to pruning bounds to absorb rounding errors, relative to the sphere radius and the query norm.
_PRUNING_TOLERANCE = 1e-6
_CLUSTERING_STEPS = 3


class Page(NamedTuple):
    """An M-tree node. ``targets[i]`` is a vector id in a leaf and a child page index in an internal node.

    ``radii[i]`` is the covering radius of entry ``i``, and ``parent_distances[i]`` is its distance to the parent
    routing entry. ``heights`` holds the extra coordinate of each augmented vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    heights: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class SearchResult(NamedTuple):
    """Search matches and the number of distances computed. Match ``i`` belongs to the query in row ``query[i]``."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    computed: int


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build a tree top-down by recursively bisecting the points between two centroids. The root is the last page."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages: list[Page] = []

    def compute_distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - centre, axis=1)

    def build_subtree(rows: np.ndarray, parent: np.ndarray) -> int:
        is_leaf = len(rows) <= page_size
        if is_leaf:
            entries, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            clusters = [rows]
            while 2 * len(clusters) <= page_size and len(clusters[0]) > page_size:
                clusters = [
                    half
                    for cluster in clusters
                    for half in _bisect_points(points, cluster)
                ]
            entries = np.array(
                [
                    cluster[
                        compute_distances(
                            cluster, points[cluster].mean(axis=0)
                        ).argmin()
                    ]
                    for cluster in clusters
                ]
            )
            radii = np.array(
                [
                    compute_distances(cluster, points[entry]).max()
                    for cluster, entry in zip(clusters, entries)
                ]
            )
            targets = np.array(
                [
                    build_subtree(cluster, points[entry])
                    for cluster, entry in zip(clusters, entries)
                ]
            )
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
        return len(pages) - 1

    build_subtree(np.arange(len(ids)), np.zeros(points.shape[1]))
    return pages


def best_first_search(
    pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> SearchResult:
    """Return each query's top ``k`` matches by inner product, excluding its own id. Ties go to the smaller id.

    Pages are held in a priority queue, ordered by their smallest distance lower bound across queries. A page is
    scanned only for queries whose results it could still improve, and its entries are pruned by the triangle
    inequality using their stored parent distances.
    """
    root = pages[-1]
    query_sq_norms = _squared_norms(queries)
    sq_norm_sums = (
        query_sq_norms + _squared_norms(root.vectors)[0] + root.heights[0] ** 2
    )
    tolerance = _PRUNING_TOLERANCE * np.sqrt(sq_norm_sums)

    def scores_to_distances(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(sq_norm_sums[rows, None] - 2.0 * scores, 0))

    top_k = _TopKMatches(len(queries), k, np.result_type(queries, root.vectors))
    search_radii = np.full(len(queries), np.inf)
    tie_breaker, n_distances = itertools.count(), 0
    queue = [
        (
            0.0,
            next(tie_breaker),
            root,
            np.arange(len(queries)),
            np.sqrt(query_sq_norms),
            np.zeros(len(queries)),
        )
    ]
    while queue:
        _, _, page, rows, dist_to_parent, lower_bounds = heapq.heappop(queue)
        can_improve = lower_bounds <= search_radii[rows]
        rows, dist_to_parent = rows[can_improve], dist_to_parent[can_improve]
        is_candidate = (
            np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
            <= search_radii[rows, None]
        )
        rows, entries = rows[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )
        scores = _inner_products(queries[rows], page.vectors[entries])
        n_distances += scores.size
        if page.is_leaf:
            ids = page.targets[entries]
            full_rows = top_k.offer(
                rows, ids, scores, is_allowed=ids != query_ids[rows, None]
            )
            search_radii[full_rows] = (
                scores_to_distances(full_rows, top_k.scores[full_rows, -1:])[:, 0]
                + tolerance[full_rows]
            )
            continue
        for entry, dist_to_entry in zip(entries, scores_to_distances(rows, scores).T):
            lower_bounds = dist_to_entry - page.radii[entry]
            heapq.heappush(
                queue,
                (
                    lower_bounds.min(),
                    next(tie_breaker),
                    pages[page.targets[entry]],
                    rows,
                    dist_to_entry,
                    lower_bounds,
                ),
            )
    return SearchResult(
        np.nonzero(top_k.is_taken)[0],
        top_k.ids[top_k.is_taken],
        top_k.scores[top_k.is_taken],
        n_distances,
    )


class _TopKMatches:
    """The running top-k matches, stored as one sorted row per query."""

    def __init__(self, n_queries: int, k: int, score_dtype: np.dtype):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.zeros((n_queries, k), score_dtype)
        self.is_taken = np.zeros((n_queries, k), bool)

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> np.ndarray:
        """Merge the allowed ``scores[row, id]`` into the top k, and return the updated rows that hold k matches."""
        is_candidate = is_allowed & (
            ~self.is_taken[rows, -1:] | (scores >= self.scores[rows, -1:])
        )
        has_candidates = is_candidate.any(axis=1)
        rows = rows[has_candidates]
        scores = scores[has_candidates]
        is_candidate = is_candidate[has_candidates]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        is_taken = np.hstack([self.is_taken[rows], is_candidate])
        order = np.lexsort((ids, -scores, ~is_taken))[:, : self.ids.shape[1]]
        for stored, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.is_taken, is_taken),
        ):
            stored[rows] = np.take_along_axis(merged, order, axis=1)
        return rows[self.is_taken[rows, -1]]


def _bisect_points(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` in half along the axis between two centroids. The split stays balanced with duplicate points."""
    centred = points[rows] - points[rows].mean(axis=0)
    direction = centred[_squared_norms(centred).argmax()]
    for _ in range(_CLUSTERING_STEPS):
        lower, upper = np.array_split(np.argsort(centred @ direction, kind="stable"), 2)
        direction = centred[upper].mean(axis=0) - centred[lower].mean(axis=0)
    return [rows[lower], rows[upper]]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use the much faster float64 path whenever it is exact."""
    upper_bound = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(vectors).max(initial=0))
        * vectors.shape[1]
    )
    if upper_bound >= 2**53:
        return queries @ vectors.T
    return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
        np.result_type(queries, vectors)
    )
