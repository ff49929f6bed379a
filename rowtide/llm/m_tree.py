"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one segment of vectors.

The inner product is not a metric, so the problem is reduced to nearest-neighbour search. Vectors get an extra
component that gives them all the same norm, and queries get a zero in that component. The nearest vector on the
resulting sphere has the largest inner product (Bachrach et al., 2014).
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from rowtide.llm.arrays import lengths_to_bounds

NO_CHILD = -1

_FAN_OUT = 32
# Added to distance bounds to absorb floating-point error. It also keeps ties from being pruned.
_TOLERANCE = 1e-6


def lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors and append a component that puts them on the unit sphere."""
    scaled = vectors / (np.linalg.norm(vectors, axis=1).max() or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def normalize_queries(queries: np.ndarray) -> np.ndarray:
    """Normalize the queries and append a zero component. An all-zero query is equidistant from all points."""
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack(
        [queries / np.where(norms > 0, norms, 1), np.zeros(len(queries))]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (left @ right.T)))


@dataclass
class MTree:
    """An M-tree stored as flat arrays. Page ``p`` holds entries ``page_bounds[p]`` up to ``page_bounds[p + 1]``.

    Page 0 is the root. Each entry has a point and its distance to the page's parent. Entries in internal pages also
    have a child page and a covering radius for that subtree. ``computed`` counts distance computations across searches.
    """

    page_bounds: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    computed: int = 0

    @classmethod
    def bulk_load(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["MTree", np.ndarray]:
        """Build the tree by partitioning points around sampled pivots. Return it with each entry's point index."""
        rng = np.random.default_rng(0)
        pending = [(np.arange(len(points)), np.zeros(len(points)))]
        pages = []
        while len(pages) < len(pending):
            members, parent_dists = pending[len(pages)]
            if len(members) <= leaf_size:
                pages.append(
                    (
                        members,
                        parent_dists,
                        np.zeros(len(members)),
                        np.full(len(members), NO_CHILD),
                    )
                )
                continue
            pivots = rng.permutation(len(members))[
                : min(_FAN_OUT, 2 * len(members) // leaf_size)
            ]
            pivot_dists = _pairwise_distances(points[members], points[members[pivots]])
            assignments = pivot_dists.argmin(axis=1)
            if np.bincount(assignments).max() > 0.9 * len(members):
                # Duplicate points skew the split, so assign round-robin instead to keep the tree shallow.
                assignments = np.arange(len(members)) % len(pivots)
            used_pivots = np.unique(assignments)
            partitions = [
                (
                    members[assignments == pivot],
                    pivot_dists[assignments == pivot, pivot],
                )
                for pivot in used_pivots
            ]
            radii = np.array([distances.max() for _, distances in partitions])
            pages.append(
                (
                    members[pivots[used_pivots]],
                    parent_dists[pivots[used_pivots]],
                    radii,
                    len(pending) + np.arange(len(used_pivots)),
                )
            )
            pending += partitions
        point_indices, *columns = map(np.concatenate, zip(*pages))
        return (
            cls(
                lengths_to_bounds([len(page[0]) for page in pages]),
                points[point_indices],
                *columns,
            ),
            point_indices,
        )

    def neighbourhood(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's nearest root entry. Queries with the same entry tend to visit the same pages."""
        return _pairwise_distances(queries, self.points[: self.page_bounds[1]]).argmin(
            axis=1
        )

    def nearest(
        self, queries: np.ndarray, k: int, query_ids: np.ndarray, entry_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query, leaf entry) index pairs for each query's k nearest neighbours, including ties.

        Entries with the query's own id are excluded. The search is best-first: all queries share one priority queue of
        pages, ordered by the smallest lower bound on distance for any query. A query visits a page only if it could
        contain a point within the query's *search radius*, the distance to its current k-th nearest neighbour.
        """
        top_k_dists = np.full((len(queries), k), np.inf)
        search_radii, candidates = top_k_dists[:, -1], []
        queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), np.inf)]
        while queue and queue[0][0] <= search_radii.max():
            _, page, active_queries, parent_dists, radius = heappop(queue)
            in_range = parent_dists - radius <= search_radii[active_queries]
            active_queries, entries = self._unpruned(
                page, active_queries[in_range], parent_dists[in_range], search_radii
            )
            if not len(entries):
                continue
            distances = _pairwise_distances(
                queries[active_queries], self.points[entries]
            )
            self.computed += distances.size
            if self.children[entries[0]] == NO_CHILD:
                is_not_self = query_ids[active_queries, None] != entry_ids[entries]
                candidate_dists = np.where(is_not_self, distances + _TOLERANCE, np.inf)
                top_k_dists[active_queries] = np.partition(
                    np.hstack([top_k_dists[active_queries], candidate_dists]),
                    k - 1,
                    axis=1,
                )[:, :k]
                rows, columns = np.nonzero(
                    is_not_self & (distances <= search_radii[active_queries, None])
                )
                candidates.append(
                    (active_queries[rows], entries[columns], distances[rows, columns])
                )
                continue
            for child, child_radius, entry_dists in zip(
                self.children[entries], self.radii[entries], distances.T
            ):
                if (
                    should_visit := entry_dists - child_radius
                    <= search_radii[active_queries]
                ).any():
                    heappush(
                        queue,
                        (
                            entry_dists[should_visit].min() - child_radius,
                            child,
                            active_queries[should_visit],
                            entry_dists[should_visit],
                            child_radius,
                        ),
                    )
        query_indices, entries, distances = map(np.concatenate, zip(*candidates))
        return (
            query_indices[distances <= search_radii[query_indices]],
            entries[distances <= search_radii[query_indices]],
        )

    def _unpruned(
        self,
        page: int,
        active_queries: np.ndarray,
        parent_dists: np.ndarray,
        search_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries that remain after triangle-inequality pruning on the stored distances."""
        entries = np.arange(self.page_bounds[page], self.page_bounds[page + 1])
        lower_bounds = (
            np.abs(parent_dists[:, None] - self.parent_distances[entries])
            - self.radii[entries]
        )
        in_range = lower_bounds <= search_radii[active_queries, None]
        return active_queries[in_range.any(axis=1)], entries[in_range.any(axis=0)]
