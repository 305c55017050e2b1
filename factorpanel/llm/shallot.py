"""Find the nearest centroids for a batch of vectors while minimising distance computations.

This is the Shallot algorithm (Borgelt, "Even Faster Exact k-Means Clustering", 2020). Each vector
stores its two nearest centroids, an upper bound on the distance to the nearest and a lower bound on
the distance to all others. No distances are computed while the bounds do not overlap. Otherwise,
the centroids in a ball around the closer of the two are searched in order of distance from its
centre. The radius shrinks whenever a better second-nearest centroid is found.

Bounds are conservative floating-point values used only to prune centroids. The remaining candidates
are compared by exact squared distance, with ties broken by index.
"""

from typing import NamedTuple

import numpy as np

# Safety margins well above the rounding error of a square root or a sum.
_UP, _DOWN = 1 + 1e-12, 1 - 1e-12


class Bounds(NamedTuple):
    """Each vector's two nearest centroids and distance bounds, carried between iterations."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class Centroids(NamedTuple):
    """Centroid ``points``, how far each moved, and ``neighbours`` sorted by distance (``gaps``)."""

    points: np.ndarray
    moves: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray


def exact(vectors: np.ndarray) -> np.ndarray:
    """Cast integer vectors to the narrowest type in which squared distances cannot overflow."""
    max_sq_dist = 4 * int(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    for dtype in (np.int32, np.int64):
        if max_sq_dist <= np.iinfo(dtype).max:
            return vectors.astype(dtype)
    return np.frompyfunc(int, 1, 1)(vectors)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise squared distances between two :func:`exact` arrays."""
    diffs = vectors - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _root(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists.astype(float))


def prepare_centroids(points: np.ndarray, earlier: np.ndarray) -> Centroids:
    """Compute each centroid's sorted neighbours and its shift from the ``earlier`` position."""
    points = exact(points)
    distances = (
        np.array([_root(squared_distances(points, point)) for point in points]) * _DOWN
    )
    # Sort each centroid last among its own neighbours, outside any search radius.
    np.fill_diagonal(distances, np.inf)
    shifts = _root(squared_distances(points, exact(earlier))) * _UP
    return Centroids(
        points, shifts, np.argsort(distances).astype(np.int32), np.sort(distances)
    )


def reassign(vectors: np.ndarray, bounds: Bounds, centroids: Centroids) -> Bounds:
    """Return each vector's nearest centroid (lowest index on ties) and its updated bounds."""
    cluster = bounds.cluster.copy()
    second = bounds.second.copy()
    shifts = centroids.moves
    second_max_shift, max_shift = np.sort(np.append(shifts, 0))[-2:]
    upper = (bounds.upper + shifts[cluster]) * _UP
    lower = (
        bounds.lower
        - np.where(shifts[cluster] == max_shift, second_max_shift, max_shift)
    ) * _DOWN
    prune_threshold = np.maximum(lower, centroids.gaps[cluster, 0] / 2)

    rows = np.flatnonzero(upper >= prune_threshold)
    sq_dists = squared_distances(vectors[rows], centroids.points[cluster[rows]])
    upper[rows] = _root(sq_dists) * _UP
    needs_search = upper[rows] >= prune_threshold[rows]
    rows = rows[needs_search]
    sq_dists = sq_dists[needs_search]
    updated = _find_two_nearest(
        vectors[rows], cluster[rows], sq_dists, second[rows], centroids
    )
    cluster[rows], second[rows], upper[rows], lower[rows] = updated
    return Bounds(cluster, second, upper, lower)


def _find_two_nearest(
    vectors: np.ndarray,
    first: np.ndarray,
    own: np.ndarray,
    second: np.ndarray,
    centroids: Centroids,
) -> Bounds:
    """Find the two nearest centroids, starting from the previous ``first`` and ``second``.

    ``own`` is each vector's squared distance to ``first``.
    """
    best_ids = np.stack([first, second])
    best_sq_dists = np.stack(
        [own, squared_distances(vectors, centroids.points[second])]
    )

    def is_closer(
        ids: np.ndarray, sq_dists: np.ndarray, rank: int, rows: np.ndarray
    ) -> np.ndarray:
        current = best_sq_dists[rank, rows]
        return (sq_dists < current) | (sq_dists == current) & (
            ids < best_ids[rank, rows]
        )

    def swap_if_closer(rows: np.ndarray) -> None:
        rows = rows[is_closer(best_ids[1, rows], best_sq_dists[1, rows], 0, rows)]
        best_ids[:, rows], best_sq_dists[:, rows] = (
            best_ids[::-1, rows],
            best_sq_dists[::-1, rows],
        )

    active = np.arange(len(vectors))
    swap_if_closer(active)
    centre = best_ids[0].copy()
    centre_dist = _root(best_sq_dists[0]) * _UP
    # The second-nearest centroid is no farther than the stored one or the centre's first neighbour.
    radius = (
        centre_dist
        + np.minimum(
            _root(best_sq_dists[1]), centre_dist + centroids.gaps[centre, 0] / _DOWN
        )
        * _UP
    )
    for neighbour_rank in range(len(centroids.points)):
        active = active[
            centroids.gaps[centre[active], neighbour_rank] <= radius[active]
        ]
        if not len(active):
            break
        ids = centroids.neighbours[centre[active], neighbour_rank]
        is_new = (ids != first[active]) & (ids != second[active])
        rows, ids = active[is_new], ids[is_new]
        sq_dists = squared_distances(vectors[rows], centroids.points[ids])
        improved = is_closer(ids, sq_dists, 1, rows)
        rows = rows[improved]
        best_ids[1, rows], best_sq_dists[1, rows] = ids[improved], sq_dists[improved]
        swap_if_closer(rows)
        radius[rows] = np.minimum(
            radius[rows], centre_dist[rows] + _root(best_sq_dists[1, rows]) * _UP
        )
    return Bounds(
        *best_ids, _root(best_sq_dists[0]) * _UP, _root(best_sq_dists[1]) * _DOWN
    )
