"""Score bounds for pruning whole cells of targets during an exact search within one tile."""

from __future__ import annotations

import math

import numpy as np

# Margin that keeps bounds conservative despite floating-point rounding errors.
BOUND_TOLERANCE = 1e-3

_BATCH_ROWS = 4096


class CellBounds:
    """Unit vectors grouped into about sqrt(n) cells, each with a centroid and a radius.

    A unit query's score against any member is at most its dot product with the centroid plus the radius. Pruning
    depends on the data: it skips nearly everything for tight clusters, and nothing for uniformly distributed vectors.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        _, self.cell_of = np.unique(
            _nearest_centroids(vectors, vectors[:: math.isqrt(len(vectors))]),
            return_inverse=True,
        )
        self._by_cell, sizes = np.argsort(self.cell_of, kind="stable"), np.bincount(
            self.cell_of
        )
        self._starts = np.cumsum(sizes) - sizes
        self.centres = np.empty((len(sizes), vectors.shape[1]), vectors.dtype)
        self.radii = np.empty(len(sizes))
        for cell, rows in enumerate(np.split(self._by_cell, self._starts[1:])):
            self.centres[cell] = vectors[rows].mean(axis=0)
            self.radii[cell] = (
                np.linalg.norm(vectors[rows] - self.centres[cell], axis=1).max()
                + BOUND_TOLERANCE
            )

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's nearest cell. Sorting by it groups queries that need mostly the same targets."""
        return _nearest_centroids(queries, self.centres)

    def sure_scores(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each query's `k`-th best score, using `k` targets starting at its nearest cell."""
        if len(self.vectors) < k:
            return np.full(len(queries), -np.inf)
        sample_rows = self._by_cell[
            (self._starts[self.homes(queries), None] + np.arange(k)) % len(self.vectors)
        ]
        return np.einsum("qd,qkd->qk", queries, self.vectors[sample_rows]).min(axis=1)

    def within_reach(
        self, queries: np.ndarray, min_scores: np.ndarray | float
    ) -> np.ndarray:
        """Return the sorted row indices of targets in cells where any query could reach its minimum score."""
        is_candidate = ((queries @ self.centres.T + self.radii).T >= min_scores).any(
            axis=1
        )
        return np.flatnonzero(is_candidate[self.cell_of])

    def share_in_reach(self, queries: np.ndarray, k: int) -> float:
        """Return the average fraction of cells that a query must scan to find its `k` nearest neighbours."""
        return float(
            np.mean(
                (queries @ self.centres.T + self.radii).T
                >= self.sure_scores(queries, k)
            )
        )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])
