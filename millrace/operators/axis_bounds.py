"""Upper bounds on dense vector similarity scores that are cheaper to compute than the exact scores.

Each unit vector is projected onto a few principal axes, with the norm of the residual appended. The dot product of two
residuals is at most the product of their norms, so projected vectors never score lower than the full vectors.
The higher the score threshold, the fewer axes are needed to prune nearly all pairs.
"""

from __future__ import annotations

import numpy as np

from millrace.operators.cell_bounds import BOUND_TOLERANCE

# Computing the axes is only worthwhile if both sides have at least this many vectors per dimension.
_ROWS_PER_DIMENSION = 16
# Scoring one pair individually costs about as much as multiplying a query by the matrix of sampled targets.
_TRIAL_QUERIES, _TRIAL_TARGETS = 256, 512
# Any smaller saving would be cancelled out by the cost of projecting the vectors.
_MAX_COST_RATIO = 0.9


def project_with_residual(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project unit vectors onto the columns of `axes`, replacing the last coordinate with the residual norm."""
    projected = vectors @ axes
    projected[:, -1] = np.sqrt(
        1
        + BOUND_TOLERANCE
        - np.einsum("ij,ij->i", projected[:, :-1], projected[:, :-1])
    )
    return projected


def select_projection_axes(
    queries: np.ndarray, rows: np.ndarray, thresholds: np.ndarray, targets: np.ndarray
) -> np.ndarray | None:
    """Return the lowest-cost axes for a sample of the query `rows`, or None if projection is not worthwhile.

    The bounds are valid for any of these axes, so sampling does not affect search results.
    """
    dimensions = targets.shape[1]
    sample_rows = rows[:: max(1, len(rows) // _TRIAL_QUERIES)]
    if (
        min(len(rows), len(targets)) < _ROWS_PER_DIMENSION * dimensions
        or np.median(thresholds[sample_rows]) <= 0
    ):
        return None
    query_sample = queries[sample_rows].astype(targets.dtype)
    target_sample = targets[:: max(1, len(targets) // _TRIAL_TARGETS)]
    principal_axes = np.linalg.eigh(targets.T @ targets).eigenvectors[:, ::-1]
    best_axes = None
    best_cost = np.inf
    step = max(2, dimensions // 16)
    for n_axes in reversed(range(step, int(_MAX_COST_RATIO * dimensions), step)):
        axes = np.ascontiguousarray(principal_axes[:, :n_axes])
        max_bounds = (
            project_with_residual(query_sample, axes)
            @ project_with_residual(target_sample, axes).T
        ).max(axis=1)
        cost = n_axes / dimensions + np.mean(max_bounds >= thresholds[sample_rows])
        if cost > best_cost:
            break
        best_axes, best_cost = axes, cost
    return best_axes if best_cost < _MAX_COST_RATIO else None
