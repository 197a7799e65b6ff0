"""Score upper bounds for sparse queries, such as token counts, costing one byte addition per token and target.

Query magnitudes are rounded up to integer multiples of the smallest one, and target magnitudes are rounded up to one of
`QUANTIZATION_LEVELS` levels. Summing a target's levels over the query's nonzero dimensions, weighted by those
multiples, therefore gives a scaled upper bound on the pair's score.
"""

from __future__ import annotations

import numpy as np

QUANTIZATION_LEVELS = 44

# Adding the levels for one term costs about as much as multiplying across this many dimensions.
_DIMENSIONS_PER_TERM = 8
_PAIR_BATCH_SIZE = 4096


def quantize_by_dimension(targets: np.ndarray) -> np.ndarray:
    """Quantize unit vectors into a matrix of levels with one row per dimension and a final padding row of zeros."""
    rows, dim_indices = np.divmod(np.flatnonzero(targets != 0), targets.shape[1])
    levels = np.zeros((targets.shape[1] + 1, len(targets)), np.uint8)
    levels[dim_indices, rows] = np.ceil(
        np.abs(targets[rows, dim_indices]) * QUANTIZATION_LEVELS
    )
    return levels


class SparseQueries:
    """Sparse encoding of the unit vector `rows` with few enough terms that summing is faster than multiplying and fits in uint8."""

    def __init__(self, queries: np.ndarray):
        self.vectors, (n_queries, dimensions) = queries, queries.shape
        max_terms = dimensions // _DIMENSIONS_PER_TERM
        is_nonzero = queries != 0
        rows, dim_indices = np.nonzero(
            is_nonzero & (is_nonzero.sum(axis=1) <= max_terms)[:, None]
        )
        magnitudes = np.abs(queries[rows, dim_indices])
        self._least = np.ones(n_queries)
        np.minimum.at(self._least, rows, magnitudes)
        self._least = self._least.clip(min=1 / 256)
        repeat_counts = np.ceil(magnitudes / self._least[rows]).astype(np.int64)
        self._n_terms = np.bincount(rows, repeat_counts, n_queries).astype(np.int64)
        max_sums = (
            QUANTIZATION_LEVELS
            * np.sqrt(np.bincount(rows, repeat_counts**2, n_queries))
            + self._n_terms
        )
        self.is_sparse = (
            (self._n_terms > 0) & (self._n_terms <= max_terms) & (max_sums <= 255)
        )
        self._slots = np.full((n_queries, max_terms), dimensions, np.int32)
        is_term = np.arange(max_terms) < (self._n_terms * self.is_sparse)[:, None]
        self._slots[is_term] = np.repeat(
            dim_indices, repeat_counts * self.is_sparse[rows]
        )
        # A repeated dimension stores its value only in its first term.
        self._values = np.zeros(self._slots.shape)
        is_first = is_term & (np.diff(self._slots, axis=1, prepend=-1) != 0)
        self._values[is_first] = queries[rows, dim_indices][self.is_sparse[rows]]
        rows_by_term_count = np.argsort(self._n_terms, kind="stable")
        self.rows = rows_by_term_count[self.is_sparse[rows_by_term_count]]

    def sums(self, rows: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the sum of quantized levels for each query in `rows` against each target."""
        first_term, *remaining_terms = self._slots[rows, : self._n_terms[rows].max()].T
        sums = levels.take(first_term, axis=0)
        for dim_indices in remaining_terms:
            sums += levels.take(dim_indices, axis=0)
        return sums

    def scores(
        self, rows: np.ndarray, columns: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each query in `rows` against the corresponding target in `columns`."""
        scores = np.empty(len(rows))
        n_terms = self._n_terms[rows].max(initial=0)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            flat_indices = (
                columns[batch, None] * targets.shape[1]
                + self._slots[rows[batch], :n_terms]
            )
            scores[batch] = np.einsum(
                "ij,ij->i",
                self._values[rows[batch], :n_terms],
                targets.take(flat_indices, mode="clip"),
            )
        return scores

    def sums_needed(self, rows: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the minimum sum of levels each query needs to reach its threshold in `min_scores`."""
        return (
            np.ceil(min_scores / self._least[rows] * QUANTIZATION_LEVELS)
            .clip(0, 255)
            .astype(np.uint8)
        )
