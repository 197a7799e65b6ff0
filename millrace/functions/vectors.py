"""Vectors in array columns, and their passage to and from NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities are rounded before they are compared, so that ties do not depend on the order of additions.
SCORE_DECIMALS = 6


def is_valid_vector(vector: str, dimensions: int | None = None) -> Column:
    """Whether the array holds only finite numbers, and `dimensions` of them if that is given."""
    # NaN counts as the greatest number, and a search that finds nothing is null if it met a null.
    finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return finite if dimensions is None else finite & (F.size(vector) == dimensions)


def cosine_similarity(one: Column | str, other: Column | str) -> Column:
    """The rounded cosine in double precision. A zero vector scores 0."""

    def dot(left, right) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda x, y: x + y,
        )

    lengths = F.greatest(
        F.sqrt(dot(one, one)) * F.sqrt(dot(other, other)), F.lit(math.ulp(0.0))
    )
    return F.round(dot(one, other) / lengths, SCORE_DECIMALS)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long vectors as a matrix of unit rows. Zero vectors stay zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if np.ptp(vectors.value_lengths().to_numpy()):
        raise ValueError("the vectors differ in length")
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, lengths, out=matrix, where=lengths > 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
