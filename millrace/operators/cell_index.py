"""An inverted-file (IVF) index that groups vectors into k-means cells, so a search can skip most of them.

Only the centroids are collected and broadcast, and their size is checked first.
Unit vectors are quantized to a fine integer grid, on which sums and products are exact. Unlike
MLlib's k-means, the index is therefore independent of the order and partitioning of its input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.vectors import to_list_array, to_normalized_matrix
from millrace.operators.cell_bounds import BOUND_TOLERANCE
from millrace.operators.cell_search import nearest_in_cells
from millrace.operators.similarity import neighbours_schema
from millrace.operators.sizing import repartition_evenly
from millrace.operators.tiles import ELEMENTS_PER_BLOCK, get_counts_and_dimension
from millrace.session import get_parallelism
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse

MAX_CENTROID_BYTES = 2**29

_QUANTIZATION_SCALE = 2.0**22
_BATCH_ROWS = 512
_MIN_MULTIPLICATIONS_PER_TASK = 2**26


def _quantize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            yield rows, np.rint(
                to_normalized_matrix(rows["vector"]) * _QUANTIZATION_SCALE
            )


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting the point's squared norm (constant across centroids)."""
    distances = -2 * points @ centroids.T
    distances += np.einsum("ij,ij->i", centroids, centroids)
    return distances


def _repartition_for_compute(vectors: DataFrame, n_multiplications: int) -> DataFrame:
    """Increase parallelism for a table that is small in bytes but expensive to compare with every centroid."""
    n_tasks = min(
        get_parallelism(vectors.sparkSession),
        n_multiplications // _MIN_MULTIPLICATIONS_PER_TASK,
    )
    return (
        repartition_evenly(vectors, "id", n_tasks=n_tasks)
        if n_tasks > len(vectors.inputFiles())
        else vectors
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cell means under `centroids` and the fraction of vectors reassigned since `prev_centroids`."""
    n_cells = len(centroids)
    width = centroids.shape[1] + 2
    broadcast = vectors.sparkSession.sparkContext.broadcast((centroids, prev_centroids))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells * width, np.int64)
        for _, points in _quantize_batches(batches):
            cells, prev_cells = (
                _relative_distances(points, version).argmin(axis=1)
                for version in broadcast.value
            )
            terms = np.column_stack(
                [points, np.ones(len(cells)), cells != prev_cells]
            ).astype(np.int64)
            np.add.at(
                totals,
                (cells[:, None] * width + np.arange(width)).ravel(),
                terms.ravel(),
            )
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals[slots]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "slot bigint, total bigint"
    )
    slots, sums = partial_sums.groupBy("slot").sum("total").toArrow().columns
    broadcast.destroy()
    totals = np.zeros((n_cells, width))
    totals.ravel()[slots.to_numpy()] = sums.to_numpy()
    sizes = totals[:, -2:-1]
    means = np.where(
        sizes > 0, np.rint(totals[:, :-2] / np.maximum(sizes, 1)), centroids
    )
    return means, totals[:, -1].sum() / max(sizes.sum(), 1)


def _run_kmeans(
    vectors: DataFrame, centroids: np.ndarray, misplaced_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until the cell means would reassign at most `misplaced_share` of the vectors.

    Returns the centroids that define those cells, and the cell means.
    """
    means, _ = _update_centroids(vectors, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _update_centroids(vectors, means, centroids)
        if reassigned_fraction <= misplaced_share:
            return centroids, means
        centroids, means = means, next_means


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    broadcast = vectors.sparkSession.sparkContext.broadcast((centroids, means))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in _quantize_batches(batches):
            cells = _relative_distances(points, broadcast.value[0]).argmin(axis=1)
            distances = (
                ((points - broadcast.value[1][cells]) / _QUANTIZATION_SCALE) ** 2
            ).sum(axis=1)
            yield rows.append_column("cell", pa.array(cells, pa.int32())).append_column(
                "distance", pa.array(distances)
            )

    return vectors.mapInArrow(
        assign, f"{vectors.schema.toNullable().toDDL()}, cell int, distance double"
    )


@dataclass(frozen=True)
class CellIndex:
    """An IVF index in which row `cell` of `centres` is that cell's centroid (its mean vector).

    `members` has `id`, `vector`, `cell` and the squared `distance` to the cell's centroid.
    """

    members: DataFrame
    centres: np.ndarray

    @classmethod
    def learn(
        cls,
        vectors: DataFrame,
        misplaced_share: float = 0.03,
        n_cells: int | None = None,
        max_centre_bytes: int = MAX_CENTROID_BYTES,
    ) -> CellIndex:
        """Cluster n materialized `(id, vector)` rows into `n_cells` cells, by default about sqrt(n).

        Training stops when at most `misplaced_share` of the vectors are closer to another centroid than their own.
        Fewer cells are created only if there are fewer distinct vectors. Raises `ValueError` if the centroids
        would exceed `max_centre_bytes`.
        """
        (n_rows,), dimensions = get_counts_and_dimension(vectors)
        n_cells = n_cells or math.ceil(math.sqrt(n_rows))
        if (
            n_bytes := n_cells * dimensions * np.dtype(float).itemsize
        ) > max_centre_bytes:
            raise ValueError(
                f"{n_cells} centres take {n_bytes} bytes; ask for fewer cells or raise max_centre_bytes"
            )
        vectors = _repartition_for_compute(
            vectors.select("id", "vector"), n_rows * n_cells * dimensions
        )
        vectors = materialize(vectors, "to_index")
        if not n_rows:
            return cls(
                vectors.selectExpr("*", "0 AS cell", "0D AS distance"),
                np.zeros((0, dimensions)),
            )
        seeds = (
            vectors.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(n_cells)
            .toArrow()
        )
        centroids, means = _run_kmeans(
            vectors,
            np.rint(to_normalized_matrix(seeds["vector"]) * _QUANTIZATION_SCALE),
            misplaced_share,
        )
        return cls(
            materialize(_assign_cells(vectors, centroids, means), "members"),
            means / _QUANTIZATION_SCALE,
        )

    def save(self, warehouse: Warehouse, name: str) -> CellIndex:
        """Write the `<name>_centres` and `<name>_members` tables, with members range-partitioned and sorted by cell."""
        centroids = {
            "cell": np.arange(len(self.centres), dtype=np.int32),
            "centre": to_list_array(self.centres),
        }
        Table(warehouse, f"{name}_centres").replace(
            warehouse.spark.createDataFrame(pa.table(centroids))
        )
        sorted_members = self.members.repartitionByRange(
            "cell", "id"
        ).sortWithinPartitions("cell", "id")
        return CellIndex(
            Table(warehouse, f"{name}_members").replace(sorted_members), self.centres
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> CellIndex:
        centroids = Table(warehouse, f"{name}_centres").read().toArrow().sort_by("cell")
        return cls(
            Table(warehouse, f"{name}_members").read(),
            np.array(centroids["centre"].to_pylist()),
        )

    @property
    def usual_probes(self) -> int:
        """Default number of cells to probe. The fraction probed shrinks as the index grows."""
        return math.ceil(min(2 * math.sqrt(len(self.centres)), len(self.centres) / 2))

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        block_numbers: int = ELEMENTS_PER_BLOCK,
    ) -> DataFrame:
        """Like `nearest`, but search only each query's `n_probes` nearest cells, by default `usual_probes`."""
        n_cells = len(self.centres)
        if not n_cells:
            return queries.sparkSession.createDataFrame(
                [], neighbours_schema(queries, self.members)
            )
        n_probes = min(n_cells, n_probes or self.usual_probes)
        queries = _repartition_for_compute(
            queries.select("id", "vector"), queries.count() * self.centres.size
        )
        query_probes = materialize(self.with_probes(queries, n_probes), "probes")
        return nearest_in_cells(
            query_probes,
            self.members.withColumn("cells", F.array("cell")),
            k,
            block_numbers,
        )

    @cached_property
    def radii(self) -> np.ndarray:
        """Maximum distance from each cell's centroid to any of its members."""
        cells, distances = (
            self.members.groupBy("cell").max("distance").toArrow().columns
        )
        radii = np.zeros(len(self.centres))
        radii[cells.to_numpy()] = np.sqrt(distances.to_numpy())
        return radii

    def with_cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Add a `cells` column listing the cells where a query could reach its `least_score` (all cells if null)."""
        broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.centres, self.radii + BOUND_TOLERANCE)
        )

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroids, radii = broadcast.value
            for rows, points in _quantize_batches(batches):
                min_scores = rows["least_score"].fill_null(-np.inf).to_numpy()
                is_candidate = (
                    points / _QUANTIZATION_SCALE @ centroids.T + radii
                    >= min_scores[:, None]
                )
                yield rows.append_column(
                    "cells",
                    pa.array(map(np.flatnonzero, is_candidate), pa.list_(pa.int32())),
                )

        return queries.mapInArrow(
            add_cells, f"{queries.schema.toNullable().toDDL()}, cells array<int>"
        )

    def with_probes(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Add a `cells` column listing the `n_probes` cells whose centroids are nearest to each query."""
        broadcast = queries.sparkSession.sparkContext.broadcast(
            np.rint(self.centres * _QUANTIZATION_SCALE)
        )

        def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, points in _quantize_batches(batches):
                cells = _relative_distances(points, broadcast.value).argpartition(
                    n_probes - 1, axis=1
                )[:, :n_probes]
                yield rows.append_column("cells", to_list_array(cells.astype(np.int32)))

        return queries.mapInArrow(
            add_probes, f"{queries.schema.toNullable().toDDL()}, cells array<int>"
        )


def approximate_nearest(
    queries: DataFrame, targets: DataFrame, k: int, breadth: float = 1.0
) -> DataFrame:
    """Approximate `nearest` by probing `breadth` times the default number of cells. May miss some neighbours.

    The index is used only once, so it is trained with a loose convergence tolerance.
    """
    index = CellIndex.learn(targets, misplaced_share=0.1)
    return index.search(queries, k, math.ceil(breadth * index.usual_probes))
