"""Exact batch k-nearest-neighbour search that minimizes data movement and comparisons.

Targets that fit in one block are compared with every query block, and are replicated only if there are few such blocks.
Larger target sets drop duplicates that cannot make the top k and are materialized once in blocks, which every query
block scans. Each side is shuffled once, so shuffle volume is linear in the table sizes, though compute may grow with
their product.

Clustered targets are also indexed into cells of about one block, each with a centroid and a radius. Each distinct
query searches its nearest cell, then probes only the cells whose upper bound reaches its k-th score. If there are too
many, it falls back to scanning all blocks. All plans return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.vectors import to_normalized_matrix
from millrace.operators import tiles
from millrace.operators.cell_bounds import CellBounds
from millrace.operators.cell_index import CellIndex
from millrace.operators.cell_search import search_shards
from millrace.operators.joins import lookup
from millrace.operators.similarity import (
    make_exact_top_k_kernel,
    keep_best,
    find_nearest_in_block,
    neighbours_schema,
)
from millrace.operators.sizing import fits_broadcast
from millrace.operators.tiles import ELEMENTS_PER_BLOCK, VectorBlock, iter_block_parts
from millrace.storage.scratch import materialize

# Maximum number of cells a query is replicated to, in addition to its nearest cell.
_MAX_VISITS = 8
_SAMPLE_ROWS = 2048


def _is_pruning_effective(targets: DataFrame, n_targets: int, k: int) -> bool:
    """Check whether cell bounds prune most cells on a sample. This only affects the plan, not the results."""
    hash_sampled = targets.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(1, n_targets // _SAMPLE_ROWS))) == 0
    )
    sample = hash_sampled.orderBy(F.xxhash64("id")).take(_SAMPLE_ROWS)
    if len(sample) < 2:
        return False
    vectors = to_normalized_matrix(pa.array([row.vector for row in sample]))
    return CellBounds(vectors[::2]).share_in_reach(vectors[1::2], k) < 0.5


class ExactSearchIndex:
    """Reusable index for exact searches for the `k` nearest targets that score at least `least_score`.

    Counting valid vectors decodes them all, so callers that already have the result of
    `tiles.get_counts_and_dimension` should pass it as `measured`.
    """

    def __init__(
        self,
        targets: DataFrame,
        k: int,
        block_numbers: int = ELEMENTS_PER_BLOCK,
        least_score: float = -math.inf,
        measured: tuple[list[int], int] | None = None,
    ):
        # Put the hash first so that the sort rarely has to compare full vectors.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
        )
        candidates = (
            targets.select("id", "vector", duplicate_rank.alias("copy"))
            .filter(F.col("copy") <= k)
            .drop("copy")
        )
        self.k = k
        self._least_score = least_score
        self._work = make_exact_top_k_kernel(k, least_score)
        (n_with_duplicates,), dimensions = measured or tiles.get_counts_and_dimension(
            targets
        )
        self._block_rows = max(1, block_numbers // dimensions)
        self._blocks = tiles.materialize_blocks_without_shuffle(
            candidates, n_with_duplicates, self._block_rows
        )
        self.targets = tiles.stored_rows(self._blocks, candidates.schema)
        self._index = None
        (self._n_targets,) = self._blocks.selectExpr("zeroifnull(sum(n_rows))").first()
        self._fit_one_block = self._n_targets <= self._block_rows
        if not self._fit_one_block and _is_pruning_effective(
            self.targets, self._n_targets, k
        ):
            n_cells = math.ceil(self._n_targets / self._block_rows)
            self._index = CellIndex.learn(
                self.targets, misplaced_share=0.1, n_cells=n_cells
            )

    def nearest(self, queries: DataFrame, n_queries: int | None = None) -> DataFrame:
        """Return the nearest neighbours of materialized queries, which are counted unless `n_queries` is given.

        If the queries fit in one block and can be broadcast, no vectors are shuffled.
        """
        queries = queries.select("id", "vector")
        n_queries = queries.count() if n_queries is None else n_queries
        if n_queries <= self._block_rows and fits_broadcast(queries):
            return self._where_targets_lie(queries)
        if self._fit_one_block:
            sizes = n_queries, self._n_targets, self._block_rows
            return find_nearest_in_block(
                queries,
                self.targets,
                self.k,
                *sizes,
                self._least_score,
                stored=self._blocks,
            )
        if self._index is None:
            return self._block_by_block(queries, n_queries)
        distinct_queries = materialize(
            queries.groupBy("vector").agg(F.min("id").alias("id")), "distinct_queries"
        )
        neighbours = F.collect_list(
            F.struct("rank", "target_id", "similarity_score")
        ).alias("neighbours")
        matches = (
            self._cell_by_cell(distinct_queries)
            .groupBy(F.col("query_id").alias("id"))
            .agg(neighbours)
        )
        neighbours_by_vector = materialize(
            distinct_queries.join(matches, "id").drop("id"), "neighbours"
        )
        with_neighbours = lookup(
            queries, neighbours_by_vector, ["vector"], spread_by=["id"], how="inner"
        )
        return with_neighbours.selectExpr("id AS query_id", "inline(neighbours)")

    def _where_targets_lie(self, queries: DataFrame) -> DataFrame:
        empty_cells = F.expr(tiles.EMPTY_CELLS_SQL).alias("cells")
        kernel = self._work
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.select("*", empty_cells).toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if len(broadcast_queries.value):
                yield from kernel(
                    VectorBlock.of(broadcast_queries.value), iter_block_parts(batches)
                )

        matches = self._blocks.select("rows").mapInArrow(
            search_partition, neighbours_schema(queries, self.targets)
        )
        return keep_best(matches, self.k)

    def _block_by_block(self, queries: DataFrame, n_queries: int) -> DataFrame:
        schema = neighbours_schema(queries, self.targets)
        merge_top_k = partial(keep_best, k=self.k)
        return tiles.map_stored_tiles(
            queries,
            n_queries,
            self._block_rows,
            self._blocks,
            self._work,
            schema,
            merge=merge_top_k,
        )

    def _cell_by_cell(self, queries: DataFrame) -> DataFrame:
        members = self._index.members.withColumnRenamed("cell", "shard")

        def search_cells(queries_with_cells: DataFrame) -> DataFrame:
            probes = queries_with_cells.select(
                "id", "vector", F.explode("cells").alias("shard")
            )
            return search_shards(probes, members, self._work, self._block_rows)

        initial_probes = materialize(self._index.with_probes(queries, 1), "visitors")
        matches = materialize(
            keep_best(search_cells(initial_probes), self.k), "found_at_home"
        )
        kth_scores = matches.filter(F.col("rank") == self.k).selectExpr(
            "query_id AS id", "similarity_score AS least_score"
        )
        with_threshold = initial_probes.withColumnRenamed("cells", "home").join(
            kth_scores, "id", "left"
        )
        with_threshold = with_threshold.withColumn(
            "least_score", F.coalesce("least_score", F.lit(self._least_score))
        )
        cells = F.array_except("cells", "home")
        extra_probes = self._index.with_cells_in_reach(with_threshold)
        extra_probes = materialize(
            extra_probes.withColumn(
                "cells", F.when(F.size(cells) <= _MAX_VISITS, cells)
            ),
            "visitors",
        )
        matches = keep_best(matches.union(search_cells(extra_probes)), self.k)
        full_scan_queries = extra_probes.filter("cells IS NULL")
        if not (n_full_scan_queries := full_scan_queries.count()):
            return matches
        complete_matches = matches.join(
            full_scan_queries.selectExpr("id AS query_id"), "query_id", "left_anti"
        )
        return complete_matches.unionByName(
            self._block_by_block(full_scan_queries, n_full_scan_queries)
        )


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    block_numbers: int = ELEMENTS_PER_BLOCK,
    least_score: float = -math.inf,
) -> DataFrame:
    """Return each query's `k` nearest targets by cosine similarity, as rows of `neighbours_schema`.

    Ties are broken by lowest ID. Matches below `least_score` are dropped during scoring, so they are never shuffled.
    """
    (n_queries, n_targets), dimensions = tiles.get_counts_and_dimension(
        queries, targets
    )
    if n_targets * dimensions > block_numbers:
        index = ExactSearchIndex(
            targets, k, block_numbers, least_score, measured=([n_targets], dimensions)
        )
        return index.nearest(queries, n_queries)
    return find_nearest_in_block(
        queries,
        targets,
        k,
        n_queries,
        n_targets,
        max(1, block_numbers // dimensions),
        least_score,
    )
