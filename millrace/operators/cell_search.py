"""Cosine similarity search that only compares rows sharing a cell, such as a k-means cell.

Members that do not fit in one block are materialized once, in blocks sorted by cell. Each task holds a block of queries
and scans the member blocks, so queries are not replicated to the cells they probe. Large cells span several blocks, and
shards with many members or queries are split into several tiles, so no member is ever skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import tiles
from millrace.operators.similarity import (
    CandidateBatches,
    make_top_k_kernel,
    keep_best,
    neighbours_schema,
    screened_in_full,
)
from millrace.operators.tiles import ELEMENTS_PER_BLOCK, VectorBlock, TileKernel
from millrace.session import get_parallelism


def _rows_by_cell(block: VectorBlock) -> dict[int, np.ndarray]:
    cells = block.cells.flatten().to_numpy()
    lengths = block.cells.value_lengths().fill_null(0).to_numpy()
    cell_ids, counts = np.unique(cells, return_counts=True)
    row_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths)[
        np.argsort(cells)
    ]
    return dict(zip(cell_ids.tolist(), np.split(row_indices, np.cumsum(counts)[:-1])))


def _make_shared_cell_selector(
    queries: VectorBlock, k: int, to_beat: np.ndarray
) -> Callable[[VectorBlock], CandidateBatches]:
    queries_by_cell = _rows_by_cell(queries)
    vectors = queries.vectors.astype(np.float32)

    def select_candidates(members: VectorBlock) -> CandidateBatches:
        for cell, member_indices in _rows_by_cell(members).items():
            if (query_indices := queries_by_cell.get(cell)) is not None:
                target_indices = np.unique(member_indices)
                targets = members.vectors[target_indices].astype(np.float32)
                yield from screened_in_full(
                    query_indices,
                    vectors[query_indices],
                    target_indices,
                    targets,
                    k,
                    to_beat,
                )

    return select_candidates


def _plan_tiles(
    queries: DataFrame, members: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Split shards into load-balanced tiles of bounded size. Return one grid row per shard and the total tile count."""
    spark = queries.sparkSession
    tagged = queries.selectExpr("shard", "1L AS query", "0L AS member").union(
        members.selectExpr("shard", "0L", "1L")
    )
    sizes = sorted(
        row
        for row in tagged.groupBy("shard").sum("query", "member").collect()
        if all(row[1:])
    )
    tasks_per_pair = get_parallelism(spark) / max(
        1, sum(n_queries * n_members for _, n_queries, n_members in sizes)
    )
    grids, n_tiles = [], 0
    for shard, n_queries, n_members in sizes:
        shape = tiles.choose_grid_shape(
            n_queries,
            n_members,
            block_rows,
            round(n_queries * n_members * tasks_per_pair),
        )
        grids.append((shard, n_tiles, *shape))
        n_tiles += math.prod(shape)
    names = ["shard", "first_tile", "query_blocks", "target_blocks"]
    return (
        spark.createDataFrame(
            pa.table(list(np.array(grids, np.int64).reshape(-1, len(names)).T), names)
        ),
        n_tiles,
    )


def search_shards(
    queries: DataFrame,
    members: DataFrame,
    kernel: TileKernel,
    block_rows: int,
    cells: str = tiles.EMPTY_CELLS_SQL,
) -> DataFrame:
    """Compare each query with each member of its `shard` exactly once, in tiles. Both tables are read twice."""
    grids, n_tiles = _plan_tiles(queries, members, block_rows)
    with_grids = (df.join(F.broadcast(grids), "shard") for df in (queries, members))
    return tiles.map_grid_tiles(
        *with_grids, n_tiles, kernel, neighbours_schema(queries, members), cells
    )


def nearest_in_cells(
    queries: DataFrame,
    members: DataFrame,
    k: int,
    block_numbers: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Like `nearest`, for materialized tables that also have an integer array column `cells`."""
    n_members, dimensions = members.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    n_queries, n_probes = queries.selectExpr(
        "count(*)", "coalesce(max(array_size(cells)), 0)"
    ).first()
    # A query's cell IDs count towards the block size, just like its vector elements.
    block_rows, query_rows = (
        max(1, block_numbers // width) for width in (dimensions, dimensions + n_probes)
    )
    kernel = make_top_k_kernel(k, _make_shared_cell_selector)
    schema = neighbours_schema(queries, members)
    if n_members <= query_rows:
        single_shard_inputs = (
            df.withColumn("shard", F.lit(0)) for df in (queries, members)
        )
        return search_shards(*single_shard_inputs, kernel, query_rows, cells="cells")
    n_blocks = tiles.choose_block_count(n_members, block_rows)
    by_cell = members.select("id", "vector", "cells").repartitionByRange(
        n_blocks, "cells", "id"
    )
    blocks = tiles.store_blocks(by_cell.sortWithinPartitions("cells"))
    return tiles.map_stored_tiles(
        queries,
        n_queries,
        query_rows,
        blocks,
        kernel,
        schema,
        "cells",
        partial(keep_best, k=k),
    )
