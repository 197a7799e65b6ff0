"""Blockwise comparison of `(id, vector)` tables without materializing a row per pair.

Rows are hash-partitioned by id into blocks of bounded size. Each pair of blocks, called a tile, is assigned to one task,
which compares them by matrix multiplication and returns only the matches. Hashing by id avoids skew no matter how
many vectors are duplicates. Ids must be integers or strings, and vectors must be finite and of equal length.

Replicating each block to its tiles through a shuffle is only efficient with few tiles per block. Otherwise one side is
materialized as one row per block. Each task keeps one block of the other side in memory while it scans the stored
blocks, or a subset of them called a stripe, deserializing them one part at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.vectors import to_normalized_matrix
from millrace.session import get_parallelism
from millrace.storage.scratch import materialize

# Approximate maximum number of vector elements per block (32 MB as doubles).
ELEMENTS_PER_BLOCK = 2**22
EMPTY_CELLS_SQL = "CAST(array() AS array<int>)"

_MAX_TASKS = 100_000
# A smaller block would not justify transferring and deserializing the block it is compared with.
_MIN_BLOCK_ROWS = 2500
# Stored blocks are deserialized in parts of about this many rows.
_PART_ROWS = 2**14
# Each stripe produces results for every query, so the stripe count must not grow with table size.
_NUM_STRIPES = 4
# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


class VectorBlock(NamedTuple):
    """Ids in ascending order, with their unit vectors and cell assignments, if any."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: pa.ListArray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        table = table.sort_by("id")
        return cls(
            table["id"].to_numpy(),
            to_normalized_matrix(table["vector"]),
            table["cells"].combine_chunks(),
        )

    def take(self, indices: np.ndarray) -> VectorBlock:
        """Return a block of the rows at `indices`, which must be distinct and ascending."""
        return (
            self
            if len(indices) == len(self.ids)
            else VectorBlock(
                self.ids[indices], self.vectors[indices], self.cells.take(indices)
            )
        )


# Compares one block against each block in a sequence.
TileKernel = Callable[[VectorBlock, Iterable[VectorBlock]], Iterator[pa.RecordBatch]]


def get_counts_and_dimension(*dfs: DataFrame) -> tuple[list[int], int]:
    """Return the row count of each DataFrame and the vector dimension."""
    length_dfs = (
        df.selectExpr(f"{i} AS side", "size(vector) AS length")
        for i, df in enumerate(dfs)
    )
    count_exprs = (f"count_if(side = {i})" for i in range(len(dfs)))
    dimensions, *row_counts = (
        reduce(DataFrame.union, length_dfs)
        .selectExpr("max(length)", *count_exprs)
        .first()
    )
    return row_counts, dimensions or 1


def _map_tiles(
    tiled_df: DataFrame, n_tasks: int, kernel: TileKernel, schema: str
) -> DataFrame:
    """Call `kernel(left, [right])` on each tile's blocks, which are the same object if `side` is `both`.

    Tiles are assigned to tasks by tile number, because byte size is a poor proxy for cost and hashing would cause skew.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = tile["side"].unique().to_pylist()
        blocks = {
            side: VectorBlock.of(tile.filter(pc.equal(tile["side"], side)))
            for side in sides
        }
        del tile
        if "both" in blocks:
            yield from kernel(blocks["both"], [blocks["both"]])
        elif len(blocks) == 2:
            yield from kernel(blocks["query"], [blocks["target"]])

    return (
        tiled_df.repartitionById(max(1, min(n_tasks, _MAX_TASKS)), "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def map_grid_tiles(
    queries: DataFrame,
    targets: DataFrame,
    n_tiles: int,
    kernel: TileKernel,
    schema: str,
    cells_sql: str = EMPTY_CELLS_SQL,
) -> DataFrame:
    """Apply `kernel` so that each query is compared with each target in its grid exactly once.

    The `first_tile`, `query_blocks` and `target_blocks` columns identify a row's grid. `cells_sql` is
    the SQL expression that populates `VectorBlock.cells`.
    """

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_sql = f"pmod(hash(id), {side}_blocks) AS {side}_block"
        other_blocks_sql = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        tile_sql = (
            "int(first_tile + query_block * target_blocks + target_block) AS tile"
        )
        replicated_df = df.selectExpr("*", block_sql, other_blocks_sql)
        return replicated_df.selectExpr(
            tile_sql, f"'{side}' AS side", "id", "vector", f"{cells_sql} AS cells"
        )

    tiled_df = replicate_to_tiles(queries, "query", "target").union(
        replicate_to_tiles(targets, "target", "query")
    )
    return _map_tiles(tiled_df, n_tiles, kernel, schema)


def choose_grid_shape(
    n_queries: int, n_targets: int, block_rows: int, n_tasks: int
) -> tuple[int, int]:
    """Return the smallest query and target block counts that fit in memory and, given enough data, keep `n_tasks` busy."""
    target_blocks = max(1, math.ceil(n_targets / block_rows))
    desired_blocks = min(
        math.ceil(n_tasks / target_blocks), math.ceil(n_queries / _MIN_BLOCK_ROWS)
    )
    return max(1, math.ceil(n_queries / block_rows), desired_blocks), target_blocks


def hash_partition_blocks(
    df: DataFrame, n_blocks: int, cells_sql: str = EMPTY_CELLS_SQL
) -> DataFrame:
    """Select `id`, `vector` and `cells_sql` as `cells`, hash-partitioned by id into `n_blocks` balanced partitions."""
    df = df.selectExpr("id", "vector", f"{cells_sql} AS cells")
    return df.repartitionById(n_blocks, F.pmod(F.hash("id"), F.lit(n_blocks)))


def choose_block_count(n_rows: int, block_rows: int) -> int:
    """Return the smallest number of blocks that each fit in memory and divide evenly among the stripes."""
    return _NUM_STRIPES * max(1, math.ceil(n_rows / block_rows / _NUM_STRIPES))


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Rechunk `batches` into non-empty tables of at most `block_rows` rows."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        while sum(map(len, buffered_batches)) >= block_rows:
            table = pa.Table.from_batches(buffered_batches)
            yield table.slice(0, block_rows)
            buffered_batches = table.slice(block_rows).to_batches()
    if any(map(len, buffered_batches)):
        yield pa.Table.from_batches(buffered_batches)


def _serialize_blocks(df: DataFrame, block_rows: int = sys.maxsize) -> DataFrame:
    """Serialize each partition to one row per block: `block` (the partition id), `n_rows` and `rows` (Arrow IPC bytes)."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches, block_rows):
            table = chunk.drop_columns("block")
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            part_rows = math.ceil(len(table) / max(1, round(len(table) / _PART_ROWS)))
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                for start in range(0, len(table), part_rows):
                    writer.write_table(table.slice(start, part_rows).combine_chunks())
            block_id = chunk["block"][:1].combine_chunks()
            yield pa.record_batch(
                {
                    "block": block_id,
                    "n_rows": [len(table)],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )

    return df.withColumn("block", F.spark_partition_id()).mapInArrow(
        serialize_partition, "block int, n_rows bigint, rows binary"
    )


def _open_arrow_stream(payload: pa.BinaryScalar) -> pa.RecordBatchReader:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def _deserialize_block(payload: pa.BinaryScalar) -> VectorBlock:
    block = VectorBlock.of(_open_arrow_stream(payload).read_all())
    # Arrow's memory pool retains freed memory, so release it for NumPy to use.
    pa.default_memory_pool().release_unused()
    return block


def _parts(payload: pa.BinaryScalar) -> Iterator[VectorBlock]:
    return (VectorBlock.of(pa.table(part)) for part in _open_arrow_stream(payload))


def store_blocks(df: DataFrame, block_rows: int = sys.maxsize) -> DataFrame:
    """Store each partition of `id`, `vector` and `cells` as one block, or as several if it exceeds `block_rows`.

    Each block is written to its own file, so that no writer or reader buffers more than one.
    """
    stripe = (
        F.col("block") + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    ) % _NUM_STRIPES
    blocks_df = _serialize_blocks(df, block_rows).withColumn("stripe", stripe)
    return materialize(blocks_df, "blocks", compression="none", maxRecordsPerFile=1)


def materialize_blocks_without_shuffle(
    df: DataFrame, max_rows: int, block_rows: int
) -> DataFrame:
    """Store `id` and `vector` as blocks by coalescing existing partitions. `max_rows` is an upper bound on the row count."""
    coalesced_df = df.selectExpr(
        "id", "vector", f"{EMPTY_CELLS_SQL} AS cells"
    ).coalesce(choose_block_count(max_rows, block_rows))
    return store_blocks(coalesced_df, block_rows)


def iter_block_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBlock]:
    """Deserialize the stored blocks in a task's `batches`, one part at a time."""
    return (
        part
        for batch in batches
        for payload in batch["rows"]
        for part in _parts(payload)
    )


def stored_rows(stored_blocks: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize `stored_blocks` into rows with the columns of `schema`."""

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            part.select(schema.names)
            for batch in batches
            for payload in batch["rows"]
            for part in _open_arrow_stream(payload)
        )

    return stored_blocks.select("rows").mapInArrow(
        deserialize_partition, schema.toNullable()
    )


def _map_stripes(
    left_blocks: DataFrame,
    stored_blocks: DataFrame,
    kernel: TileKernel,
    schema: str,
    n_stripes: int,
    is_triangle: bool = False,
) -> DataFrame:
    """Apply `kernel` to each block of `left_blocks` (one per partition) and each stripe of `stored_blocks`.

    A single stripe covers all stored blocks. With `is_triangle`, both sides have the same blocks and each pair is compared once.
    """

    def iter_left_then_right(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[VectorBlock]:
        for left_payload, right_payload in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            if left_payload.is_valid:
                yield (left := _deserialize_block(left_payload))
            yield from _parts(right_payload) if right_payload.is_valid else [left]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = iter_left_then_right(batches)
        if left := next(blocks, None):
            yield from kernel(left, blocks)

    left_blocks = left_blocks.selectExpr(
        "block AS held_block", "rows AS held_rows"
    ).hint("shuffle_replicate_nl")
    join_condition = (
        F.col("held_block") <= F.col("block") if is_triangle else F.lit(True)
    )
    stripes = (
        [
            stored_blocks.filter(F.col("stripe") == stripe_id)
            for stripe_id in range(n_stripes)
        ]
        if n_stripes > 1
        else [stored_blocks]
    )
    block_pairs = reduce(
        DataFrame.union,
        (stripe.coalesce(1).join(left_blocks, join_condition) for stripe in stripes),
    )
    # Each task has a single left block, so send it to the Python worker only once.
    left_payload_col = F.when(
        F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0, F.col("held_rows")
    )
    right_payload_col = (
        F.when(F.col("held_block") != F.col("block"), F.col("rows"))
        if is_triangle
        else F.col("rows")
    )
    return block_pairs.select(
        left_payload_col.alias("held"), right_payload_col.alias("other")
    ).mapInArrow(process_partition, schema)


def map_stored_tiles(
    queries: DataFrame,
    n_queries: int,
    block_rows: int,
    stored_blocks: DataFrame,
    kernel: TileKernel,
    schema: str,
    cells_sql: str = EMPTY_CELLS_SQL,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compare each query with each stored block exactly once. The queries are shuffled once, without replication.

    Normally one task computes a query's full result. If there are too few queries to give every core a block, each
    stripe produces a partial result and `merge` combines them.
    """
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_stripes = (
        1 if n_queries >= n_cores * min(block_rows, _MIN_BLOCK_ROWS) else _NUM_STRIPES
    )
    blocks_per_wave = math.ceil(n_cores / n_stripes)
    min_blocks = max(1, math.ceil(n_queries / block_rows))
    n_blocks = max(
        min_blocks,
        min(
            blocks_per_wave * math.ceil(min_blocks / blocks_per_wave),
            n_queries // _MIN_BLOCK_ROWS,
        ),
    )
    result_df = _map_stripes(
        _serialize_blocks(hash_partition_blocks(queries, n_blocks, cells_sql)),
        stored_blocks,
        kernel,
        schema,
        n_stripes,
    )
    return merge(result_df) if merge and n_stripes > 1 else result_df


def map_query_blocks(
    queries: DataFrame,
    n_blocks: int,
    stored_blocks: DataFrame,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Partition `queries` into `n_blocks` blocks and compare each with all `stored_blocks` in a single task."""
    return _map_stripes(
        _serialize_blocks(hash_partition_blocks(queries, n_blocks)),
        stored_blocks,
        kernel,
        schema,
        n_stripes=1,
    )


def map_self_join_tiles(
    vectors: DataFrame,
    block_numbers: int,
    kernel: TileKernel,
    schema: str,
    cells_sql: str = EMPTY_CELLS_SQL,
) -> DataFrame:
    """Apply `kernel` over a tiled self-join so that every pair of rows is compared exactly once."""
    (n_rows,), dimensions = get_counts_and_dimension(vectors)
    desired_blocks = min(
        math.isqrt(8 * get_parallelism(vectors.sparkSession)),
        n_rows // (3 * _MIN_BLOCK_ROWS),
    )
    n_blocks = max(1, math.ceil(n_rows * dimensions / block_numbers), desired_blocks)
    if n_blocks == 1:
        tiled_df = vectors.selectExpr(
            "0 AS tile", "'both' AS side", "id", "vector", f"{cells_sql} AS cells"
        )
        return _map_tiles(tiled_df, 1, kernel, schema)
    stored_blocks = store_blocks(hash_partition_blocks(vectors, n_blocks, cells_sql))
    return _map_stripes(
        stored_blocks.repartitionById(n_blocks, "block"),
        stored_blocks,
        kernel,
        schema,
        _NUM_STRIPES,
        is_triangle=True,
    )
