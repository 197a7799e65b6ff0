"""Count tokens per document in flat, unindexed token files by scanning for the end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.sizing import repartition_evenly
from millrace.storage.location import resolve_worker_filesystem
from millrace.storage.scratch import materialize

_SCAN_SCHEMA = "file string, block_start long, file_tokens long, ends array<int>, terminated boolean"


def _blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block of each file, using only the file listing."""
    file = F.col("_metadata.file_path")
    length = F.col("length")
    truncation_error = F.raise_error(
        F.concat(file, F.lit(f" does not hold whole ids of {id_bytes} bytes"))
    )
    n_tokens = F.when(
        length % id_bytes == 0, F.expr(f"length DIV {id_bytes}")
    ).otherwise(truncation_error)
    files = spark.read.format("binaryFile").load(path).filter(length > 0)
    files = files.select(file.alias("file"), n_tokens.alias("file_tokens"))
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens)
    )
    return repartition_evenly(
        files.select("file", F.explode(starts).alias("block_start"), "file_tokens"),
        "file",
        "block_start",
    )


def _scan(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Append the block-relative document end offsets to each block. End of file always ends a document."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            n_tokens = min(block_tokens, block["file_tokens"] - block["block_start"])
            file_system, path = resolve_worker_filesystem(block["file"])
            with file_system.open_input_file(path) as file:
                data = file.read_at(
                    n_tokens * id_type.itemsize, block["block_start"] * id_type.itemsize
                )
            is_end = np.frombuffer(data, id_type, n_tokens) == separator
            unterminated = (
                block["block_start"] + n_tokens == block["file_tokens"]
                and not is_end[-1]
            )
            is_end[-1] |= unterminated
            ends = pa.array([np.flatnonzero(is_end) + 1], pa.list_(pa.int32()))
            yield batch.slice(row_index, 1).append_column("ends", ends).append_column(
                "terminated", pa.array([not unterminated])
            )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return `file`, `document`, `start`, `n_tokens` and `terminated` for each document in the token files at `path`.

    Each file is a sequence of token ids of NumPy dtype `id_type`, with `separator` after each document. `document` is
    the zero-based index within the file, `start` is its token offset, and `n_tokens` excludes the separator.

    Blocks are scanned independently, so even a single large file is processed in parallel. A prefix scan over two
    values per block then gives each block the number of preceding documents and the start of the document it continues.

    A document may span any number of blocks. Consecutive separators produce a document with 0 tokens. Ids after a
    file's last separator form a document with `terminated` set to false. An empty file or directory yields no rows, and
    a file truncated in the middle of an id raises an error.
    """
    dtype = np.dtype(id_type)
    scan = partial(_scan, separator=separator, id_type=dtype, block_tokens=block_tokens)
    scanned = materialize(
        _blocks(spark, path, dtype.itemsize, block_tokens).mapInArrow(
            scan, _SCAN_SCHEMA
        ),
        "blocks",
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = scanned.selectExpr(
        "file",
        "block_start",
        "size(ends) AS n_ends",
        "block_start + try_element_at(ends, -1) AS last_end",
    )
    block_offsets = block_summaries.select(
        "file",
        "block_start",
        F.zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("n_before"),
        F.zeroifnull(F.max("last_end").over(preceding_blocks)).alias("open_since"),
    )
    spans_sql = """transform(ends, (end, i) -> struct(
        n_before + i AS document,
        coalesce(block_start + get(ends, i - 1), open_since) AS start,
        block_start + end AS end))"""
    return (
        scanned.join(block_offsets.hint("merge"), ["file", "block_start"])
        .select("file", "file_tokens", "terminated", F.inline(F.expr(spans_sql)))
        .withColumn("terminated", F.expr("terminated OR end < file_tokens"))
        .selectExpr(
            "file",
            "document",
            "start",
            "end - start - int(terminated) AS n_tokens",
            "terminated",
        )
    )
