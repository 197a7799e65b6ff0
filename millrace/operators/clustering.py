"""Cluster rows by key before writing, so that lookups can skip most files using Parquet statistics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.operators.joins import lookup
from millrace.storage.scratch import materialize, materialize_with_metrics

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

_MIN_FILES = 4


def cluster(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort `rows` by `columns`. A key too large for one partition spans adjacent partitions.

    Ties are broken by input partition ID, so `rows` should come from files, whose splits are stable across retries.
    """
    if not columns:
        return rows
    keys = [quote_name(name) for name in columns]
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *keys, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*keys)


def cluster_whole_keys(
    rows: DataFrame, columns: Sequence[str], rows_per_file: int = 2_000_000
) -> DataFrame:
    """Like `cluster`, but keep each key in exactly one file, so a lookup only needs to read that file.

    Uses enough files that none holds more than about a quarter of the keys, however often keys repeat.
    """
    keys = [quote_name(name) for name in columns]
    materialized, metrics = materialize_with_metrics(
        rows,
        "to_cluster",
        n_rows=F.count("*"),
        n_keys=F.approx_count_distinct(F.xxhash64(*keys)),
    )
    target_file_rows = max(1, min(rows_per_file, metrics["n_keys"] // _MIN_FILES))
    n_files = max(
        1, min(math.ceil(metrics["n_rows"] / target_file_rows), metrics["n_keys"])
    )
    return materialized.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys)


def key_layout(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per key and file of a file-backed table. `file_no` numbers the files from 1 by minimum key."""
    key_files = table.select(*columns, F.col("_metadata.file_path").alias("_file"))
    min_keys = (
        key_files.groupBy("_file")
        .agg(F.min(F.struct(*columns)).alias("least"))
        .select("_file", "least.*")
    )
    file_numbers = min_keys.select(
        "_file", F.row_number().over(Window.orderBy(*columns, "_file")).alias("file_no")
    )
    counts = key_files.groupBy(*columns, "_file").agg(F.count("*").alias("n_rows"))
    return lookup(
        counts, materialize(file_numbers, "files"), ["_file"], columns
    ).select(*columns, "n_rows", "file_no")
