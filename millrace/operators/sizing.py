"""DataFrame size estimates for deciding when to broadcast and when to repartition for more parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from millrace.functions.sql_text import quote_name
from millrace.session import get_parallelism

# Spark creates roughly one scan task per this many bytes, regardless of processing cost.
_MIN_SPLIT_BYTES = 4 * 2**20
_TINY_TABLE_BYTES = 16 * 2**10
# The broadcast threshold is meant for compressed files, so allow the decoded size to exceed it by this factor.
_MAX_EXPANSION_FACTOR = 12
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. It is based on the source files and is very large if unknown."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the files of a stored table are within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def _decoded_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return "8L"
    if isinstance(data_type, StructType):
        return " + ".join(
            _decoded_size_sql(f"{value_sql}.{quote_name(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return f"8L + 8L * zeroifnull(array_size({value_sql}))"
    return f"8L + zeroifnull(octet_length(string({value_sql})))"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table with distinct keys is small enough to broadcast, both on disk and decoded.

    File size alone is unreliable, because a million copies of a long string compress to almost nothing. The decoded
    size is therefore measured unless the table is tiny or has only fixed-width columns.
    """
    if not is_broadcastable(df):
        return False
    if estimate_size_bytes(df) <= _TINY_TABLE_BYTES or all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
    ):
        return True
    row_size_sql = " + ".join(
        _decoded_size_sql(quote_name(field.name), field.dataType) for field in df.schema
    )
    (n_bytes,) = df.selectExpr(f"zeroifnull(sum({row_size_sql}))").first()
    return n_bytes <= _MAX_EXPANSION_FACTOR * _broadcast_threshold(df)


def repartition_evenly(
    rows: DataFrame, *partition_cols: str, n_tasks: int | None = None
) -> DataFrame:
    """Repartition small but compute-heavy data into `n_tasks` partitions, by default enough to use the whole cluster.

    Partitions by a hash of the columns rather than the columns themselves. Otherwise, after a join or aggregation on
    them, the planner removes the repartition as redundant and adaptive query execution coalesces all rows into one task.
    """
    return rows.repartition(
        n_tasks or get_parallelism(rows.sparkSession), F.xxhash64(*partition_cols)
    )


def repartition_if_underutilized(
    rows: DataFrame,
    *spread_by: str,
    n_bytes: int | None = None,
    bytes_per_task: int = 128 * 2**10,
) -> DataFrame:
    """Repartition compute-heavy data if Spark's input splits would leave most cores idle.

    A table large enough to use the whole cluster is not shuffled. Streams have no size estimate, so pass `n_bytes`.
    """
    n_bytes = estimate_size_bytes(rows) if n_bytes is None else n_bytes
    n_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_bytes // bytes_per_task
    )
    return (
        repartition_evenly(rows, *spread_by, n_tasks=n_tasks)
        if n_tasks > 2 * (n_bytes // _MIN_SPLIT_BYTES + 1)
        else rows
    )
