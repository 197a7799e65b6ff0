"""Skew-tolerant window functions that avoid sending all rows of a key to a single task.

A window partitioned by key sorts all of a key's rows in one task, and an unpartitioned window does so
for the whole table. Here rows are first range-partitioned on `(keys, order_by)` into slices of roughly
equal size. Windows run per slice and key, and the few values that cross a slice boundary are carried
over separately.

The input is scanned several times, so it should be materialized. The `keys` and `order_by` columns may
be integers, strings, dates or timestamps, and together should uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from millrace.operators.sizing import is_broadcastable
from millrace.session import get_parallelism

MAX_SLICES = 8192

_SLICE_COL = "_slice"
_IS_BOUNDARY_COL = "_is_cut"
_IS_COPY_COL = "_is_copy"


def _assign_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each row a slice id and flag the boundary rows, which are sampled by hash and each end a slice."""
    sort_exprs = [
        (
            F.unix_micros(name)
            if isinstance(df.schema[name].dataType, TimestampType)
            else F.col(name)
        )
        for name in columns
    ]
    keyed_df = df.withColumn(
        "_place", F.struct(*(expr.alias(f"c{i}") for i, expr in enumerate(sort_exprs)))
    )
    sort_key = F.col("_place")
    n_boundaries = min(4 * get_parallelism(df.sparkSession), MAX_SLICES - 1)
    sort_keys_df = keyed_df.select(sort_key)
    if not is_broadcastable(sort_keys_df):
        # Downsample first, or each of many tasks would send `n_boundaries` rows to the one task that applies the limit.
        sort_keys_df = sort_keys_df.filter(
            F.xxhash64(sort_key) % max(1, df.count() // (4 * n_boundaries)) == 0
        )
    sample_df = sort_keys_df.orderBy(F.xxhash64(sort_key)).limit(n_boundaries)
    boundaries_json = sample_df.agg(
        F.to_json(F.sort_array(F.collect_set(sort_key)))
    ).first()[0]
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keyed_df.schema["_place"].dataType)
    )

    def binary_search_step(n_below, step):
        return F.when(
            F.get(boundaries, n_below + step - 1) < sort_key, n_below + step
        ).otherwise(n_below)

    step_sizes = F.lit(
        [2**power for power in reversed(range(n_boundaries.bit_length()))]
    )
    sliced_df = keyed_df.withColumn(
        _SLICE_COL, F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    return sliced_df.withColumn(
        _IS_BOUNDARY_COL, F.get(boundaries, F.col(_SLICE_COL)).eqNullSafe(sort_key)
    ).drop("_place")


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    offset: int,
) -> DataFrame:
    """Add values from the adjacent row. Boundary rows are copied into the next slice so adjacent rows share a slice."""
    overlapping_df = (
        _assign_slices(df, [*keys, *order_by])
        .withColumn(
            _IS_COPY_COL,
            F.explode(
                F.expr(f"IF({_IS_BOUNDARY_COL}, array(false, true), array(false))")
            ),
        )
        .withColumn(_SLICE_COL, F.col(_SLICE_COL) + F.col(_IS_COPY_COL).cast("int"))
    )
    window = Window.partitionBy(_SLICE_COL, *keys).orderBy(*order_by)
    shifted_df = overlapping_df.withColumns(
        {
            target: F.lead(source, offset).over(window)
            for target, source in columns.items()
        }
    )
    is_in_neighbour_slice = ~F.col(_IS_BOUNDARY_COL) | (
        F.col(_IS_COPY_COL) == (offset > 0)
    )
    return shifted_df.filter(is_in_neighbour_slice).drop(
        _SLICE_COL, _IS_BOUNDARY_COL, _IS_COPY_COL
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: str
) -> DataFrame:
    """Add `target=source` columns with the values of the key's previous row, like `lag`."""
    return _with_adjacent_row(df, keys, order_by, columns, -1)


def with_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: str
) -> DataFrame:
    """Add `target=source` columns with the values of the key's next row, like `lead`."""
    return _with_adjacent_row(df, keys, order_by, columns, +1)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the running maximum of `value_col` per key, including the current row."""
    sliced_df = _assign_slices(df, [*keys, *order_by])
    # Only the last key of a slice can continue into the next one, so the carryover has at most MAX_SLICES rows.
    last_key_max = F.max(
        F.struct(F.struct(*keys).alias("_open_key"), F.col(value_col).alias("_peak"))
    )
    carryover_df = (
        sliced_df.groupBy(_SLICE_COL)
        .agg(last_key_max.alias("last"))
        .select((F.col(_SLICE_COL) + 1).alias("_next_slice"), "last.*")
        .withColumn(
            "_peak",
            F.max("_peak").over(Window.partitionBy("_open_key").orderBy("_next_slice")),
        )
    )
    running_window = (
        Window.partitionBy(_SLICE_COL, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    join_condition = (F.col(_SLICE_COL) == F.col("_next_slice")) & (
        F.struct(*keys) == F.col("_open_key")
    )
    return (
        sliced_df.withColumn(output_col, F.max(value_col).over(running_window))
        .join(F.broadcast(carryover_df), join_condition, "left")
        .select(*df.columns, F.greatest(output_col, "_peak").alias(output_col))
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with each row's zero-based index across the whole table."""
    sliced_df = _assign_slices(df, order_by)
    slice_sizes = dict(sliced_df.groupBy(_SLICE_COL).count().collect())
    offsets = list(
        accumulate(
            (
                slice_sizes.get(slice_id, 0)
                for slice_id in range(max(slice_sizes, default=0))
            ),
            initial=0,
        )
    )
    slice_offset = F.get(
        F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(_SLICE_COL)
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(_SLICE_COL).orderBy(*order_by)) - 1
    )
    return sliced_df.select(
        *df.columns, (slice_offset + index_in_slice).alias(output_col)
    )
