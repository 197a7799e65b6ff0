"""Joins that broadcast one side if it is small enough and otherwise use salting to handle key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from millrace.operators.sizing import (
    fits_broadcast,
    is_broadcastable,
    estimate_size_bytes,
)
from millrace.session import get_parallelism

_SALT_COL = "_salt"
_MIN_PREFILTER_BYTES = 2**20


def _is_skewed_key(df: DataFrame, keys: Sequence[str], n_tasks: int) -> Column:
    """Build a predicate that matches keys frequent enough in `df` to cause a straggler among `n_tasks` tasks.

    Any other key has at most half a task's share of the rows, or fewer rows than there are tasks.
    """
    key_counts_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") >= n_tasks)
    )
    skewed_keys = key_counts_df.orderBy(F.desc("_n_rows")).take(2 * n_tasks)
    is_skewed = F.lit(True)
    for key in keys:
        values = [row[key] for row in skewed_keys]
        is_skewed_value = F.col(key).isin(
            [value for value in values if value is not None]
        )
        is_skewed &= F.when(F.col(key).isNull(), None in values).otherwise(
            is_skewed_value
        )
    return is_skewed


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    fits: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join of `df` to `lookup_df`, which has one row per join key.

    `lookup_df` is broadcast if it passes `fits_broadcast`; pass `fits` to reuse an earlier result of that check.
    Otherwise `df` is salted by its `spread_by` columns, and each lookup row is replicated only to the salts used
    by its key, so at most once per matching row. This scans the key columns of `df` a second time, so
    materialize them first if they are expensive to compute.

    `keys_from` is a materialized table with the same keys as `df`, used to count key frequencies up front. If given,
    only skewed keys are salted, and all other lookup rows are shuffled once without replication.
    """
    if fits is None:
        fits = fits_broadcast(lookup_df)
    if fits:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    n_salts = get_parallelism(df.sparkSession)
    salt = F.pmod(F.xxhash64(*spread_by), n_salts)
    # The merge hints stop the planner, which relies on compressed sizes, from broadcasting the lookup table anyway.
    if keys_from is None:
        salted_df = df.withColumn(_SALT_COL, salt)
        replicated_df = (
            salted_df.select(*join_keys, _SALT_COL)
            .distinct()
            .join(lookup_df.hint("merge"), list(join_keys))
        )
    else:
        is_skewed = _is_skewed_key(keys_from, join_keys, n_salts)
        salted_df = df.withColumn(_SALT_COL, F.when(is_skewed, salt).otherwise(0))
        max_salt = F.when(is_skewed, n_salts - 1).otherwise(0)
        replicated_df = lookup_df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), max_salt))
        )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, _SALT_COL], how
    ).drop(_SALT_COL)


def prefilter_for_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to the keys of `other_df` to reduce shuffle, if `other_df` is broadcastable and much smaller."""
    if is_broadcastable(other_df) and estimate_size_bytes(df) > max(
        8 * estimate_size_bytes(other_df), _MIN_PREFILTER_BYTES
    ):
        return df.join(other_df.select(*keys).distinct(), list(keys), "left_semi")
    return df


def build_key_range_predicate(batch_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a data-skipping predicate that limits `keys` to their min/max ranges in the materialized `batch_df`."""
    range_keys = [
        key
        for key in keys
        if isinstance(
            batch_df.schema[key].dataType, (IntegralType, StringType, DateType)
        )
    ]
    min_max_exprs = [
        F.array(F.min(key), F.max(key)).cast("array<string>") for key in range_keys
    ]
    in_range = F.lit(True)
    for key, bounds in zip(
        range_keys, batch_df.agg(*min_max_exprs).first() if range_keys else ()
    ):
        low, high = (
            F.lit(bound).cast(batch_df.schema[key].dataType) for bound in bounds
        )
        in_range &= F.col(key).between(low, high)
    return in_range


def build_key_filter(
    batch_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a large stored table to the `keys` in the materialized `batch_df`.

    If the batch is small enough for the planner to broadcast, the table is not shuffled at all. The table should have
    few rows per key; if a key may have any number of rows, use `build_key_range_predicate` and `lookup`.
    """
    in_range = build_key_range_predicate(batch_df, keys)
    distinct_keys_df = batch_df.select(*keys).distinct()
    return (
        lambda df: df.filter(in_range)
        .join(distinct_keys_df, list(keys), "left_semi")
        .select(df.columns)
    )
