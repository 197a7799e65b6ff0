"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.storage.location import Location, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="millrace-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local master may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir) / "millrace"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Location(spark, _get_local_temp_dir().name)


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a new, unique scratch location."""
    return (_scope.get() or get_scratch_root(spark)).fresh_child(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so it does not accumulate in long-running jobs."""
    folder = OwnedFolder(get_scratch_root(spark), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write `df` to scratch storage and return the stored copy. `options` are passed to the Parquet writer.

    This truncates the lineage, avoids repeating calls to external services, and gives the planner
    a measured size for choosing join strategies.
    """
    folder = new_scratch_folder(df.sparkSession, label)
    df.write.options(**options).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, label, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]
