"""SparkSession creation and configuration, including the settings that determine job parallelism."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # HotSpot does not JIT-compile larger methods, so very wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes query planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the two settings required for correct results. Called when opening a `Warehouse` or an `Archive`.

    Duplicate keys in schemaless JSON must resolve to the last value. Repeated scans of the same files must produce
    the same splits, which by default holds only while no executors are added or removed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a shuffle or for a stage that should fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
