"""Prebuilt jobs that run on a directory of recorded feeds.

Every public function in these modules takes `(spark, data_dir)`, runs the job in a fresh warehouse under
`spark.checkpoint.dir` and returns its result. They also serve as usage examples for the library.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.changes import audits, feeds
from millrace.plans.landing import csv_folders, flows
from millrace.plans.matching import entities
from millrace.plans.services import rest


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in (feeds, audits, rest, csv_folders, flows, entities)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
