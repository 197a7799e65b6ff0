"""Evaluate an expensive expression only once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expression: Column) -> Column:
    """Wrap `expression` for `withColumn` so predicate pushdown cannot inline it into downstream filters.

    The optimizer pushes a filter below a projection by inlining the projected expression, which
    would reparse the input for every field the filter references. A generator blocks this pushdown.
    """
    return F.explode(F.array(expression))
