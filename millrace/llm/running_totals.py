"""Running totals within groups of any size, in a deterministic pseudorandom order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import get_parallelism
from millrace.storage.scratch import materialize


class RunningTotals:
    """Computes the cumulative sum of `amount` within each `group`, ordered by a hash of the `identity` columns.

    Rows are range-partitioned by hash into slices. The first pass sums each slice of a group. The second adds the total
    of the preceding slices to a window sum within the slice, so no task has to process a whole group. The number of
    slices does not affect the result. `group` must not be null; wrap a nullable column in a struct.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Column,
        amount: Column,
        identity: Sequence[Column | str],
    ):
        sort_key = F.shiftrightunsigned(F.xxhash64(*identity), 1)
        self._rows = rows.select(
            F.struct("*").alias("row"),
            group.alias("group"),
            amount.cast("long").alias("amount"),
            sort_key.alias("lot"),
            F.shiftright(
                F.shiftright(sort_key, 32) * get_parallelism(rows.sparkSession), 31
            ).alias("slice"),
        )
        self._slices = materialize(
            self._rows.groupBy("group", "slice").agg(F.sum("amount").alias("total")),
            "slices",
        )

    def totals(self) -> DataFrame:
        """Return the `total` for each `group`."""
        return self._slices.groupBy("group").agg(F.sum("total").alias("total"))

    def rows(self, group_attributes: DataFrame | None = None) -> DataFrame:
        """Return each `row` as a struct with its `amount`, sort key (`lot`) and sum of preceding amounts (`before`).

        `group_attributes` must have one row per `group`. Its columns are joined per slice to avoid a skewed join.
        """
        cumulative_total = F.sum("total").over(
            Window.partitionBy("group").orderBy("slice")
        )
        offsets = self._slices.select(
            "group", "slice", (cumulative_total - F.col("total")).alias("base")
        )
        if group_attributes is not None:
            offsets = offsets.join(group_attributes.hint("merge"), "group")
        slice_window = Window.partitionBy("group", "slice").orderBy("lot", "amount")
        running_sum = F.sum("amount").over(
            slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        joined_df = self._rows.join(offsets.hint("merge"), ["group", "slice"])
        return joined_df.withColumn(
            "before", F.col("base") + running_sum - F.col("amount")
        ).drop("slice", "base")
