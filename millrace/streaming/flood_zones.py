"""Tables for flood-zone records that may be redelivered or revised: the latest record per object and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.joins import build_key_filter
from millrace.operators.merge_rules import KeepLatest, CombineAggregates, drop_null_rows
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import start_foreach_batch, start_merge

# Ordering columns that determine which record is the latest.
LINE_ORDER = ("landed_at", "file_path", "line_no")


class LatestObjects(KeyedTable):
    """The latest record for each `OBJECTID`."""

    def __init__(self, warehouse: Warehouse, name: str, **options):
        super().__init__(
            warehouse,
            name,
            KeepLatest(["OBJECTID"], LINE_ORDER),
            shown=["* EXCEPT (landed_at)"],
            **options,
        )

    def follow(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_merge(drop_null_rows(df, self.rule.keys), self, every=every)


def _compute_signed_deltas(objects_df: DataFrame, sign: int) -> DataFrame:
    """Return each object's contribution to its group's aggregates, as an addition (+1) or a retraction (-1).

    Areas are summed as decimals so that retractions cancel exactly; only the part that does not fit uses a double.
    """
    exact_area = "CAST(IF(abs(SHAPE_Area) < 1e15, SHAPE_Area, 0) AS decimal(28, 12))"
    return objects_df.selectExpr(
        "coalesce(DFIRM_ID, '') AS study",
        "coalesce(upper(trim(FLD_ZONE)), '') AS zone",
        f"{sign}L AS n_objects",
        f"IF(SFHA_TF = 'T', {sign}L, 0L) AS n_hazard",
        f"IF(SHAPE_Area IS NULL, 0L, {sign}L) AS n_areas",
        f"CAST({sign} * {exact_area} AS decimal(38, 12)) AS exact_area",
        f"{sign} * (SHAPE_Area - double({exact_area})) AS other_area",
    )


class ZoneSummary(KeyedTable):
    """Object count, hazard count and total area per study and zone, kept in sync with a `LatestObjects` table.

    Each batch retracts the contributions of the rows it replaces and adds those of the new rows, so groups
    are never recomputed. Groups whose count drops to zero are hidden from readers.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, objects: LatestObjects, **options
    ):
        aggregations = dict.fromkeys(
            ["n_objects", "n_hazard", "n_areas", "exact_area", "other_area"], "sum"
        )
        total_area = (
            "IF(n_areas > 0, double(exact_area) + other_area, NULL) AS total_area"
        )
        select_exprs = ["study", "zone", "n_objects", "n_hazard", total_area]
        rule = CombineAggregates(["study", "zone"], aggregations)
        super().__init__(
            warehouse,
            name,
            rule,
            visible="n_objects > 0",
            shown=select_exprs,
            **options,
        )
        self.objects = objects

    def follow(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates both the summary and its objects table."""
        df = drop_null_rows(df, self.objects.rule.keys)
        self.objects.declare(df.schema)
        self.declare(_compute_signed_deltas(df, +1).schema)
        return start_foreach_batch(df, self.progress(), self._apply, every)

    def check_reset_allowed(self) -> None:
        super().check_reset_allowed()
        self.objects.check_reset_allowed()

    def reset(self) -> None:
        """Reset the objects table along with the summary, or the next run would treat every row as already counted."""
        self.check_reset_allowed()
        self.objects.reset()
        super().reset()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the summary before the objects table, so that a replay still sees the objects' pre-batch state."""
        merge_rule = self.objects.rule
        incoming_df = materialize(merge_rule.apply(batch_df), "incoming")
        if self.objects.is_empty():
            deltas_df = _compute_signed_deltas(incoming_df, +1)
        else:
            before_df = materialize(
                self.objects.stored_rows(
                    build_key_filter(incoming_df, merge_rule.keys)
                ),
                "before",
            )
            after_df = merge_rule.apply(incoming_df.unionByName(before_df))
            deltas_df = _compute_signed_deltas(after_df, +1).union(
                _compute_signed_deltas(before_df, -1)
            )
        self.merge(deltas_df, batch_id)
        self.objects.merge(incoming_df, batch_id, one_per_key=True)
