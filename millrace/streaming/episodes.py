"""Detection of episodes (periods of consecutive out-of-limit readings), with support for arbitrarily late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.csv_cells import try_cast_cell
from millrace.functions.instants import from_epoch_millis
from millrace.functions.sql_text import quote_name
from millrace.operators.joins import build_key_range_predicate, lookup
from millrace.operators.merge_rules import KeepLatest, drop_null_rows
from millrace.operators.ordered import with_lead, with_lag, with_running_max
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import start_foreach_batch

_EPISODE_SCHEMA = "started_ts timestamp, ended_ts timestamp, side string, n_readings bigint, peak_value double"


def find_limit_episodes(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each key's materialized readings, ordered by `read_ts`, into maximal runs with the same `side`.

    An episode ends at the key's next reading, if there is one. No single task processes all readings for a key.
    """
    lagged_df = with_lag(readings_df, keys, ["read_ts"], previous_side="side")
    transition_ts = F.when(
        ~F.col("side").eqNullSafe(F.col("previous_side")), F.col("read_ts")
    )
    # Readings within limits are only needed when they end an episode.
    relevant_df = lagged_df.withColumn("turn_ts", transition_ts).filter(
        "side IS NOT NULL OR turn_ts IS NOT NULL"
    )
    peak = F.when(F.col("side") == "high", F.max("value")).otherwise(F.min("value"))
    runs_df = (
        with_running_max(
            materialize(relevant_df, "notable_readings"),
            keys,
            ["read_ts"],
            "turn_ts",
            "started_ts",
        )
        .groupBy(*keys, "started_ts", "side")
        .agg(F.count("*").alias("n_readings"), peak.alias("peak_value"))
    )
    intervals_df = with_lead(
        materialize(runs_df, "runs"), keys, ["started_ts"], ended_ts="started_ts"
    )
    return intervals_df.filter("side IS NOT NULL").select(
        *keys, *StructType.fromDDL(_EPISODE_SCHEMA).names
    )


class LimitEpisodes(KeyedTable):
    """The output of `find_limit_episodes` for a change stream. The readings are stored in `<name>_readings`.

    Each batch recomputes a key's episodes, starting with the one affected by its earliest new reading. An episode
    that no longer exists is overwritten with a tombstone.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], **options):
        super().__init__(
            warehouse,
            name,
            KeepLatest([*keys, "started_ts"]),
            visible="side IS NOT NULL",
            **options,
        )
        self.keys = list(keys)
        self.readings = KeyedTable(
            warehouse,
            f"{name}_readings",
            KeepLatest([*keys, "read_ts"], ["change_lsn"]),
            **options,
        )

    def follow(
        self,
        changes_df: DataFrame,
        value_field: str,
        low: str,
        high: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Compare each after-image's `value_field` with its `low` and `high` fields, ignoring non-numeric limits."""
        reading = F.col("after")[value_field]
        lower_limit, upper_limit = (
            F.expr(try_cast_cell(f"after.{quote_name(field)}", "double"))
            for field in (low, high)
        )
        readings_df = changes_df.select(
            *(F.col("after")[key].alias(key) for key in self.keys),
            from_epoch_millis("ts_ms").alias("read_ts"),
            "source.change_lsn",
            reading.alias("value"),
            F.when(reading > upper_limit, "high")
            .when(reading < lower_limit, "low")
            .alias("side"),
        )
        readings_df = drop_null_rows(readings_df, [*self.keys, "read_ts", "value"])
        self.declare(
            StructType(
                [
                    *readings_df.select(*self.keys).schema,
                    *StructType.fromDDL(_EPISODE_SCHEMA),
                ]
            )
        )
        return start_foreach_batch(readings_df, self.progress(), self._apply, every)

    def check_reset_allowed(self) -> None:
        super().check_reset_allowed()
        self.readings.check_reset_allowed()

    def reset(self) -> None:
        self.check_reset_allowed()
        self.readings.reset()
        super().reset()

    def _from_since(
        self, table: KeyedTable, cutoffs_df: DataFrame, ts_col: str
    ) -> DataFrame:
        """Return rows for the keys in `cutoffs_df` where `ts_col` is null or at or after that key's `_since`."""
        in_key_range = build_key_range_predicate(cutoffs_df, self.keys)

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            return lookup(
                stored_df.filter(in_key_range),
                cutoffs_df,
                self.keys,
                table.rule.keys,
                "inner",
            )

        return (
            table.stored_rows(filter_by_keys)
            .filter(f"{ts_col} IS NULL OR {ts_col} >= _since")
            .drop("_since")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the readings, then the episodes. The first merge is idempotent, so a failure in between is safe."""
        if self.holds(batch_id):
            return
        incoming_df = materialize(self.readings.rule.apply(batch_df), "incoming")
        self.readings.merge(incoming_df, batch_id, one_per_key=True)
        if self.is_empty():
            self.merge(
                find_limit_episodes(incoming_df, self.keys), batch_id, one_per_key=True
            )
            return

        def compute_cutoffs(df: DataFrame) -> DataFrame:
            return materialize(
                df.groupBy(*self.keys).agg(F.min(df.columns[-1]).alias("_since")),
                "since",
            )

        cutoffs_df = compute_cutoffs(incoming_df.select(*self.keys, "read_ts"))
        affected_df = self._from_since(self, cutoffs_df, "ended_ts").filter(
            self.visible
        )
        affected_df = materialize(
            affected_df.select(*self.rule.keys), "touched_episodes"
        )
        readings_df = self._from_since(
            self.readings, compute_cutoffs(cutoffs_df.union(affected_df)), "read_ts"
        )
        recomputed_df = find_limit_episodes(
            materialize(readings_df, "touched_readings"), self.keys
        )
        self.merge(
            recomputed_df.join(affected_df, list(self.rule.keys), "full"),
            batch_id,
            one_per_key=True,
        )
