"""Additional tables maintained from a stream of parsed change events.

None of them uses a watermark, because late-arriving changes must always be applied. State is stored
in the table itself, and each batch reads back only the affected keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.instants import from_epoch_millis, utc_date, utc_hour
from millrace.operators import envelope
from millrace.operators.envelope import EVENT_KEY, source_fields
from millrace.operators.history import build_version_history
from millrace.operators.joins import build_key_filter, build_key_range_predicate, lookup
from millrace.operators.merge_rules import (
    KeepLatest,
    CombineAggregates,
    get_latest_per_key,
    drop_null_rows,
)
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.tables import BatchTable, PartitionedTable, Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import start_foreach_batch, start_merge


class Replica(KeyedTable):
    """A replica of the source table. Deletes are kept as tombstones, so an older change cannot restore the row."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], **options):
        rule = KeepLatest(keys, ["updated_ts", "change_lsn", "deleted"])
        select_exprs = ["* EXCEPT (change_lsn, deleted)"]
        super().__init__(
            warehouse, name, rule, visible="NOT deleted", shown=select_exprs, **options
        )

    def follow(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        updates_df = changes_df.withColumn(
            "image", envelope.affected_row_image()
        ).select(
            "image.*",
            envelope.updated_ts(),
            "source.change_lsn",
            envelope.is_delete().alias("deleted"),
        )
        return start_merge(
            drop_null_rows(updates_df, [*self.rule.keys, "updated_ts"]),
            self,
            every=every,
        )


class VersionHistory(KeyedTable):
    """An SCD Type 2 table with every version of each key and its validity interval."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], **options):
        select_exprs = ["* EXCEPT (change_lsn)", "valid_to IS NULL AS is_current"]
        super().__init__(
            warehouse,
            name,
            KeepLatest([*keys, "valid_from"]),
            shown=select_exprs,
            **options,
        )
        self.keys = list(keys)

    def follow(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        versions_df = changes_df.select(
            "after.*",
            "source.change_lsn",
            from_epoch_millis("ts_ms").alias("valid_from"),
        )
        versions_df = drop_null_rows(versions_df, self.rule.keys)
        self.declare(versions_df.withColumn("valid_to", F.col("valid_from")).schema)
        return start_foreach_batch(
            versions_df, self.progress(), self._add_versions, every
        )

    def _add_versions(self, versions_df: DataFrame, batch_id: int) -> None:
        if self.holds(batch_id):
            return
        if not self.is_empty():
            versions_df = materialize(versions_df, "new_versions")
            versions_df = versions_df.unionByName(self._reached_by(versions_df))
        self.merge(
            build_version_history(versions_df, self.keys, ["change_lsn"]),
            batch_id,
            one_per_key=True,
        )

    def _reached_by(self, versions_df: DataFrame) -> DataFrame:
        """Return the stored versions that are valid at, or start after, their key's earliest incoming version."""
        earliest_df = versions_df.groupBy(*self.keys).agg(
            F.min("valid_from").alias("_earliest")
        )
        earliest_df = materialize(earliest_df, "earliest_versions")
        in_key_range = build_key_range_predicate(earliest_df, self.keys)

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            return lookup(
                stored_df.filter(in_key_range),
                earliest_df,
                self.keys,
                ["valid_from"],
                "inner",
            )

        return (
            self.stored_rows(filter_by_keys)
            .filter("valid_to IS NULL OR valid_to > _earliest")
            .select(versions_df.columns)
        )


class HourlyStats(KeyedTable):
    """Count, min, max and mean of `value_field` per key and UTC hour, stored as mergeable partial aggregates."""

    _TOTALS = {
        "n_events": "sum",
        "n_values": "sum",
        "min_value": "min",
        "max_value": "max",
        "sum_value": "sum",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        value_field: str,
        **options,
    ):
        select_exprs = [
            "* EXCEPT (sum_value)",
            "try_divide(sum_value, n_values) AS avg_value",
        ]
        super().__init__(
            warehouse,
            name,
            CombineAggregates(["hour_start", *keys], self._TOTALS),
            shown=select_exprs,
            **options,
        )
        self.keys = keys
        self.value = value_field

    def follow(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        value = F.col("after")[self.value]
        partial_aggs_df = changes_df.select(
            utc_hour(from_epoch_millis("ts_ms")).alias("hour_start"),
            *(F.col("after")[key].alias(key) for key in self.keys),
            F.lit(1).cast("bigint").alias("n_events"),
            value.isNotNull().cast("bigint").alias("n_values"),
            *(value.alias(name) for name in ("min_value", "max_value", "sum_value")),
        )
        return start_merge(
            drop_null_rows(partial_aggs_df, self.rule.keys), self, every=every
        )


def _get_new_records(
    table: Table, df: DataFrame, keys: Sequence[str], is_stored: bool = False
) -> DataFrame:
    """Deduplicate `df` on `keys`, dropping rows that have a null key column or already exist in `table`."""
    if not table.data.child_names():
        return get_latest_per_key(df, keys, sequence=())
    df = df if is_stored else materialize(df, "offered_changes")
    existing_keys_df = build_key_filter(df, keys)(table.read().select(*keys))
    return (
        get_latest_per_key(df, keys, sequence=())
        .join(existing_keys_df, list(keys), "left_anti")
        .select(df.columns)
    )


class DeduplicatedChanges(BatchTable):
    """Change events deduplicated across batches and sources, regardless of how late a duplicate arrives."""

    def follow(
        self, df: DataFrame, keys: Sequence[str] = EVENT_KEY, every: str | None = None
    ) -> StreamingQuery:
        def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
            if not self.holds(batch_id):
                self.append(_get_new_records(self, batch_df, keys), batch_id)

        self.declare(df.schema)
        return start_foreach_batch(df, self.progress(), append_new_records, every)


class SilverByEventDate(PartitionedTable):
    """Silver rows with their event key, partitioned by event date and loaded in batches."""

    def __init__(self, warehouse: Warehouse, name: str, **options):
        super().__init__(warehouse, name, partition_by=["event_date"], **options)

    @staticmethod
    def rows_of(bronze_df: DataFrame) -> DataFrame:
        """Transform `bronze_df` into rows for this table, without deduplicating."""
        position_cols = source_fields(
            *(name for name in EVENT_KEY if name not in envelope.ORIGIN_COLUMNS)
        )
        silver_df = envelope.flatten_to_silver(
            bronze_df, keep=position_cols
        ).withColumn("event_date", utc_date("updated_ts"))
        return drop_null_rows(silver_df, ["event_date", *EVENT_KEY])

    def insert_new(self, df: DataFrame, is_stored: bool = False) -> None:
        """Idempotently insert the changes that are not yet in the table, without rewriting existing files.

        `df` is read several times, so it is materialized first unless `is_stored` indicates that it already is.
        """
        self.declare(df.schema)
        self.insert(_get_new_records(self, df, ["event_date", *EVENT_KEY], is_stored))
