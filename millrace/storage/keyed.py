"""Upserts on plain Parquet, which does not support MERGE."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql_text import join_quoted_names, quote_name
from millrace.operators.merge_rules import MergeRule
from millrace.operators.sizing import fits_broadcast
from millrace.storage.location import Location, OwnedFolder
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse

_SEGMENT_COL = "_segment"
_MANIFEST_FILE = "_manifest.json"


@dataclass
class _Manifest:
    """A table's active segments and their sizes, oldest first, and the last committed batch ID of each feed."""

    segments: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A table with one row per key, where upsert cost scales with the batch size rather than the table size.

    Each batch is reduced by `rule` and stored as a new segment. Readers use a catalog view that
    applies the same rule across segments, filters on the `visible` predicate and selects `shown`.
    A segment that is small, or no larger than all newer segments combined, is compacted into the next write.
    Each row is therefore rewritten O(log n) times, and a small table stays a single segment with no merge on read.

    A segment is committed by an atomic rename, together with the manifest that records its batch ID.
    Readers never see a partial batch, and replayed batches are detected and skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rule: MergeRule,
        *,
        visible: str = "true",
        shown: Sequence[str] = ("*",),
        small_segment_bytes: int = 64 * 2**20,
        reader_grace_seconds: float = 6 * 3600,
        **table_options,
    ):
        self.spark = warehouse.spark
        self.name = name
        self.catalog_name = warehouse.catalog_name(name)
        self.rule = rule
        self.visible = visible
        self.shown = shown
        self.small_segment_bytes = small_segment_bytes
        self.reader_grace_seconds = reader_grace_seconds
        self.segments = Table(
            warehouse, f"{name}_segments", partition_by=[_SEGMENT_COL], **table_options
        )
        self._own_segments: dict[int, OwnedFolder] = {}
        self._retired: list[tuple[float, OwnedFolder]] = []
        self._view_text: str | None = None

    def progress(self, feed: str = "main") -> Location:
        return self.segments.progress(feed)

    def declare(self, schema: StructType) -> None:
        """Declare the schema of the stored rows."""
        self.segments.declare(StructType(list(schema)).add(_SEGMENT_COL, "integer"))

    def _manifest(self) -> _Manifest:
        data_dir = self.segments.data
        segment_ids = [
            int(name.partition("=")[2])
            for name in data_dir.child_names(f"{_SEGMENT_COL}=")
        ]
        if not segment_ids:
            return _Manifest()
        return _Manifest(
            **json.loads(
                (
                    data_dir / f"{_SEGMENT_COL}={max(segment_ids)}" / _MANIFEST_FILE
                ).read_text()
            )
        )

    def holds(self, batch_id: int, feed: str = "main") -> bool:
        return self._manifest().last_batches.get(feed, -1) >= batch_id

    def _scan(self, segment_ids: Sequence[int]) -> DataFrame:
        data_dir = self.segments.data
        reader = self.spark.read.schema(self.segments.definition().schema).option(
            "basePath", data_dir.path
        )
        return reader.parquet(
            *(
                (data_dir / f"{_SEGMENT_COL}={segment_id}").path
                for segment_id in segment_ids
            )
        )

    def is_empty(self) -> bool:
        return not self._manifest().segments

    def stored_rows(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per key, including hidden rows and columns. `key_filter` is applied before the merge."""
        segment_ids = self._manifest().segments
        df = key_filter(self._scan(segment_ids))
        return (
            self.rule.apply(df, _SEGMENT_COL)
            if len(segment_ids) > 1
            else df.drop(_SEGMENT_COL)
        )

    def _count_settled(self, sizes: list[int]) -> int:
        """Return how many of the oldest segments are excluded from the next compaction."""
        for index, size in enumerate(sizes):
            if size <= max(self.small_segment_bytes, sum(sizes[index + 1 :])):
                return index
        return len(sizes)

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        feed: str = "main",
        *,
        one_per_key: bool = False,
    ) -> None:
        """Upsert batch `batch_id` of `feed` unless it is already committed. Batch IDs must increase within a feed.

        Set `one_per_key` to avoid a shuffle when the keys in `batch_df` are known to be unique.
        """
        self.declare(batch_df.schema)
        manifest = self._manifest()
        if manifest.last_batches.get(feed, -1) < batch_id:
            manifest.last_batches[feed] = batch_id
            self._add_segment(batch_df, manifest, one_per_key)
        self._publish(manifest)

    def _add_segment(
        self, batch_df: DataFrame, manifest: _Manifest, one_per_key: bool
    ) -> None:
        segment_id = max(manifest.segments, default=0) + 1
        n_retained = self._count_settled(manifest.sizes)
        compacted_ids = manifest.segments[n_retained:]
        input_df = batch_df.withColumn(_SEGMENT_COL, F.lit(segment_id))
        if compacted_ids:
            input_df = input_df.unionByName(self._scan(compacted_ids))
        merged_df = (
            batch_df
            if one_per_key and not compacted_ids
            else self.rule.apply(input_df, _SEGMENT_COL)
        )
        staging_dir = self.segments.draft()
        merged_df.to(batch_df.schema.toNullable()).write.parquet(staging_dir.path)
        manifest.segments[n_retained:] = [segment_id]
        manifest.sizes[n_retained:] = [staging_dir.size()]
        (staging_dir / _MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))
        staging_dir.move_to(self.segments.data / f"{_SEGMENT_COL}={segment_id}")
        self._own_segments[segment_id] = staging_dir
        self._retire(compacted_ids)

    def _retire(self, compacted_ids: Sequence[int]) -> None:
        """Queue compacted segments written by this instance for deletion; delete those past the reader grace period."""
        now = time.monotonic()
        while self._retired and now - self._retired[0][0] >= self.reader_grace_seconds:
            self._retired.pop(0)[1].remove()
        self._retired += [
            (now, self._own_segments.pop(segment_id))
            for segment_id in compacted_ids
            if segment_id in self._own_segments
        ]

    def _rows_sql(self, segment_ids: Sequence[int]) -> str:
        ids_sql = ", ".join(map(str, segment_ids)) or "NULL"
        return f"(SELECT * FROM {self.segments.catalog_name} WHERE {_SEGMENT_COL} IN ({ids_sql}))"

    def _merged_sql(self, segment_ids: Sequence[int], columns: Sequence[str]) -> str:
        """Build SQL for one row per key. If the newer keys can be broadcast, unmatched base rows skip the merge."""
        columns_sql = join_quoted_names(columns[:-1])
        if len(segment_ids) <= 1:
            return f"SELECT {columns_sql} FROM {self._rows_sql(segment_ids)}"
        keys = [quote_name(key) for key in self.rule.keys]
        if not fits_broadcast(self._scan(segment_ids[1:]).select(*keys)):
            return self.rule.as_sql(self._rows_sql(segment_ids), columns, _SEGMENT_COL)
        base_sql = self._rows_sql(segment_ids[:1])
        newer_sql = self._rows_sql(segment_ids[1:])
        join_condition = " AND ".join(f"base.{key} <=> newer.{key}" for key in keys)
        unmatched_sql, matched_sql = (
            f"SELECT /*+ BROADCAST(newer) */ * FROM {base_sql} base {join_type} {newer_sql} newer ON {join_condition}"
            for join_type in ("ANTI JOIN", "SEMI JOIN")
        )
        merged_sql = self.rule.as_sql(
            f"({matched_sql} UNION ALL {newer_sql})", columns, _SEGMENT_COL
        )
        return f"SELECT {columns_sql} FROM ({unmatched_sql}) UNION ALL {merged_sql}"

    def _publish(self, manifest: _Manifest) -> None:
        """Create or update the catalog view over the segments in `manifest`."""
        definition = self.segments.definition()
        table_name = self.segments.catalog_name
        merged_sql = self._merged_sql(manifest.segments, definition.schema.names)
        view_text = (
            f"SELECT {', '.join(self.shown)} FROM ({merged_sql}) WHERE {self.visible}"
        )
        if view_text == self._view_text:
            return
        self.segments.attach()
        if manifest.segments:
            partitions = " ".join(
                f"PARTITION ({_SEGMENT_COL} = {segment_id})"
                for segment_id in manifest.segments
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.sql(f"ALTER VIEW {self.catalog_name} AS {view_text}")
        else:
            self.spark.sql(
                f"CREATE VIEW {self.catalog_name} {definition.describing_clauses()} AS {view_text}"
            )
        self._view_text = view_text

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later merges do not affect the returned DataFrame."""
        self._publish(self._manifest())
        return self.spark.read.table(self.catalog_name)

    def retired_folders(self) -> list[Location]:
        """List the folders of earlier generations and compacted segments, for a retention job to delete."""
        data_dir = self.segments.data
        segment_names = data_dir.child_names(f"{_SEGMENT_COL}=")
        active_names = {
            f"{_SEGMENT_COL}={segment_id}" for segment_id in self._manifest().segments
        }
        return [
            *self.segments.retired_folders(),
            *(data_dir / name for name in segment_names if name not in active_names),
        ]

    def check_reset_allowed(self) -> None:
        self.segments.check_reset_allowed()

    def reset(self) -> None:
        """Discard the data and checkpoints so that the next run rebuilds the table from its source."""
        self.segments.reset()
        self._own_segments.clear()
        if self.segments.exists():
            self._publish(_Manifest())
