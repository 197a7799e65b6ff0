"""Named Parquet tables that support safe append, overwrite and reset.

A table directory contains numbered generations, each with the data files (`data`) and the checkpoints
of the streams that write them (`progress`). Overwriting or resetting a table creates a new generation
and points the catalog at it; older generations stay readable until a retention policy removes them.
Storage is the source of truth, so a session with an empty catalog can re-register a table and resume.
Each table supports one writer at a time and, like a streaming checkpoint, relies on atomic renames.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.functions.sql_text import join_quoted_names, quote_name, quote_text
from millrace.storage.location import Location, OwnedFolder
from millrace.storage.warehouse import Warehouse

RESET_ALLOWED_PROPERTY = "millrace.reset.allowed"

# By default, the file source ignores files more than a week older than the newest one and processes
# the entire backlog in a single micro-batch.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(256 * 2**30)}

_GENERATION_PREFIX = "generation-"
_DEFINITION_FILE = "definition.json"


class ResetNotAllowedError(RuntimeError):
    """Raised when a full refresh is requested for a table that does not allow it."""


class SourceRebuiltError(RuntimeError):
    """Raised when a table cannot resume incremental processing because its source table was rebuilt."""


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata stored alongside a table's data. It is marked `provisional` after a reset."""

    schema: StructType
    comment: str
    properties: Mapping[str, str]
    provisional: bool = False
    partition_by: list[str] | None = None

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        values = json.loads(text)
        return cls(**{**values, "schema": StructType.fromJson(values["schema"])})

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    def has_columns_of(self, schema: StructType) -> bool:
        return self.schema.simpleString() == schema.simpleString()

    def describing_clauses(self) -> str:
        return f"COMMENT {quote_text(self.comment)} TBLPROPERTIES ({_format_sql_properties(self.properties)})"


class Table:
    """A catalog table that is written by a streaming file sink or fully overwritten."""

    read_options: Mapping[str, str] = {}

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        *,
        comment: str = "",
        properties: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        reset_allowed: bool = True,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.catalog_name = warehouse.catalog_name(name)
        self.folder = warehouse.folder(name)
        self.comment = comment
        self.properties = {
            **(properties or {}),
            RESET_ALLOWED_PROPERTY: str(reset_allowed).lower(),
        }
        self.partition_by = list(partition_by)

    def _generation(self, offset: int = 0) -> Location:
        numbers = [
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in self.folder.child_names(_GENERATION_PREFIX)
        ]
        return self.folder / f"{_GENERATION_PREFIX}{max(numbers, default=0) + offset}"

    @property
    def generation(self) -> Location:
        """The current generation's directory, which contains everything a reset discards."""
        return self._generation()

    @property
    def data(self) -> Location:
        return self.generation / "data"

    def progress(self, feed: str = "main") -> Location:
        """Return the checkpoint directory for one of the streams that write to this table."""
        return self.generation / "progress" / feed

    def retired_folders(self) -> list[Location]:
        """Return the older generations, which a retention job can delete once their readers have finished."""
        current = self.generation.name
        return [
            self.folder / name
            for name in self.folder.child_names(_GENERATION_PREFIX)
            if name != current
        ]

    def draft(self) -> OwnedFolder:
        """Return a staging directory that is not visible to readers."""
        return OwnedFolder(self.folder, "_draft")

    def exists(self) -> bool:
        return (self.generation / _DEFINITION_FILE).exists()

    def definition(self) -> TableDefinition:
        definition_file = self.generation / _DEFINITION_FILE
        if not definition_file.exists():
            raise LookupError(f"table {self.name} has not been written yet")
        return TableDefinition.from_json(definition_file.read_text())

    def with_partitions_last(self, df: DataFrame) -> DataFrame:
        """Move the partition columns to the end to match the catalog's column order."""
        return df.select(
            *map(quote_name, [*df.drop(*self.partition_by).columns, *self.partition_by])
        )

    def _define(self, schema: StructType) -> TableDefinition:
        return TableDefinition(
            schema, self.comment, self.properties, partition_by=self.partition_by
        )

    def declare(self, schema: StructType) -> None:
        """Create the table with `schema`, or validate the existing table's schema and partitioning."""
        generation = self.generation
        definition_file = generation / _DEFINITION_FILE
        definition = self._define(schema)
        partitioning_changed = False
        if not definition_file.exists():
            (generation / "data").make_folder()
            definition_file.publish_text(definition.to_json())
        elif (existing := self.definition()).provisional:
            definition_file.write_text(definition.to_json())
            partitioning_changed = existing.partition_by != definition.partition_by
        elif existing.has_columns_of(schema) and existing.partition_by in (
            None,
            self.partition_by,
        ):
            definition = existing
        else:
            raise ValueError(
                f"table {self.name} has other columns or partitions; a full refresh can change them"
            )
        self._register(definition, generation / "data", partitioning_changed)

    def widen(self, schema: StructType) -> None:
        """Apply additive schema evolution without rewriting data files. New columns are null in existing rows."""
        if self.exists() and not (existing := self.definition()).has_columns_of(schema):
            if not existing.provisional and not set(
                existing.schema.toNullable()
            ) <= set(schema.toNullable()):
                raise ValueError(
                    f"table {self.name} would lose columns; a full refresh can change them"
                )
            (self.generation / _DEFINITION_FILE).write_text(
                self._define(schema).to_json()
            )
        self.declare(schema)

    def attach(self) -> None:
        """Sync this session's catalog with the stored table definition and data location."""
        self._register(self.definition(), self.data)

    def _register(
        self, definition: TableDefinition, data_dir: Location, recreate: bool = False
    ) -> None:
        if not self.spark.catalog.tableExists(self.catalog_name):
            self._create(definition, data_dir)
            return
        details = {
            row[0]: row[1]
            for row in self.spark.sql(
                f"DESCRIBE EXTENDED {self.catalog_name}"
            ).collect()
        }
        location = (
            Location(self.spark, unquote(details.get("Location", "."))).absolute().path
        )
        if details.get("Type") != "EXTERNAL" or not location.startswith(
            f"{self.folder}/"
        ):
            raise ValueError(
                f"{self.catalog_name} exists and does not belong to this warehouse"
            )
        location_changed = location != data_dir.path
        recreate |= location_changed and bool(
            self.partition_by or "# Partition Information" in details
        )
        if recreate or not definition.has_columns_of(
            self.spark.table(self.catalog_name).schema
        ):
            # Dropping an external table removes only its catalog entry, not its files.
            self.spark.sql(f"DROP TABLE {self.catalog_name}")
            self._create(definition, data_dir)
        elif location_changed:
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} SET LOCATION {quote_text(data_dir.path)}"
            )

    def _create(self, definition: TableDefinition, data_dir: Location) -> None:
        self.warehouse.create_database_of(self.name)
        options_clause = (
            f"OPTIONS ({_format_sql_properties(self.read_options)})"
            if self.read_options
            else ""
        )
        partition_by = (
            self.partition_by
            if definition.partition_by is None
            else definition.partition_by
        )
        partition_clause = (
            f"PARTITIONED BY ({join_quoted_names(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name} ({definition.schema.toNullable().toDDL()}) USING parquet "
            f"{options_clause} {partition_clause} LOCATION {quote_text(data_dir.path)} {definition.describing_clauses()}"
        )

    def _refresh(self) -> None:
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.refreshTable(self.catalog_name)
        else:
            self.attach()

    def read(self) -> DataFrame:
        self._refresh()
        return self.spark.read.table(self.catalog_name)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        self._refresh()
        return self.spark.readStream.options(**FILE_STREAM_OPTIONS).table(
            self.catalog_name
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the new contents. `df` may be derived from this table."""
        staging_dir = self.draft()
        df.write.partitionBy(*self.partition_by).parquet((staging_dir / "data").path)
        self._begin_generation(staging_dir, self._define(df.schema))
        return self.spark.read.table(self.catalog_name)

    def _begin_generation(
        self, staging_dir: OwnedFolder, definition: TableDefinition
    ) -> None:
        (staging_dir / "data").make_folder()
        (staging_dir / _DEFINITION_FILE).write_text(definition.to_json())
        staging_dir.move_to(self._generation(+1))
        self._register(definition, staging_dir / "data")

    def check_follows(self, source: Table) -> None:
        """Raise if `source` was reset since this table first consumed it, as all its rows would be reprocessed."""
        marker_file = self.generation / "source.txt"
        source_generation = source.generation.name
        if not marker_file.exists():
            marker_file.publish_text(source_generation)
        elif marker_file.read_text() != source_generation:
            raise SourceRebuiltError(
                f"{source.name} had a full refresh, so {self.name} needs one too"
            )

    def stored_properties(self) -> dict[str, str]:
        self._refresh()
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name}").collect())

    def check_reset_allowed(self) -> None:
        if (
            self.exists()
            and self.stored_properties().get(RESET_ALLOWED_PROPERTY) == "false"
        ):
            raise ResetNotAllowedError(
                f"{self.name} was left untouched: its property {RESET_ALLOWED_PROPERTY} is false"
            )

    def reset(self) -> None:
        """Discard the data and checkpoints so that the next run rebuilds the table, possibly with a new schema."""
        self.check_reset_allowed()
        if self.exists():
            self._begin_generation(
                self.draft(), replace(self.definition(), provisional=True)
            )


class BatchTable(Table):
    """An append-only table with idempotent writes for `foreachBatch`, which may replay a batch.

    Each batch is written to a staging directory and then renamed to a directory named after its batch
    ID. The commit is atomic for readers, and a replayed batch is skipped because its directory exists.
    """

    read_options = {"recursiveFileLookup": "true"}

    def batch_folder(self, batch_id: int) -> Location:
        return self.data / f"batch-{batch_id}"

    def holds(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.holds(batch_id):
            staging_dir = self.draft()
            df.write.parquet(staging_dir.path)
            staging_dir.move_to(self.batch_folder(batch_id))

    def adopt(self, source_dir: Location, batch_id: int) -> None:
        """Move a directory of Parquet files into the table as a batch. A missing directory is an empty batch."""
        if not self.holds(batch_id):
            source_dir.make_folder().move_to(self.batch_folder(batch_id))


class PartitionedTable(Table):
    """A table with partitions tracked in the catalog, for batch jobs that append to a few partitions at a time."""

    def _create(self, definition: TableDefinition, data_dir: Location) -> None:
        super()._create(definition, data_dir)
        if data_dir.child_names():
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def insert(self, df: DataFrame) -> None:
        """Append `df` to its partitions as new files. Rebalancing splits large partitions and coalesces small ones."""
        self.declare(df.schema)
        self.with_partitions_last(df).hint(
            "rebalance", *self.partition_by
        ).write.insertInto(self.catalog_name)
