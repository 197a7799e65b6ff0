"""A bronze table that ingests CSV files from a landing directory, evolving its schema as new headers arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from millrace.operators.csv_binding import apply_schema
from millrace.operators.csv_profile import MAX_COLUMNS, collect_columns
from millrace.sources.csv_lines import CsvLines, stream_lines
from millrace.storage.scratch import materialize
from millrace.storage.tables import BatchTable
from millrace.streaming.sinks import start_foreach_batch

RESCUED_DATA_COL = "_rescued_data"

# Empty, reserved and duplicate header names become `_c<position>`, which is also their key in the rescued data.
_SANITIZED_HEADER_SQL = f"""transform(header, (name, i) ->
    IF(name IN ('', '{RESCUED_DATA_COL}') OR array_position(header, name) <= i, concat('_c', i), name))"""


def _texts(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


class EvolvingCsvTable(BatchTable):
    """A table with one string column per lowercased header name seen so far and one row per data line.

    Files are never reprocessed, so columns added later are null in existing rows. Values with no matching header,
    or with an empty or duplicate header name, are stored as JSON in `_rescued_data`.
    """

    def column_names(self) -> list[str]:
        """Return the columns derived from CSV headers, in the order they were first seen."""
        if not self.exists() or (definition := self.definition()).provisional:
            return []
        return definition.schema.names[:-1]

    def follow(
        self,
        landing_dir: str,
        separator: str = ",",
        every: str | None = None,
        max_columns: int = MAX_COLUMNS,
    ) -> StreamingQuery:
        """Ingest each file that arrives under `landing_dir` exactly once."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.holds(batch_id):
                return
            csv = CsvLines.from_batch(batch_df, separator)
            lowercased_df = csv.pieces.withColumn(
                "header", F.expr("transform(header, name -> lower(name))")
            )
            csv = replace(
                csv,
                pieces=materialize(
                    lowercased_df.withColumn("header", F.expr(_SANITIZED_HEADER_SQL)),
                    "csv_pieces",
                ),
            )
            positions_df = (
                csv.headers()
                .select(F.posexplode("header").alias("place", "name"))
                .filter("name <> '_c' || place")
            )
            header_fields = collect_columns(
                positions_df.groupBy("name").agg(F.min("place").alias("place")),
                max_columns,
            )
            batch_columns = (
                row.name
                for row in sorted(header_fields, key=lambda row: (row.place, row.name))
            )
            columns = list(dict.fromkeys([*self.column_names(), *batch_columns]))
            self.widen(_texts([*columns, RESCUED_DATA_COL]))
            self.append(apply_schema(csv, _texts(columns), RESCUED_DATA_COL), batch_id)

        self.declare(_texts([*self.column_names(), RESCUED_DATA_COL]))
        return start_foreach_batch(
            stream_lines(self.spark, landing_dir), self.progress(), process_batch, every
        )
