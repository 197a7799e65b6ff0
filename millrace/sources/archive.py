"""Reader for a folder of Parquet tables containing recorded feeds, API responses and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.sizing import repartition_if_underutilized
from millrace.session import prepare_session
from millrace.sources.csv_lines import CsvLines
from millrace.storage.location import Location
from millrace.storage.tables import FILE_STREAM_OPTIONS

_BUSINESS_COLUMNS_DDL = (
    "name string, street string, city string, postcode string, phone string"
)

SCHEMAS = {
    "change_lines": "line_id bigint, file_name string, landed_at timestamp, sender string, line_text string",
    "broker_records": (
        "topic string, partition_no int, msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"
    ),
    "landing_lines": "file_path string, line_no bigint, landed_at timestamp, line_text string",
    "config_files": "file_path string, file_text string",
    "api_requests": "request_id bigint, url string, requested_at timestamp, file_name string",
    "api_endpoints": "url string, busy_calls int, status_code int, content_type string, body string",
    "resolved_entities": f"entity_id bigint, {_BUSINESS_COLUMNS_DDL}, added_at timestamp, embedding array<float>",
    "unresolved_records": f"record_id bigint, {_BUSINESS_COLUMNS_DDL}, received_at timestamp, embedding array<float>",
    "verifier_replies": (
        "call_id bigint, record_id bigint, entity_id bigint, asked_no int, shown_id string, shown_score double, "
        "reply string"
    ),
    "match_labels": "record_id bigint, entity_id bigint, is_match boolean, reviewer string",
}

# Repartition key for each table whose text is expensive to parse relative to its compressed size.
_REPARTITION_COLUMNS = {
    "change_lines": "line_id",
    "broker_records": "msg_offset",
    "landing_lines": "line_no",
    "api_endpoints": "url",
    "verifier_replies": "call_id",
}


class Archive:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = Location(spark, folder)

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read the table without repartitioning."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)

    def table(self, name: str) -> DataFrame:
        """Read the table, repartitioning if needed to parallelize text parsing."""
        return self._spread(self.scan(name), name)

    def pattern(self, name: str) -> str:
        """Return the table's path as a glob, since a file stream rejects a single file but accepts a matching glob."""
        return (self.folder / f"{{{name}.parquet}}").path

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **FILE_STREAM_OPTIONS
        )
        return self._spread(reader.parquet(self.pattern(name)), name)

    def csv_lines(self) -> CsvLines:
        """Read the recorded CSV files directly from the `landing_lines` table."""
        return CsvLines.from_table(
            self.scan("landing_lines"), self.table("landing_lines")
        )

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        if name not in _REPARTITION_COLUMNS:
            return df
        return repartition_if_underutilized(
            df, _REPARTITION_COLUMNS[name], n_bytes=self._location(name).size()
        )
