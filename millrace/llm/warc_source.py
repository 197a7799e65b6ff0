"""The `warc` data source, which reads and writes web archives with `spark.read` and `DataFrame.write`."""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.warc_records import encode_record, gzip_member, read_records
from millrace.storage.location import Location, resolve_worker_filesystem

# Standard WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in HEADER_COLUMNS),
        "content_length long",
        "file string",
    ]
    + ["headers map<string, string>", "payload binary"]
)

_FILTERABLE_COLUMNS = {(name,) for name in (*HEADER_COLUMNS, "content_length", "file")}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_BATCH_BYTES = 4 * 2**20


def _is_supported_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_supported_filter(condition.child)
    supported_types = (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    return (
        isinstance(condition, supported_types)
        and condition.attribute in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: api.Filter, row: Mapping) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None (unknown)."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 32 * 2**20))
        self.schema = to_arrow_schema(schema)
        self.takes_filters = options.get("pushFilters", "false").lower() == "true"
        self.conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.conditions = [
            condition
            for condition in filters
            if self.takes_filters and _is_supported_filter(condition)
        ]
        return [condition for condition in filters if condition not in self.conditions]

    def partitions(self) -> list[api.InputPartition]:
        """Pack whole files into partitions. WARC files are not splittable because they have no sync markers."""
        file_system, path = resolve_worker_filesystem(self.path)
        files = [file_system.get_file_info(path)]
        if files[0].type != FileType.File:
            listing = file_system.get_file_info(FileSelector(path, recursive=True))
            files = [
                file
                for file in listing
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        groups, n_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and n_bytes + file.size > self.partition_bytes:
                groups.append([])
                n_bytes = 0
            groups[-1].append(file.path)
            n_bytes += file.size
        return [api.InputPartition(group) for group in groups]

    def _rows(self, file: io.BufferedReader, path: str) -> Iterator[dict]:
        column_headers = [
            (column, header.lower()) for column, header in HEADER_COLUMNS.items()
        ]
        include_payload = "payload" in self.schema.names
        for record in read_records(file):
            row = {
                column: record.headers.get(header) for column, header in column_headers
            }
            row.update(
                content_length=int(record.headers["content-length"]),
                file=path,
                headers=record.headers,
            )
            if all(_evaluate_filter(condition, row) for condition in self.conditions):
                yield {
                    **row,
                    "payload": record.read_payload() if include_payload else b"",
                }

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = resolve_worker_filesystem(self.path)
        rows, n_bytes = [], 0
        for path in partition.value:
            try:
                with file_system.open_input_file(path) as file:
                    for row in self._rows(io.BufferedReader(file, 2**18), path):
                        rows.append(row)
                        n_bytes += len(row["payload"]) + 1024
                        if n_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, self.schema)
                            rows, n_bytes = [], 0
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes staged files that readers ignore. On commit, only files from accepted task attempts are renamed to archives."""

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", 128 * 2**20))
        self.level = int(options.get("compressionLevel", 1))

    def _encode(self, row: Mapping) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        reserved_names = {
            "content-length",
            *(header.lower() for header, value in headers.items() if value is not None),
        }
        headers.update(
            (name, value)
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        )
        record = encode_record(headers, row["block"] or b"")
        return gzip_member(record, self.level) if self.level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, directory = resolve_worker_filesystem(self.path)
        file_system.create_dir(directory)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        staged_paths = []
        for first_record in records:
            staged_paths.append(f"{directory}/part-{uuid.uuid4().hex}.draft")
            with file_system.open_output_stream(
                staged_paths[-1], buffer_size=2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _StagedFiles(staged_paths)

    def commit(self, messages: Sequence[_StagedFiles]) -> None:
        file_system, directory = resolve_worker_filesystem(self.path)
        file_system.create_dir(directory)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(
                staged_path,
                staged_path.removesuffix(".draft")
                + (".warc.gz" if self.level else ".warc"),
            )

    def abort(self, messages: Sequence[_StagedFiles | None]) -> None:
        file_system, _ = resolve_worker_filesystem(self.path)
        for staged_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            file_system.delete_file(staged_path)


class WarcDataSource(api.DataSource):
    """Reads the `.warc` and `.warc.gz` files at a path, one row per record, and appends archives to a directory.

    With the `pushFilters` option, which `read_warc` sets, filters on the header columns, `content_length` and `file`
    are evaluated against each record's headers, and payloads of non-matching records are skipped. A schema without
    `payload` skips all payloads. Missing headers are null, an empty directory yields no rows, and a corrupt archive
    raises an error that includes its path. `partitionBytes` sets the target partition size.

    Rows to write must have a `block` column and may have `headers` and any of the header columns. The writer rolls over
    to a new file after `fileBytes`, and a `compressionLevel` of 0 disables compression.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended to a folder")
        return WarcWriter(self.options)


def register_warc_source(spark: SparkSession) -> None:
    """Register `format("warc")` and enable filter pushdown for Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", schema: str = SCHEMA
) -> DataFrame:
    """Read the records at `path` that match `where` using `schema`, pushing header filters down to the reader.

    Spark 4.1 retains the filters last pushed into a loaded Python source and reuses them for other queries on the same
    DataFrame. As a workaround, a final always-true predicate blocks pushdown of any later filters.
    """
    register_warc_source(spark)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .option("pushFilters", True)
        .load(Location(spark, path).uri)
    )
    return records.where(where).where(F.spark_partition_id() >= 0)
