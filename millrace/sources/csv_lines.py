"""Reader for CSV files with differing headers.

Spark's CSV reader uses one header for a whole folder and maps fields by position, so a file with
reordered columns silently swaps values. This module reads files as lines of text, in any number of
splits, and joins each line to its own file's header. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.csv_cells import split_line
from millrace.functions.once import pushdown_barrier
from millrace.operators.joins import lookup
from millrace.operators.sizing import is_broadcastable, repartition_evenly
from millrace.session import prepare_session
from millrace.storage.scratch import materialize, materialize_with_metrics
from millrace.storage.tables import FILE_STREAM_OPTIONS

_LINE_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_block_start AS _split",
    "value AS line_text",
)
_MIN_LINES_TO_REPARTITION = 20_000
_ASSERT_SPLITS_UNCHANGED_SQL = """assert_true(
    _counter BETWEEN _first AND _first + _n_lines - 1, 'the files were split anew after their headers were read'
) IS NULL"""


def parent_folder(file_path: Column | str) -> Column:
    """Return the part of a path before its last slash."""
    return F.regexp_extract(file_path, "(?s)^(.*)/", 1)


def is_in_folder(folder: str) -> Column:
    """Check whether `file_path` is directly in `folder`, using a predicate that supports Parquet data skipping."""
    return F.col("file_path").startswith(f"{folder}/") & (
        F.locate("/", "file_path", len(folder) + 2) == 0
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the line number (`first_no`) and text (`first_line`) of each file's first line."""
    if not is_broadcastable(lines):
        # Prefilter by line number so the aggregation does not have to sort the text of every line.
        min_line_numbers = lines.groupBy("file_path").agg(
            F.min("line_no").alias("first_no")
        )
        lines = lines.filter(
            F.col("line_no") <= min_line_numbers.agg(F.max("first_no")).scalar()
        )
    return lines.groupBy("file_path").agg(
        F.min("line_no").alias("first_no"),
        F.min_by("line_text", "line_no").alias("first_line"),
    )


def _parse_header(line_column: str, separator: str) -> Column:
    """Parse a header line into column names, replacing any repeat of a name with `_c<index>`."""
    names_expr = split_line(line_column, separator)
    return F.expr(
        f"transform({names_expr}, (name, i) -> IF(array_position({names_expr}, name) > i, name, concat('_c', i)))"
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of each new file under `folder` once. Pass each micro-batch to `CsvLines.from_batch`."""
    reader = spark.readStream.options(recursiveFileLookup=True, **FILE_STREAM_OPTIONS)
    return reader.text(folder).selectExpr(*_LINE_COLUMNS)


@dataclass(frozen=True)
class CsvLines:
    """Raw CSV `lines` and their header metadata, `pieces`, which has one row per file or split."""

    lines: DataFrame
    pieces: DataFrame
    piece_key: Sequence[str]
    separator: str

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        separator: str = ",",
        column_names: Sequence[str] | None = None,
    ) -> CsvLines:
        """Read all files under `folder` recursively. If `column_names` is given, the files are treated as headerless.

        One scan reads the headers, then `rows` rescans the files and fails if a config change has altered the splits.
        """
        lines = (
            prepare_session(spark)
            .read.text(folder, recursiveFileLookup=True)
            .selectExpr(*_LINE_COLUMNS)
        )
        return cls.from_batch(lines, separator, column_names)

    @classmethod
    def from_batch(
        cls,
        batch: DataFrame,
        separator: str = ",",
        column_names: Sequence[str] | None = None,
    ) -> CsvLines:
        """Build from a micro-batch of `stream_lines`, whose splits are stable across repeated reads."""
        return cls._from_splits(
            batch.withColumn("_counter", F.monotonically_increasing_id()),
            separator,
            column_names,
        )

    @classmethod
    def _from_splits(
        cls, lines: DataFrame, separator: str, column_names: Sequence[str] | None
    ) -> CsvLines:
        """Compute each split's header and line number offset. Relies on `_counter` being consecutive within a split."""
        splits = lines.groupBy("file_path", "_split").agg(
            F.min("_counter").alias("first"),
            F.count("*").alias("n_lines"),
            F.min_by(
                F.when(F.col("_split") == 0, F.col("line_text")), "_counter"
            ).alias("first_line"),
        )
        file_window = Window.partitionBy("file_path").orderBy("_split")
        split_metadata = splits.withColumn(
            "first_line", F.first("first_line").over(file_window)
        ).select(
            "file_path",
            "_split",
            F.col("first").alias("_first"),
            F.col("n_lines").alias("_n_lines"),
            (
                F.lit(list(column_names))
                if column_names
                else _parse_header("first_line", separator)
            ).alias("header"),
            F.when((F.col("_split") == 0) & (not column_names), F.col("first")).alias(
                "_header_at"
            ),
            (
                F.sum("n_lines").over(file_window)
                - F.col("n_lines")
                - F.col("first")
                + 1
            ).alias("_shift"),
        )
        split_metadata, line_counts = materialize_with_metrics(
            split_metadata,
            "csv_pieces",
            most=F.max("_n_lines"),
            total=F.sum("_n_lines"),
        )
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        if line_counts["total"] and line_counts["most"] > max(
            line_counts["total"] / parallelism, _MIN_LINES_TO_REPARTITION
        ):
            # Repartition so that an oversized split, such as a compressed file, does not cause a straggler task.
            lines = repartition_evenly(lines, "_counter")
        return cls(lines, split_metadata, ["file_path", "_split"], separator)

    @classmethod
    def from_table(
        cls, table: DataFrame, lines: DataFrame | None = None, separator: str = ","
    ) -> CsvLines:
        """Build from a table of `file_path`, `line_no` and `line_text`. `lines` may be a stream over that table."""
        file_metadata = get_first_lines(table).select(
            "file_path",
            _parse_header("first_line", separator).alias("header"),
            F.col("first_no").alias("_header_at"),
            F.lit(0).alias("_shift"),
        )
        numbered_lines = (table if lines is None else lines).withColumnRenamed(
            "line_no", "_counter"
        )
        return cls(
            numbered_lines,
            materialize(file_metadata, "csv_pieces"),
            ["file_path"],
            separator,
        )

    def in_folder(self, folder: str) -> CsvLines:
        """Filter to the files directly in `folder`."""
        folder_filter = is_in_folder(folder)
        return CsvLines(
            self.lines.filter(folder_filter),
            self.pieces.filter(folder_filter),
            self.piece_key,
            self.separator,
        )

    def headers(self) -> DataFrame:
        """Return the `file_path` and `header` of every file, including header-only files."""
        return self.pieces.filter("_header_at IS NOT NULL").select(
            "file_path", "header"
        )

    def rows(self, **per_file_columns: Column) -> DataFrame:
        """Return one row per data line with `file_path`, `line_no`, `line_text`, `header` and `cells`.

        The `per_file_columns`, which may reference `file_path` and `header`, are computed once per file.
        """
        lines = self.lines.filter("line_text <> ''")
        metadata = self.pieces.withColumns(per_file_columns)
        if "_split" in self.piece_key:
            lines = lookup(lines, metadata, self.piece_key, ["_counter"]).filter(
                _ASSERT_SPLITS_UNCHANGED_SQL
            )
        else:
            lines = lookup(lines, metadata, self.piece_key, ["_counter"], "inner")
        return (
            lines.filter("NOT _counter <=> _header_at")
            .withColumn("line_no", F.col("_counter") + F.col("_shift"))
            .withColumn(
                "cells",
                pushdown_barrier(F.expr(split_line("line_text", self.separator))),
            )
            .drop("_split", "_counter", "_header_at", "_shift", "_first", "_n_lines")
        )
