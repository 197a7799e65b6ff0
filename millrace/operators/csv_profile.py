"""Type inference and column profiling for CSV files, to help choose keys and rules.

Both read every cell once and shuffle only one row per column and task. `folder` is an expression over
`file_path` that groups related files.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.csv_cells import compatible_type_mask, narrowest_type
from millrace.functions.sql_text import quote_name
from millrace.sources.csv_lines import CsvLines

MAX_COLUMNS = 20_000

_COLUMN_KEY = ["folder", "column_name"]
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _aggregate_by_column(
    csv: CsvLines, folder: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each column's `cell` values (null if empty or missing). Columns with no data lines are included."""
    cells = (
        csv.rows(folder=folder)
        .select(
            "folder", "cells", F.posexplode("header").alias("position", "column_name")
        )
        .withColumn("cell", F.expr("nullif(get(cells, position), '')"))
    )
    columns = (
        csv.headers()
        .select(
            folder.alias("folder"),
            "file_path",
            F.posexplode("header").alias("position", "column_name"),
        )
        .groupBy(*_COLUMN_KEY)
        .agg(F.min(F.struct("file_path", "position")).alias("first_seen"))
    )
    summary = cells.groupBy(*_COLUMN_KEY).agg(
        F.count("cell").alias("n_values"), *aggregates
    )
    return columns.join(summary, _COLUMN_KEY, "left").fillna(0)


def infer_types(csv: CsvLines, folder: Column) -> DataFrame:
    """Infer the narrowest `data_type` that fits all `n_values` non-empty cells, per folder and column."""
    columns = _aggregate_by_column(
        csv, folder, F.expr(f"bit_and({compatible_type_mask('cell')}) AS fitting")
    )
    return columns.selectExpr(
        *_COLUMN_KEY,
        f"{narrowest_type('fitting')} AS data_type",
        "n_values",
        "first_seen",
    )


def collect_columns(columns: DataFrame, max_columns: int) -> list[Row]:
    """Collect a table of column names. Raise above `max_columns`, as each headerless file can add spurious names."""
    rows = columns.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"the files name more than {max_columns} columns; check their headers or raise max_columns"
        )
    return rows


def _to_ddl(columns) -> str:
    ordered = sorted(columns, key=lambda column: column.first_seen)
    return ", ".join(
        f"{quote_name(column.column_name)} {column.data_type}" for column in ordered
    )


def ddl_by_folder(
    inferred_types: DataFrame, max_columns: int = MAX_COLUMNS
) -> dict[str, str]:
    """Return the schema DDL for each folder in the result of `infer_types`."""
    by_folder = defaultdict(list)
    for column in collect_columns(inferred_types, max_columns):
        by_folder[column.folder].append(column)
    return {folder: _to_ddl(columns) for folder, columns in by_folder.items()}


def infer_schema(csv: CsvLines, max_columns: int = MAX_COLUMNS) -> StructType:
    """Infer a single valid table schema across all files.

    Table column names are case-insensitive, so for `Depth` and `DEPTH` the spelling with the most values is kept
    and the other is rescued on load.
    """
    inferred_types = collect_columns(infer_types(csv, F.lit("")), max_columns)
    by_value_count = sorted(
        inferred_types, key=lambda column: (column.n_values, column.column_name)
    )
    columns = {
        column.column_name.lower(): column
        for column in by_value_count
        if column.column_name
    }
    return StructType.fromDDL(_to_ddl(columns.values())) if columns else StructType()


def profile_columns(csv: CsvLines, folder: Column) -> DataFrame:
    """Compute the value count, missing count, maximum length and approximate distinct count per folder and column."""
    columns = _aggregate_by_column(
        csv,
        folder,
        F.expr("count_if(position = 0) AS n_lines_begun"),
        F.max(F.length("cell")).alias("max_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cell", _SKETCH_BITS)).alias(
            "n_distinct"
        ),
    )
    n_missing = F.sum("n_lines_begun").over(Window.partitionBy("folder")) - F.col(
        "n_values"
    )
    return columns.select(
        *_COLUMN_KEY,
        "n_values",
        n_missing.alias("n_missing"),
        "max_length",
        "n_distinct",
    )
