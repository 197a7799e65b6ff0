"""Apply a fixed schema to CSV cells by header name, preserving non-conforming values as rescued data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.csv_cells import try_cast_cell
from millrace.functions.sql_text import quote_name, quote_text
from millrace.sources.csv_lines import CsvLines


def _column_names_array(schema: StructType) -> str:
    return f"array({', '.join(map(quote_text, schema.names))})"


def _cell_at(index: int) -> str:
    return f"get(_in_order, {index})"


def _rescued_cells(schema: StructType) -> str:
    """Build SQL for a line's non-empty cells that fail to cast, have an unknown column or exceed the header width."""

    def build_entry(name: str, cause: str, value: str) -> str:
        return (
            f"struct({name} AS column_name, '{cause}' AS cause, {value} AS raw_value)"
        )

    failed_casts = {
        field.name: f"IF(_{i} IS NULL, {_cell_at(i)}, NULL)"
        for i, field in enumerate(schema)
        if field.dataType != StringType()
    }
    unknown = build_entry("other.name", "unknown_column", "get(cells, other.place)")
    surplus = build_entry("concat('_c', _width + i)", "surplus", "cell")
    candidates = [
        *(
            f"array({build_entry(quote_text(name), 'misfit', cell)})"
            for name, cell in failed_casts.items()
        ),
        f"transform(_unknown, other -> {unknown})",
        f"transform(slice(cells, _width + 1, size(cells)), (cell, i) -> {surplus})",
    ]
    # These cheap checks let most lines skip building the candidate array.
    checks = [
        "size(_unknown) > 0",
        "size(cells) > _width",
        *(f"{cell} IS NOT NULL" for cell in failed_casts.values()),
    ]
    return f"IF({' OR '.join(checks)}, filter(concat({', '.join(candidates)}), e -> e.raw_value <> ''), NULL)"


def _parse_lines(csv: CsvLines, schema: StructType) -> DataFrame:
    """Parse data lines into typed columns `_0`, `_1`, ... and collect non-conforming cells in `_rescued`."""
    names = _column_names_array(schema)
    indexed_header = (
        "transform(header, (name, place) -> struct(name AS name, place AS place))"
    )
    rows = csv.rows(
        _width=F.size("header"),
        _places=F.expr(
            f"transform({names}, name -> int(array_position(header, name)) - 1)"
        ),
        _unknown=F.expr(
            f"filter({indexed_header}, other -> NOT array_contains({names}, other.name))"
        ),
    )
    value_exprs = [
        f"{_cell_at(i) if field.dataType == StringType() else try_cast_cell(_cell_at(i), field.dataType.simpleString())} AS _{i}"
        for i, field in enumerate(schema)
    ]
    # Reordering the cells in one step keeps the generated code for wide tables small enough for the JIT compiler.
    ordered = rows.selectExpr(
        "*",
        "transform(_places, i -> IF(get(cells, i) = '', NULL, get(cells, i))) AS _in_order",
    )
    return ordered.selectExpr("*", *value_exprs).selectExpr(
        "*", f"{_rescued_cells(schema)} AS _rescued"
    )


def apply_schema(
    csv: CsvLines,
    schema: StructType,
    rescued_column: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row matching `schema` per data line. Empty, missing and uncastable cells become null.

    If given, `rescued_column` holds uncastable cells and cells outside the schema as a JSON object, or null if none.
    `keep` lists extra SQL expressions to select from the columns of `CsvLines.rows`, such as `line_no`.
    """
    columns = [f"_{i} AS {quote_name(field.name)}" for i, field in enumerate(schema)]
    if rescued_column:
        json_members = "transform(sort_array(_rescued), e -> btrim(to_json(map(e.column_name, e.raw_value)), '{}'))"
        json_object = f"IF(size(_rescued) > 0, concat('{{', array_join({json_members}, ','), '}}'), NULL)"
        columns.append(f"{json_object} AS {quote_name(rescued_column)}")
    return _parse_lines(csv, schema).selectExpr(*columns, *keep)


def rescued_cells(csv: CsvLines, schema: StructType) -> DataFrame:
    """Return one row per cell that `apply_schema` rescues, with its location and cause."""
    return (
        _parse_lines(csv, schema)
        .selectExpr("file_path", "line_no", "inline_outer(_rescued)")
        .filter("cause IS NOT NULL")
    )


def header_drift(csv: CsvLines, schema: StructType) -> DataFrame:
    """Report how each file's header differs from `schema` and how many lines have too few or too many cells."""
    line_counts = (
        csv.rows()
        .groupBy("file_path")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(size(cells) < size(header)) AS n_short"),
            F.expr("count_if(size(cells) > size(header)) AS n_long"),
        )
    )
    names = _column_names_array(schema)
    differences = csv.headers().selectExpr(
        "file_path",
        f"array_join(array_except({names}, header), ',') AS missing_columns",
        f"array_join(array_except(header, {names}), ',') AS extra_columns",
        f"array_intersect(header, {names}) <> array_intersect({names}, header) AS reordered",
    )
    return differences.join(line_counts, "file_path", "left").fillna(0)
