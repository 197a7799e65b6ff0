"""Jobs that infer schemas for, load and profile the recorded CSV landing folders."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql_text import quote_name, quote_text
from millrace.operators import csv_binding, csv_profile
from millrace.operators.downloads import sanitize_file_name
from millrace.operators.joins import lookup
from millrace.sources.archive import Archive
from millrace.sources.csv_lines import CsvLines, parent_folder, is_in_folder
from millrace.sources.replay import write_csv_files, recorded_path
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.evolving_csv import RESCUED_DATA_COL, EvolvingCsvTable
from millrace.streaming.flood_zones import LINE_ORDER, LatestObjects, ZoneSummary
from millrace.streaming.sinks import await_queries

FLOOD = "incoming/flood"
PANELS = "incoming/panels"
GAUGES = "incoming/gauges"
SCHEMA_FILES = {FLOOD: "config/ddl/flood.ddl", PANELS: "config/ddl/panels.ddl"}


def _load_pinned_schemas(archive: Archive) -> dict[str, StructType]:
    ddl_by_path = dict(
        archive.scan("config_files")
        .filter(F.col("file_path").isin(*SCHEMA_FILES.values()))
        .collect()
    )
    return {
        folder: StructType.fromDDL(ddl_by_path[path])
        for folder, path in SCHEMA_FILES.items()
    }


def _land_csv_files(
    archive: Archive, warehouse: Warehouse, folder: str | None = None
) -> CsvLines:
    landing_dir = warehouse.root / "landing"
    write_csv_files(
        archive.scan("landing_lines"), landing_dir, [folder] if folder else None
    )
    return CsvLines.from_folder(archive.spark, landing_dir.path)


def _check_pinned_folders(
    archive: Archive, check: Callable[[CsvLines, StructType], DataFrame]
) -> DataFrame:
    csv = archive.csv_lines()
    return reduce(
        DataFrame.union,
        (
            check(csv.in_folder(f), schema)
            for f, schema in _load_pinned_schemas(archive).items()
        ),
    )


def _stream_flood_rows(archive: Archive) -> DataFrame:
    csv = CsvLines.from_table(
        archive.scan("landing_lines").filter(is_in_folder(FLOOD)),
        archive.stream("landing_lines"),
    )
    return csv_binding.apply_schema(
        csv.in_folder(FLOOD), _load_pinned_schemas(archive)[FLOOD], keep=LINE_ORDER
    )


def csv_infer_and_pin_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every landing folder and write one schema file per folder for later loads."""
    warehouse = Warehouse.scratch(spark, "csv")
    csv = _land_csv_files(Archive(spark, data_dir), warehouse)
    column_types_df = csv_profile.infer_types(
        csv, parent_folder(recorded_path("file_path"))
    )
    inferred_df = Table(warehouse, "inferred_columns").replace(column_types_df)
    for folder, ddl in csv_profile.ddl_by_folder(inferred_df).items():
        (warehouse.root / "schemas" / sanitize_file_name(f"{folder}.ddl")).write_text(
            ddl
        )
    return inferred_df.drop("first_seen")


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the river gauge files into a table, inferring the schema from all of their values."""
    warehouse = Warehouse.scratch(spark, "csv")
    csv = _land_csv_files(Archive(spark, data_dir), warehouse, GAUGES)
    schema = csv_profile.infer_schema(csv)
    if not schema:
        raise LookupError(f"there is no file in {GAUGES} to infer the columns from")
    return Table(warehouse, "gauge_readings").replace(
        csv_binding.apply_schema(csv, schema)
    )


def csv_pinned_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the map panel files with their pinned schema, so malformed values become null instead of changing types."""
    archive = Archive(spark, data_dir)
    csv = _land_csv_files(archive, Warehouse.scratch(spark, "csv"), PANELS)
    return csv_binding.apply_schema(
        csv, _load_pinned_schemas(archive)[PANELS]
    ).withColumnRenamed("Panel Type", "panel_type")


def _summarize_columns(rows: DataFrame, run_no: int) -> DataFrame:
    def build_stats_expr(name: str) -> str:
        column = quote_name(name)
        return f"""struct({run_no} AS run_no, {quote_text(name)} AS column_name, count(*) AS n_rows,
            count({column}) AS n_values, min({column}) AS min_value, max({column}) AS max_value)"""

    summary_df = rows.selectExpr(
        f"inline(array({', '.join(map(build_stats_expr, rows.columns))}))"
    )
    return materialize(
        summary_df.filter(F.col("column_name") != RESCUED_DATA_COL), "column_summary"
    )


def csv_evolving_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest flood files, then the rest, with schema evolution, and summarize the columns after each run."""
    warehouse = Warehouse.scratch(spark, "csv")
    landing_dir = warehouse.root / "landing"
    lines_df = (
        Archive(spark, data_dir).scan("landing_lines").filter(is_in_folder(FLOOD))
    )
    arrivals_df = materialize(
        lines_df.groupBy("file_path").agg(F.min("landed_at").alias("arrived_at")),
        "arrivals",
    )
    lines_df = lookup(lines_df, arrivals_df, ["file_path"], spread_by=["line_no"])
    (earliest_micros,) = arrivals_df.agg(F.min(F.unix_micros("arrived_at"))).first()
    arrival_run_no = F.when(
        F.unix_micros("arrived_at") == F.lit(earliest_micros), 1
    ).otherwise(2)
    summary_dfs = []
    for run_no in (1, 2):
        write_csv_files(lines_df.filter(arrival_run_no == run_no), landing_dir)
        table = EvolvingCsvTable(warehouse, "flood_bronze")
        await_queries(table.follow(landing_dir.path))
        summary_dfs.append(_summarize_columns(table.read(), run_no))
    return reduce(DataFrame.union, summary_dfs)


def csv_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that do not match their folder's schema, with file, line and reason, so the source can be fixed."""
    return _check_pinned_folders(Archive(spark, data_dir), csv_binding.rescued_cells)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and reordered columns per file, and lines with the wrong number of fields."""
    return _check_pinned_folders(Archive(spark, data_dir), csv_binding.header_drift)


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, length and cardinality, to help choose keys, rules and clustering columns."""
    return csv_profile.profile_columns(
        Archive(spark, data_dir).csv_lines(), parent_folder("file_path")
    )


def flood_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flood rows into a table with the most recently delivered row per object."""
    latest_objects = LatestObjects(Warehouse.scratch(spark, "flood"), "flood_latest")
    await_queries(latest_objects.follow(_stream_flood_rows(Archive(spark, data_dir))))
    return latest_objects.read()


def flood_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain object, hazard and area aggregates per study and zone as flood rows are updated."""
    warehouse = Warehouse.scratch(spark, "flood")
    summary = ZoneSummary(
        warehouse, "zone_summary", LatestObjects(warehouse, "flood_latest")
    )
    await_queries(summary.follow(_stream_flood_rows(Archive(spark, data_dir))))
    return summary.read()
