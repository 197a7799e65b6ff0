"""Build one environment's spec tables from an onboarding file that defines flows for all environments.

The schemas, expressions and rules that a flow references are copied into its specs, so later edits to
those files take effect only when the flow is onboarded again.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.flows.specs import MAX_SPECS_PER_RUN
from millrace.storage.location import Location
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse

_RULES_KEY = "expect_or_drop"


class InvalidFlowsError(ValueError):
    """The onboarding file failed validation and no specs were written. The message lists all errors."""


def _read_layers(file: Location, env: str) -> DataFrame:
    """Return one row per flow and layer configured for `env`, with environment suffixes resolved."""
    if not re.fullmatch(r"\w+", env):
        raise ValueError(f"{env!r} is not an environment name")
    flow_schema = f"""
        data_flow_id string, data_flow_group string, source_system string, source_format string,
        source_details map<string, string>,
        bronze_database_{env} string, bronze_table string, bronze_reader_options map<string, string>,
        bronze_data_quality_expectations_json_{env} string,
        silver_database_{env} string, silver_table string, silver_transformation_json_{env} string,
        silver_data_quality_expectations_json_{env} string, silver_cluster_by array<string>"""
    flows_df = file.spark.read.json(
        file.path, flow_schema, multiLine=True, mode="FAILFAST"
    )
    unpivot_expr = f"""stack(2,
        'bronze', bronze_database_{env}, bronze_table, source_details['source_path_{env}'],
            source_details['source_schema_path'], bronze_data_quality_expectations_json_{env},
        'silver', silver_database_{env}, silver_table, concat(bronze_database_{env}, '.', bronze_table),
            silver_transformation_json_{env}, silver_data_quality_expectations_json_{env}
        ) AS (layer, database, `table`, source, columns_file, rules_file)"""
    return (
        flows_df.selectExpr("*", unpivot_expr)
        .replace("", None)
        .filter("database IS NOT NULL")
    )


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def _is_valid_rule_set(text: str) -> bool:
    """Check that all actions are supported, so rules under a misspelled or unknown one are not silently ignored."""
    actions = _try_parse_json(text)
    return isinstance(actions, dict) and actions.keys() <= {_RULES_KEY}


def _read_referenced_files(
    layers_df: DataFrame, config_root: Location, max_specs: int
) -> dict[str, str]:
    """Validate the flows and return the contents of each file they reference, keyed by path."""
    required_fields = [
        "data_flow_id",
        "data_flow_group",
        "source_format",
        "table",
        "source",
    ]
    rows = (
        layers_df.select("layer", *required_fields, "columns_file", "rules_file")
        .limit(max_specs + 1)
        .collect()
    )
    if len(rows) > max_specs:
        raise InvalidFlowsError(
            f"more than {max_specs} specs in one file; split it or raise max_specs"
        )
    spec_counts = Counter((row.data_flow_id, row.layer) for row in rows)
    errors = [
        f"flow {flow_id} has more than one {layer} layer"
        for (flow_id, layer), n in spec_counts.items()
        if n > 1
    ]
    contents = {}
    for row in rows:
        error_prefix = f"flow {row.data_flow_id}, {row.layer}"
        errors += [
            f"{error_prefix}: no {name}"
            for name in required_fields
            if row[name] is None
        ]
        for path in {row.columns_file, row.rules_file} - {None} - contents.keys():
            if (file := config_root.resolve(path)).exists():
                contents[path] = file.read_text()
            else:
                errors.append(f"{error_prefix}: file {path} does not exist")
        if row.rules_file in contents and not _is_valid_rule_set(
            contents[row.rules_file]
        ):
            errors.append(
                f"{error_prefix}: {row.rules_file} must be a JSON object with no other key than {_RULES_KEY}"
            )
        if (
            row.layer == "silver"
            and row.columns_file in contents
            and not isinstance(_try_parse_json(contents[row.columns_file]), list)
        ):
            errors.append(f"{error_prefix}: {row.columns_file} must be a JSON array")
    if errors:
        raise InvalidFlowsError("; ".join(errors))
    return contents


def build_specs(
    file: Location,
    config_root: Location,
    env: str,
    version: str,
    author: str,
    max_specs: int = MAX_SPECS_PER_RUN,
) -> dict[str, DataFrame]:
    """Build a spec DataFrame for each layer. Relative paths in `file` are resolved against `config_root`."""
    layers_df = _read_layers(file, env)
    contents = F.from_json(
        F.lit(json.dumps(_read_referenced_files(layers_df, config_root, max_specs))),
        "map<string, string>",
    )

    def parse_json_file(path_column: str, schema: str):
        return F.from_json(
            F.try_element_at(contents, path_column), schema, {"mode": "FAILFAST"}
        )

    rules = parse_json_file("rules_file", f"{_RULES_KEY} map<string, string>")[
        _RULES_KEY
    ]
    transformations = parse_json_file(
        "columns_file", "array<struct<target_table: string, select_exp: array<string>>>"
    )
    transformation = F.get(
        F.filter(
            transformations, lambda entry: entry["target_table"] == F.col("table")
        ),
        0,
    )
    common_columns = [
        "layer",
        "data_flow_id",
        "data_flow_group",
        "source",
        F.concat_ws(".", "database", "table").alias("target"),
        F.coalesce(rules, F.create_map()).alias("rules"),
        F.lit(version).alias("version"),
        F.lit(author).alias("author"),
    ]
    return {
        "bronze": layers_df.filter("layer = 'bronze'").select(
            *common_columns,
            "source_system",
            "source_format",
            F.col("bronze_reader_options").alias("reader_options"),
            F.nullif(F.try_element_at(contents, "columns_file"), F.lit("")).alias(
                "schema_ddl"
            ),
        ),
        "silver": layers_df.filter("layer = 'silver'").select(
            *common_columns,
            transformation["select_exp"].alias("select_exp"),
            F.col("silver_cluster_by").alias("cluster_by"),
        ),
    }


class SpecTables:
    """The bronze and silver spec tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        bronze: str = "bronze_specs",
        silver: str = "silver_specs",
        max_specs: int = MAX_SPECS_PER_RUN,
    ):
        self.spark = warehouse.spark
        self.max_specs = max_specs
        self.tables = {
            "bronze": Table(warehouse, bronze, comment="How each flow loads its files"),
            "silver": Table(
                warehouse, silver, comment="How each flow refines its bronze table"
            ),
        }

    def __getitem__(self, layer: str) -> Table:
        return self.tables[layer]

    def onboard(
        self,
        config_root: str | Location,
        file: str,
        env: str,
        version: str,
        author: str,
        overwrite: bool = True,
    ) -> None:
        """Write the specs in `file`. If `overwrite` is false, upsert by flow id and preserve other flows' specs."""
        self.store(self.build(config_root, file, env, version, author), overwrite)

    def build(
        self,
        config_root: str | Location,
        file: str,
        env: str,
        version: str,
        author: str,
    ) -> dict[str, DataFrame]:
        """Return the validated specs in `file` by layer, without writing them."""
        config_root = Location(self.spark, config_root)
        return build_specs(
            config_root.resolve(file), config_root, env, version, author, self.max_specs
        )

    def store(self, spec_dfs: Mapping[str, DataFrame], overwrite: bool = True) -> None:
        for layer, specs_df in spec_dfs.items():
            table = self.tables[layer]
            if not overwrite and table.exists():
                specs_df = specs_df.unionByName(
                    table.read().join(specs_df, "data_flow_id", "left_anti")
                )
            table.replace(specs_df)
