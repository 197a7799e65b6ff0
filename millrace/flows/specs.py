"""Spec table records, each holding the configuration needed to run one layer of one flow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each spec starts a streaming query, so by default selecting more than this is treated as an error.
MAX_SPECS_PER_RUN = 10_000


@dataclass(frozen=True)
class Spec:
    layer: str
    data_flow_id: str
    data_flow_group: str
    source: str
    target: str
    rules: Mapping[str, str]
    version: str
    author: str


@dataclass(frozen=True)
class BronzeSpec(Spec):
    """Configuration for ingesting the `source` directory into the `target` table."""

    source_system: str | None
    source_format: str
    reader_options: Mapping[str, str] | None
    schema_ddl: str | None


@dataclass(frozen=True)
class SilverSpec(Spec):
    """Configuration for transforming the bronze `source` table into the `target` table."""

    select_exp: Sequence[str] | None
    cluster_by: Sequence[str] | None


SPEC_TYPES = {"bronze": BronzeSpec, "silver": SilverSpec}


@dataclass(frozen=True)
class CsvOptions:
    """The reader options of a bronze spec."""

    separator: str
    has_header: bool
    rescue_into: str

    @classmethod
    def of(cls, spec: BronzeSpec) -> CsvOptions:
        """Names ignore case and may carry a namespace, as in `files.format`. An unknown option is an error."""
        raw_options = {
            name.rpartition(".")[2].lower(): value
            for name, value in (spec.reader_options or {}).items()
        }
        file_format = raw_options.pop("format", spec.source_format).lower()
        options = cls(
            separator=raw_options.pop("sep", raw_options.pop("delimiter", ",")),
            has_header=raw_options.pop("header", "true").lower() == "true",
            rescue_into=raw_options.pop("rescueddatacolumn", "_rescued_data"),
        )
        if file_format != "csv":
            raise ValueError(
                f"flow {spec.data_flow_id}: cannot read format {file_format!r}"
            )
        if raw_options:
            raise ValueError(
                f"flow {spec.data_flow_id}: unknown reader options {sorted(raw_options)}"
            )
        if not options.has_header and not spec.schema_ddl:
            raise ValueError(
                f"flow {spec.data_flow_id}: files without a header need a schema"
            )
        return options


def select_specs(
    spec_table: DataFrame,
    layer: str | None,
    group: str | None = None,
    flow_ids: Sequence[str] | None = None,
    max_specs: int = MAX_SPECS_PER_RUN,
) -> list[Spec]:
    """Collect the specs from the spec table for `layer`, optionally filtered by `group` and `flow_ids`."""
    if layer not in SPEC_TYPES:
        raise ValueError(f"layer must be one of {sorted(SPEC_TYPES)}, not {layer!r}")
    if group is not None:
        spec_table = spec_table.filter(F.col("data_flow_group") == group)
    if flow_ids is not None:
        spec_table = spec_table.filter(F.col("data_flow_id").isin(list(flow_ids)))
    rows = spec_table.limit(max_specs + 1).collect()
    if len(rows) > max_specs:
        raise ValueError(
            f"more than {max_specs} specs were selected; run them by group or raise max_specs"
        )
    if any(row.layer != layer for row in rows):
        raise ValueError(f"this is not the spec table of layer {layer}")
    return sorted(
        (SPEC_TYPES[layer](**row.asDict()) for row in rows),
        key=lambda spec: spec.data_flow_id,
    )


def describe_specs(bronze_specs: DataFrame, silver_specs: DataFrame) -> DataFrame:
    """Union both spec tables into human-readable string columns for review and comparison."""
    sorted_rules = "transform(sort_array(map_entries(rules)), rule -> concat(rule.key, ': ', rule.value))"
    return bronze_specs.unionByName(silver_specs, allowMissingColumns=True).selectExpr(
        "layer",
        "data_flow_id",
        "data_flow_group",
        "source",
        "target",
        "schema_ddl",
        "nullif(array_join(select_exp, '; '), '') AS select_exp",
        f"nullif(array_join({sorted_rules}, '; '), '') AS rules",
        "nullif(array_join(cluster_by, ','), '') AS cluster_by",
        "version",
        "author",
    )
