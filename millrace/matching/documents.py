"""Convert rows to documents with an `id`, an `attributes` struct of strings, and their `combined` text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.sources.csv_records import CSV_OPTIONS, read_plainly, read_records
from millrace.storage.scratch import materialize

SEPARATOR = " | "


def to_documents(
    df: DataFrame,
    id_column: Column | str,
    attributes: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build documents. `combined` joins the attributes in order, preserving case and whitespace, with nulls left empty."""
    string_columns = [
        df[quote_name(name)].cast("string").alias(name) for name in attributes
    ]
    combined = F.array_join(F.array(*string_columns), SEPARATOR, "")
    id_column = F.col(id_column) if isinstance(id_column, str) else id_column
    return df.select(
        id_column.alias("id"),
        F.struct(*string_columns).alias("attributes"),
        combined.alias("combined"),
        *keep,
    )


def metadata_json(attributes_column: str = "attributes") -> Column:
    """Serialize the attributes as a compact JSON object, including null fields."""
    return F.to_json(attributes_column, {"ignoreNullFields": "false"})


def validate_ids(documents: DataFrame, dataset_name: str) -> None:
    """Raise `ValueError` if any id is null or duplicated, since matches are reported by id."""
    invalid_row = (
        documents.groupBy("id").count().filter("id IS NULL OR count > 1").first()
    )
    if invalid_row:
        reason = (
            "have no valid id"
            if invalid_row.id is None
            else f"share the id {invalid_row.id}"
        )
        raise ValueError(f"{invalid_row['count']} {dataset_name} {reason}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV so that its values round-trip through `read_csv_documents`."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv_documents(
    spark: SparkSession,
    path: str,
    id_column: str | None,
    line_breaks: bool = True,
    id_type: str = "string",
) -> DataFrame:
    """Read CSV files with a common header as documents. Every column except the id becomes a string attribute.

    Ids are non-empty values cast to `id_type`. Without an `id_column`, ids are generated and the result is materialized
    to keep them stable. If the data has no multiline values, set `line_breaks=False` to avoid a shuffle.
    """
    df = (
        read_records(spark, path)
        if line_breaks
        else read_plainly(spark, path, line_breaks=False)
    )
    id_expr = (
        F.nullif(quote_name(id_column), F.lit("")).try_cast(id_type)
        if id_column
        else F.monotonically_increasing_id()
    )
    documents = to_documents(
        df, id_expr, [name for name in df.columns if name != id_column]
    )
    return documents if id_column else materialize(documents, "documents")
