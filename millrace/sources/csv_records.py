"""Parallel reader for multiline CSV files that splits them like any text file.

Spark reads a multiline CSV file in one task, because a split may begin inside a quoted field. In RFC 4180, however, a
line starts inside quotes if and only if an odd number of quotes precedes it. That count is a prefix sum over the splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.csv_cells import split_line
from millrace.functions.once import pushdown_barrier
from millrace.session import prepare_session
from millrace.storage.scratch import materialize

# Use RFC 4180 quoting to preserve surrounding whitespace, quotes and line breaks in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPLIT_KEYS = ["file_path", "split"]
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_QUOTE_PATTERN}"|[^",]*+),)*+{_UNCLOSED_QUOTE_PATTERN}\z'
)


def read_plainly(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """Read with Spark's built-in CSV reader, which can split a file only if `line_breaks` is false."""
    return spark.read.options(
        multiLine=line_breaks, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    ).csv(path)


def _with_prior_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add `turns_before`, the count of preceding lines in the file that open or close a multiline field (`turn` = 1)."""

    def exclusive_prefix_sum(partition_columns: list[str], order_column: str) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("turn").over(window))

    split_totals = lines.groupBy(*_SPLIT_KEYS).agg(F.sum("turn").alias("turn"))
    split_offsets = split_totals.select(
        *_SPLIT_KEYS, exclusive_prefix_sum(["file_path"], "split").alias("base")
    )
    return lines.join(split_offsets, _SPLIT_KEYS).withColumn(
        "turns_before", F.col("base") + exclusive_prefix_sum(_SPLIT_KEYS, "counter")
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into records with `cells` and `is_header`. Only the lines of multiline records are aggregated."""
    is_first_in_split = (
        F.row_number().over(Window.partitionBy(*_SPLIT_KEYS).orderBy("counter")) == 1
    )
    lines = _with_prior_quote_toggles(lines).withColumn(
        "is_header", (F.col("split") == 0) & is_first_in_split
    )
    is_single_line = F.expr("turn = 0 AND turns_before % 2 = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "counter", "text")))
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file_path", F.expr("turns_before DIV 2"))
        .agg(
            F.array_join(sorted_lines["text"], "\n").alias("text"),
            F.max("is_header").alias("is_header"),
        )
    )
    records = (
        lines.filter(is_single_line)
        .select("text", "is_header")
        .union(multiline_records.select("text", "is_header"))
    )
    records = records.withColumn(
        "text", pushdown_barrier(F.regexp_replace("text", r"\r\z", ""))
    ).filter("text <> '' OR is_header")
    return records.select(F.expr(split_line("text")).alias("cells"), "is_header")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path`, which must share a header, as string columns. Empty fields become null.

    A record whose field count differs from the header's raises an error. Files with a stray quote in an unquoted field,
    or without a simple header on their first line, fall back to Spark's built-in reader, which uses one task per file.
    """
    raw_lines = prepare_session(spark).read.text(path, lineSep="\n")
    lines = raw_lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS counter",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS turn""",
    )
    opening_quote_lines = _with_prior_quote_toggles(lines.filter("turn = 1")).filter(
        "turns_before % 2 = 0"
    )
    if not opening_quote_lines.filter(
        ~F.col("text").rlike(_ENDS_IN_UNCLOSED_QUOTE_PATTERN)
    ).isEmpty():
        return materialize(read_plainly(spark, path, line_breaks=True), "csv_records")
    records = materialize(_parse_records(lines), "csv_records")
    headers = [
        row.cells for row in records.filter("is_header").distinct().limit(2).collect()
    ]
    if len(headers) != 1 or len({name.lower() for name in headers[0] if name}) < len(
        headers[0]
    ):
        return materialize(read_plainly(spark, path, line_breaks=True), "csv_records")
    (column_names,) = headers
    field_count_check = F.assert_true(
        F.size("cells") == len(column_names),
        f"a record in {path} does not have {len(column_names)} cells",
    )
    columns = (
        F.nullif(F.get("cells", index), F.lit("")).alias(name)
        for index, name in enumerate(column_names)
    )
    return records.filter(~F.col("is_header") & field_count_check.isNull()).select(
        *columns
    )
