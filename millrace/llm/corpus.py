"""Corpus readers, and the text handling and word splitting shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType, StructType

from millrace.operators.sizing import repartition_if_underutilized
from millrace.session import get_parallelism

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_underutilized(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def estimate_num_partitions(spark: SparkSession, n_bytes: int, group_bytes: int) -> int:
    """Estimate the partition count for `n_bytes` of data, with the cluster's parallelism as a lower bound.

    The target partition size is the larger of the session's advisory size and `group_bytes`.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        advisory_size
    )
    return max(get_parallelism(spark), n_bytes // max(advisory_bytes, group_bytes))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def with_text(
    document: Column, schema: StructType, text: Column, changed: Column
) -> Column:
    """Replace `text` in the `document` struct. Recompute an integer `n_chars` field, if any, where `changed` is true."""
    document = document.withField("text", text)
    if "n_chars" in schema.names and isinstance(
        schema["n_chars"].dataType, IntegralType
    ):
        return document.withField(
            "n_chars", F.when(changed, F.length(text)).otherwise(document["n_chars"])
        )
    return document


def apply_text_udf(
    func: Callable[[bytes], object], return_type: DataType, text: Column | str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text using an Arrow UDF. Null is treated as an empty string."""
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(to_utf8(text))
