"""Parse JSON response bodies into rows. `responses_df` has the columns `url` and `body`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.csv_cells import try_cast_cell
from millrace.functions.json_values import (
    array_at,
    integer_at,
    number_at,
    object_at,
    parse_document,
    string_at,
)
from millrace.functions.once import pushdown_barrier
from millrace.operators.joins import lookup
from millrace.operators.json_leaves import flatten_json
from millrace.storage.scratch import materialize


def profile_response_schemas(responses_df: DataFrame) -> DataFrame:
    """Count occurrences of each JSON path pattern and value type per host. URLs must be distinct."""
    host = F.lower(F.regexp_extract("url", "://([^/?]*)", 1)).alias("host")
    pattern_counts_df = (
        flatten_json(responses_df)
        .groupBy("url", "pattern", "kind")
        .count()
        .groupBy(host, "pattern", "kind")
        .agg(F.sum("count").alias("n_values"), F.count("*").alias("n_bodies"))
    )
    host_counts_df = responses_df.groupBy(host).agg(F.count("*").alias("n_host_bodies"))
    return lookup(
        materialize(pattern_counts_df, "shapes"),
        materialize(host_counts_df, "hosts"),
        ["host"],
        ["pattern"],
        "inner",
    )


def _with_document(df: DataFrame, body_col: str = "body") -> DataFrame:
    return df.withColumn("document", pushdown_barrier(parse_document(body_col)))


def explode_listings(responses_df: DataFrame) -> DataFrame:
    """Explode `families` into one row per family and variant. A family with no variants gets one row at position 0."""
    return (
        _with_document(responses_df)
        .select(
            "url",
            F.explode(object_at("document", "$.families")).alias("family", "variants"),
        )
        .select(
            "url",
            "family",
            F.posexplode_outer(array_at("variants")).alias("index", "element"),
        )
        .select(
            "url",
            "family",
            F.expr("coalesce(index + 1, 0) AS position"),
            string_at("element").alias("variant"),
        )
    )


def _is_product() -> Column:
    return (
        string_at("document", "$.code").isNotNull()
        & object_at("document", "$.product").isNotNull()
    )


def with_product_flag(answers: DataFrame) -> DataFrame:
    """Add an `is_product` flag indicating whether `extract_products` would accept the body in `response`."""
    return (
        _with_document(answers, "response")
        .withColumn("is_product", _is_product())
        .drop("document")
    )


def extract_products(responses_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract typed fields from responses that have a `code` and a `product`. Values of the wrong type become null."""
    energy_path = "$.product.nutrients.energy"
    return (
        _with_document(responses_df)
        .filter(_is_product())
        .withColumn("energy_text", string_at("document", energy_path))
        .select(
            string_at("document", "$.code").alias("code"),
            "url",
            integer_at("document", "$.product.modified").alias("modified"),
            string_at("document", "$.product.title").alias("title"),
            string_at("document", "$.product.brand").alias("brand"),
            F.coalesce(
                number_at("document", energy_path),
                F.expr(try_cast_cell("energy_text", "double")),
            ).alias("energy"),
            F.array_size(array_at("document", "$.product.ingredients")).alias(
                "n_ingredients"
            ),
            *keep,
        )
    )


def count_result_codes(pages_df: DataFrame) -> DataFrame:
    """Count the occurrences (`n_hits`) of each `code` across the result pages in the `response` column."""
    hits_df = _with_document(pages_df, "response").select(
        F.explode(array_at("document", "$.results")).alias("hit")
    )
    codes_df = hits_df.select(string_at("hit", "$.code").alias("code")).dropna()
    return codes_df.groupBy("code").agg(F.count("*").alias("n_hits"))


def with_product_names(answers: DataFrame) -> DataFrame:
    """Parse the `response` column and add `is_json` along with the product's `code` and `title`."""
    return _with_document(answers, "response").select(
        *answers.columns,
        F.col("document").isNotNull().alias("is_json"),
        string_at("document", "$.code").alias("code"),
        string_at("document", "$.product.title").alias("title"),
    )


def with_page_links(
    answers: DataFrame, results_path: str = "$.results", next_path: str = "$.next"
) -> DataFrame:
    """Add the pagination columns `n_results` and `next_url`. Both are null if `response` is not a results page."""
    return (
        _with_document(answers, "response")
        .withColumn("n_results", F.array_size(array_at("document", results_path)))
        .withColumn(
            "next_url",
            F.when(F.col("n_results").isNotNull(), string_at("document", next_path)),
        )
        .drop("document")
    )
