"""Fetch the URLs in a DataFrame from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.joins import lookup
from millrace.sources.transport import (
    CONTEXT_COL,
    Request,
    RetryPolicy,
    Transport,
    body_text,
)
from millrace.storage.scratch import materialize

# Keep output batches small because response bodies can be arbitrarily large.
CALLS_PER_BATCH = 256


def fetch_distinct_calls(
    requests_df: DataFrame,
    transport: Transport,
    policy: RetryPolicy,
    value_field_ddl: str,
    read_body: Callable[[dict, Iterable[bytes] | None], object],
) -> DataFrame:
    """GET the `url` of every distinct row in `requests_df` and add `outcome`, `tries`, `status` and a value column.

    The value column, declared by `value_field_ddl`, holds `read_body(row, chunks)` for a successful response.
    Every evaluation of the result resends the requests, so materialize it before reusing it.
    """
    response_schema = StructType.fromDDL(
        f"outcome string, tries int, status int, {value_field_ddl}"
    )
    response_types = to_arrow_schema(response_schema).types
    input_columns = requests_df.columns
    output_columns = [*input_columns, *response_schema.names]

    def fetch_row(row: dict):
        return transport.call(
            Request(row["url"], context=row.get(CONTEXT_COL)),
            policy,
            lambda chunks: read_body(row, chunks),
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CALLS_PER_BATCH):
                request_batch = batch.slice(start, CALLS_PER_BATCH)
                results = transport.map(fetch_row, request_batch.to_pylist())
                response_arrays = [
                    pa.array(values, data_type)
                    for values, data_type in zip(zip(*results), response_types)
                ]
                yield pa.record_batch(
                    [*request_batch.select(input_columns).columns, *response_arrays],
                    names=output_columns,
                )

    return transport.prepare(requests_df).mapInArrow(
        fetch_partition,
        StructType([*requests_df.schema.toNullable(), *response_schema]),
    )


def clean_url(url_col: str = "url") -> Column:
    """Trim surrounding spaces from the URL, returning null if the result is empty."""
    return F.nullif(F.trim(url_col), F.lit(""))


def distinct_urls(requests_df: DataFrame) -> DataFrame:
    return (
        requests_df.select(clean_url().alias("url")).where("url IS NOT NULL").distinct()
    )


def fetch_response_bodies(
    urls_df: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Run `fetch_distinct_calls`, returning each raw body in the `response` column."""
    return fetch_distinct_calls(
        urls_df,
        transport,
        policy,
        "response string",
        lambda row, chunks: body_text(chunks),
    )


def enrich_with_responses(
    requests_df: DataFrame,
    id_columns: Sequence[str],
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `outcome`, `tries`, `status` and `response` for the `url` of every request.

    Each distinct URL is fetched once and the responses are materialized, so using the result sends no further
    requests. `transform` may add or drop response columns, and is also evaluated once per URL.
    """
    responses_df = transform(
        fetch_response_bodies(distinct_urls(requests_df), transport, policy)
    ).withColumnRenamed("url", "_url")
    enriched_df = lookup(
        requests_df.withColumn("_url", clean_url()),
        materialize(responses_df, "answers"),
        ["_url"],
        id_columns,
    )
    missing_url_defaults = {"outcome": "no_url", "tries": 0}
    return enriched_df.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in missing_url_defaults.items()
            if name in responses_df.columns
        }
    ).drop("_url")
