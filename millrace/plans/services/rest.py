"""Jobs that call the recorded REST APIs and transform their responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import responses
from millrace.operators.downloads import download_files
from millrace.operators.fetch import distinct_urls, enrich_with_responses
from millrace.operators.json_leaves import flatten_json
from millrace.operators.merge_rules import KeepLatest
from millrace.sources.archive import Archive
from millrace.sources.rest import read_url_table
from millrace.sources.transport import RecordedTransport, RetryPolicy
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.response_tables import (
    EnrichedRequests,
    PagedResults,
    ProductDetails,
    ResponseCache,
)
from millrace.streaming.sinks import await_queries, start_merge

# Product detail URL templates, in fallback order.
DETAIL_URL_PATTERNS = (
    "https://pantry.example/api/v2/product/CODE.json",
    "https://pantry.example/api/v1/product/CODE.json",
    "https://pantry.example/api/v0/product/CODE.json",
    "https://petfood.example/api/v3/product/CODE.json",
)


def _load_requests_and_transport(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedTransport]:
    archive = Archive(spark, data_dir)
    return archive.table("api_requests"), RecordedTransport(
        archive.scan("api_endpoints")
    )


def _get_successful_responses(endpoints: DataFrame) -> DataFrame:
    return endpoints.filter("status_code = 200").select("url", "body")


def _store_responses(spark: SparkSession, data_dir: str) -> Table:
    requests, transport = _load_requests_and_transport(spark, data_dir)
    table = Table(
        Warehouse.scratch(spark, "api"),
        "parallel_api_calls",
        comment="Each request with its response",
    )
    table.replace(
        enrich_with_responses(requests, ["request_id"], transport).select(
            "request_id", "url", "response"
        )
    )
    return table


def api_source_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested URLs through the `api` data source into the table `api_raw`."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    table = Table(
        Warehouse.scratch(spark, "api"),
        "api_raw",
        comment="One response per listed URL",
    )
    return table.replace(read_url_table(requests, "request_id", transport))


def api_enrich_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every request with its response body, or null if the call fails."""
    return _store_responses(spark, data_dir).read()


def api_saved_response_filter(
    spark: SparkSession,
    data_dir: str,
    url: str = "https://catalog.example/api/families/all",
) -> DataFrame:
    """Read saved responses from the catalog without refetching, and write those for `url` to a separate table."""
    response_table = _store_responses(spark, data_dir)
    url_responses = spark.read.table(response_table.catalog_name).filter(
        F.col("url") == url
    )
    return Table(
        response_table.warehouse, "selected_responses", comment=f"Responses of {url}"
    ).replace(url_responses)


def api_fetch_outcomes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each request's outcome and attempt count. With `strict`, a failed call fails the job instead."""
    requests, transport = _load_requests_and_transport(spark, data_dir)

    def replace_body_with_size(df: DataFrame) -> DataFrame:
        size_expr = "IF(outcome = 'ok', bigint(coalesce(octet_length(response), 0)), NULL) AS n_bytes"
        return df.selectExpr("* EXCEPT (response)", size_expr)

    enriched = enrich_with_responses(
        requests,
        ["request_id"],
        transport,
        RetryPolicy(strict=strict),
        replace_body_with_size,
    )
    return enriched.select("request_id", "outcome", "tries", "status", "n_bytes")


def api_refetch_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every URL, then refetch only the failed ones with a higher retry limit and update their rows."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    cache = ResponseCache(Warehouse.scratch(spark, "api"), "responses", transport)
    cache.fetch_new(requests, run_no=1, policy=RetryPolicy(tries=3))
    cache.fetch_failed(run_no=2, policy=RetryPolicy(tries=6))
    return cache.read().select("url", "n_runs", "fetched_in_run", "response")


def api_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming requests with the raw response body and the product code and title parsed from it."""
    _, transport = _load_requests_and_transport(spark, data_dir)
    requests = Archive(spark, data_dir).stream("api_requests")
    table = EnrichedRequests(Warehouse.scratch(spark, "api"), "enriched_requests")
    await_queries(
        table.follow(
            requests, ["request_id"], transport, derive=responses.with_product_names
        )
    )
    return table.read().selectExpr(
        "request_id",
        "requested_at",
        "outcome = 'ok' AS fetched",
        "is_json IS TRUE AS is_json",
        "code",
        "title",
    )


def api_follow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate from every requested URL via `next` links, write each page once and summarize each pagination chain."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    pages = PagedResults(Warehouse.scratch(spark, "api"), "pages")
    start_urls = distinct_urls(requests)
    pages.crawl(start_urls, transport)
    return pages.chains(start_urls)


def api_search_to_products(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = DETAIL_URL_PATTERNS
) -> DataFrame:
    """Crawl all search pages, fetch each listed product's details using the URL `patterns`, and write a typed table."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "api")
    pages = PagedResults(warehouse, "pages")
    details = ProductDetails(warehouse, "product_responses")
    pages.crawl(distinct_urls(requests), transport)
    code_counts = materialize(responses.count_result_codes(pages.read()), "hits")
    details.look_up(code_counts, patterns, transport)
    return Table(warehouse, "products").replace(
        code_counts.join(details.outcomes().drop("n_ingredients"), "code")
    )


def land_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requests that have a file name into a landing folder, and return the manifest."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "api")
    return Table(warehouse, "download_manifest").replace(
        download_files(requests, warehouse.root / "landing", transport)
    )


def api_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of responses and upsert the latest version of each product into a typed table."""
    table = KeyedTable(
        Warehouse.scratch(spark, "api"),
        "products",
        KeepLatest(["code"], ["modified", "url"]),
    )
    await_queries(
        start_merge(
            responses.extract_products(
                _get_successful_responses(
                    Archive(spark, data_dir).stream("api_endpoints")
                )
            ),
            table,
        )
    )
    return table.read()


def api_json_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten response bodies of unknown schema into one row per leaf value, with its JSON path."""
    return flatten_json(
        _get_successful_responses(Archive(spark, data_dir).table("api_endpoints"))
    ).drop("pattern")


def api_body_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in each host's responses, with their types and frequencies."""
    return responses.profile_response_schemas(
        _get_successful_responses(Archive(spark, data_dir).table("api_endpoints"))
    )


def api_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode listing responses, which have dynamic JSON keys, into rows of families and variants."""
    return responses.explode_listings(
        _get_successful_responses(Archive(spark, data_dir).table("api_endpoints"))
    )
