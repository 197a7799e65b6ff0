"""Tables of REST responses, loaded incrementally across batches or runs without repeating completed requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.chains import follow_chains
from millrace.operators.fetch import (
    distinct_urls,
    enrich_with_responses,
    fetch_response_bodies,
)
from millrace.operators.joins import prefilter_for_join
from millrace.operators.merge_rules import KeepLatest
from millrace.operators.responses import (
    extract_products,
    with_page_links,
    with_product_flag,
)
from millrace.sources.transport import RetryPolicy, Transport
from millrace.storage.keyed import KeyedTable
from millrace.storage.location import Location
from millrace.storage.scratch import materialize
from millrace.storage.tables import BatchTable
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import start_foreach_batch


class EnrichedRequests(BatchTable):
    """Streamed requests enriched with their responses, each written exactly once."""

    def follow(
        self,
        requests_df: DataFrame,
        id_columns: Sequence[str],
        transport: Transport,
        policy: RetryPolicy = RetryPolicy(),
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        every: str | None = None,
    ) -> StreamingQuery:
        """Append each batch's `enrich_with_responses` output. Replaying a committed batch sends no requests."""

        def fetch_and_append(batch_df: DataFrame, batch_id: int) -> None:
            if not self.holds(batch_id):
                self.append(
                    enrich_with_responses(
                        batch_df, id_columns, transport, policy, derive
                    ),
                    batch_id,
                )

        empty_responses_df = derive(
            fetch_response_bodies(
                self.spark.sql("SELECT '' AS url LIMIT 0"), transport, policy
            )
        )
        self.declare(
            StructType([*requests_df.schema, *empty_responses_df.drop("url").schema])
        )
        return start_foreach_batch(
            requests_df, self.progress(), fetch_and_append, every
        )


class ResponseCache(KeyedTable):
    """A response cache keyed by URL and loaded in numbered runs. Each run fetches only new or failed URLs."""

    def __init__(
        self, warehouse: Warehouse, name: str, transport: Transport, **options
    ):
        super().__init__(warehouse, name, KeepLatest(["url"]), **options)
        self.transport = transport

    def _fetch(self, urls_df: DataFrame, run_no: int, policy: RetryPolicy) -> None:
        responses_df = fetch_response_bodies(
            urls_df, self.transport, policy
        ).selectExpr(
            "url",
            "n_runs + 1 AS n_runs",
            f"IF(outcome = 'ok', {int(run_no)}, NULL) AS fetched_in_run",
            "response",
            "outcome",
            "status",
        )
        self.merge(responses_df, batch_id=run_no, one_per_key=True)

    def fetch_new(
        self, requests_df: DataFrame, run_no: int, policy: RetryPolicy = RetryPolicy()
    ) -> None:
        urls_df = distinct_urls(requests_df)
        if not self.is_empty():
            urls_df = urls_df.join(self.stored_rows(), "url", "left_anti")
        self._fetch(urls_df.withColumn("n_runs", F.lit(0)), run_no, policy)

    def fetch_failed(self, run_no: int, policy: RetryPolicy = RetryPolicy()) -> None:
        self._fetch(
            self.read().filter("fetched_in_run IS NULL").select("url", "n_runs"),
            run_no,
            policy,
        )


class PagedResults(BatchTable):
    """Paginated responses crawled from start URLs via `next` links. Each page is fetched and stored once.

    All pagination chains advance one page per batch. A URL that returns no valid page is stored with a null body so it
    is not fetched again. A later crawl fetches only new start URLs and links left pending by an interrupted crawl.
    """

    def crawl(
        self,
        start_urls_df: DataFrame,
        transport: Transport,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        def fetch_pages(urls_df: DataFrame) -> DataFrame:
            pages_df = with_page_links(
                fetch_response_bodies(urls_df, transport, policy)
            )
            return pages_df.withColumn(
                "response", F.expr("IF(n_results IS NULL, NULL, response)")
            )

        pending_df = start_urls_df.select("url")
        self.declare(fetch_pages(pending_df).schema)
        n_batches = len(self.data.child_names())
        if n_batches:
            pending_df = pending_df.union(self._links(self.data).select("next_url"))
        for batch_id in count(n_batches):
            pending_df = pending_df.dropna().distinct()
            if batch_id:
                pending_df = pending_df.join(
                    prefilter_for_join(self._links(self.data), pending_df, ["url"]),
                    "url",
                    "left_anti",
                )
            observation = Observation()
            self.append(
                fetch_pages(pending_df).observe(
                    observation, F.expr("count(next_url) AS n_links")
                ),
                batch_id,
            )
            if not observation.get["n_links"]:
                return
            pending_df = self._links(self.batch_folder(batch_id)).selectExpr(
                "next_url AS url"
            )

    def _links(self, data_dir: Location) -> DataFrame:
        return (
            self.spark.read.schema("url string, next_url string")
            .options(**self.read_options)
            .parquet(data_dir.path)
        )

    def chains(self, start_urls_df: DataFrame) -> DataFrame:
        """Return the page count, result count, last URL and stop reason for each start URL with a valid page."""
        pages_df = self.read().filter("n_results IS NOT NULL")
        links_df = pages_df.selectExpr(
            "url AS node", "next_url AS next", "n_results AS weight"
        )
        chains_df = follow_chains(links_df).toDF(
            "start_url", "n_pages", "n_results", "last_url", "stop_reason"
        )
        return chains_df.join(
            start_urls_df.selectExpr("url AS start_url"), "start_url", "left_semi"
        )


class ProductDetails(BatchTable):
    """Responses from product code lookups against a sequence of fallback URL templates, one batch per template."""

    def look_up(
        self,
        codes_df: DataFrame,
        url_templates: Sequence[str],
        transport: Transport,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        """Try each URL template in order, substituting `code` for `CODE`, until a response contains a product.

        Each code is looked up at most once per template, even across repeated calls.
        """
        distinct_codes_df = materialize(
            codes_df.select(F.col("code").alias("asked_code")).distinct(), "codes"
        )
        for template_no, template in enumerate(url_templates, 1):
            requests_df = distinct_codes_df
            if n_batches := len(self.data.child_names()):
                requests_df = requests_df.join(
                    self.read().filter(f"is_product OR asked_no = {template_no}"),
                    "asked_code",
                    "left_anti",
                )
            requests_df = requests_df.withColumns(
                {
                    "asked_no": F.lit(template_no),
                    "url": F.replace(F.lit(template), F.lit("CODE"), "asked_code"),
                }
            )
            responses_df = with_product_flag(
                fetch_response_bodies(requests_df, transport, policy)
            )
            self.declare(responses_df.schema)
            self.append(responses_df, n_batches)

    def outcomes(self) -> DataFrame:
        """Return each code's number of URLs tried (`n_asked`) and its `extract_products` columns, null if not found."""
        responses_df = self.read()
        products_df = extract_products(
            responses_df.filter("is_product").withColumnRenamed("response", "body"),
            keep=["asked_code"],
        )
        attempts_df = responses_df.groupBy("asked_code").agg(
            F.max("asked_no").alias("n_asked")
        )
        return attempts_df.join(
            products_df.drop("code"), "asked_code", "left"
        ).withColumnRenamed("asked_code", "code")
