"""The `api` data source, which sends a GET and returns a `(url, content, partition)` row for each URL in a list.

    register_api_source(spark, HttpTransport())
    spark.read.format("api").option("urls", "https://a.example/x, https://b.example/y").load()

`urls` is a comma-separated list, or a JSON array if the URLs contain commas. `partition` is the URL's
index in the list. Use `read_url_table` to read from a table when the list is too long for an option.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from millrace.operators.fetch import CALLS_PER_BATCH, clean_url
from millrace.operators.ordered import with_row_index
from millrace.sources.transport import CONTEXT_COL, Request, RetryPolicy, Transport
from millrace.storage.location import resolve_worker_filesystem
from millrace.storage.scratch import materialize, new_scratch_folder

FORMAT = "api"
_COLUMNS = ("url", "content", "partition")
_DEFAULT_MAX_PARTITIONS = 1024
# Limit task size, because a retried task repeats all of its requests.
_MAX_CALLS_PER_TASK = 20_000


def create_requests_df(
    spark: SparkSession, requests: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create the input DataFrame for `enrich_with_responses` or `download_files`.

    Each record has a `url` and an optional `file_name`, and is assigned a zero-based `request_id`.
    """
    schema = pa.schema(
        {"request_id": pa.int64(), "url": pa.string(), "file_name": pa.string()}
    )
    rows = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def split_url_list(text: str) -> list[str]:
    """Parse a comma-separated list or JSON array into trimmed, non-empty URLs."""
    entries = json.loads(text) if text.lstrip().startswith("[") else text.split(",")
    return [url for entry in entries if entry and (url := entry.strip())]


class _ApiReader(DataSourceReader):
    def __init__(self, options, transport: Transport, policy: RetryPolicy):
        if ("urls" in options) == ("path" in options):
            raise ValueError(
                f"the {FORMAT} source needs either the option urls or the path of a stored list"
            )
        self.options = options
        self.transport = transport
        self.policy = policy

    def partitions(self) -> list[InputPartition]:
        """Return one partition per Parquet file in `path`, or one per URL in `urls` up to `maxPartitions`."""
        if "path" in self.options:
            filesystem, folder = resolve_worker_filesystem(self.options["path"])
            splits = [
                file.path
                for file in filesystem.get_file_info(FileSelector(folder))
                if file.extension == "parquet"
            ]
        else:
            entries = [
                {"url": url, "position": i}
                for i, url in enumerate(split_url_list(self.options["urls"]))
            ]
            n_tasks = min(
                len(entries),
                int(self.options.get("maxPartitions", _DEFAULT_MAX_PARTITIONS)),
            )
            splits = [entries[task::n_tasks] for task in range(n_tasks)]
        return [InputPartition(split) for split in splits or [[]]]

    def _batches(self, split: str | list[dict]) -> Iterator[list[dict]]:
        if isinstance(split, list):
            yield from (
                split[start : start + CALLS_PER_BATCH]
                for start in range(0, len(split), CALLS_PER_BATCH)
            )
        else:
            with pq.ParquetFile(
                split, filesystem=resolve_worker_filesystem(self.options["path"])[0]
            ) as file:
                yield from (
                    batch.to_pylist() for batch in file.iter_batches(CALLS_PER_BATCH)
                )

    def _fetch(self, entry: dict) -> dict:
        result = self.transport.call(
            Request(entry["url"], context=entry.get(CONTEXT_COL)), self.policy
        )
        return dict(zip(_COLUMNS, (entry["url"], result.value, str(entry["position"]))))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string()) for name in _COLUMNS])
        for entries in self._batches(partition.value):
            yield pa.RecordBatch.from_pylist(
                self.transport.map(self._fetch, entries), schema
            )


def register_api_source(
    spark: SparkSession, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> None:
    """Register the data source so that `spark.read.format("api")` sends requests through `transport`."""

    class ApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return ", ".join(f"`{name}` string" for name in _COLUMNS)

        def reader(self, schema) -> DataSourceReader:
            return _ApiReader(self.options, transport, policy)

    spark.dataSource.register(ApiSource)


def read_url_table(
    requests_df: DataFrame,
    order_by: str,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch each `url` in a table of any size via the `api` source, indexed by the unique column `order_by`."""
    spark = requests_df.sparkSession
    urls_df = materialize(
        requests_df.select(order_by, clean_url().alias("url")).filter(
            "url IS NOT NULL"
        ),
        "urls",
    )
    url_list_dir = new_scratch_folder(spark, "url_list")
    entries_df = transport.prepare(
        with_row_index(urls_df, [order_by], "position").drop(order_by)
    )
    entries_df.write.option("maxRecordsPerFile", _MAX_CALLS_PER_TASK).parquet(
        url_list_dir.path
    )
    register_api_source(spark, transport, policy)
    return spark.read.format(FORMAT).load(url_list_dir.uri)
