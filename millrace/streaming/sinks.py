"""Start streaming writes to tables and await their termination.

By default a query processes all available data and stops, which suits scheduled jobs. With a trigger interval in
`every`, such as `"30 seconds"`, it keeps running. Either way it resumes from the checkpoint stored with its table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.storage.keyed import KeyedTable
from millrace.storage.location import Location
from millrace.storage.scratch import scratch_scope
from millrace.storage.tables import Table


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: Location, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_append(
    stream_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append to a table using Spark's file sink, whose commit log provides exactly-once semantics."""
    stream_df = table.with_partitions_last(stream_df)
    table.declare(stream_df.schema)
    writer = _build_stream_writer(stream_df, table.progress(), every).partitionBy(
        *table.partition_by
    )
    return writer.format("parquet").toTable(table.catalog_name)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_id)` for each micro-batch. The last batch may be replayed after a restart."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return (
        _build_stream_writer(stream_df, checkpoint, every)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )


def start_merge(
    stream_df: DataFrame,
    table: KeyedTable,
    feed: str = "main",
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a keyed table. There is no watermark, so late data is never dropped."""
    table.declare(stream_df.schema)
    return start_foreach_batch(
        stream_df, table.progress(feed), partial(table.merge, feed=feed), every
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
