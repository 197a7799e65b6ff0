"""Test helpers for comparing results and building small inputs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.statements import build_job_sql
from millrace.sources.transport import Response, Transport
from millrace.storage.location import Location


def create_df(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def local_path(location: Location) -> Path:
    return Path(location.path.removeprefix("file:"))


def delete_last_commit(checkpoint: Location) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = local_path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_change_message(
    machine_id,
    ts_ms,
    value=None,
    *,
    sensor_id=1,
    op="u",
    lsn=None,
    table="tags",
    **image,
) -> str:
    """Build a CDC message as a JSON string."""
    row = {
        "sinMachID": machine_id,
        "sinAnalogID": sensor_id,
        "reaLastWriteValue": value,
        **image,
    }
    log_position = lsn or f"{ts_ms or 0:012d}"
    source = {
        "db": "plant",
        "schema": "dbo",
        "table": table,
        "change_lsn": log_position,
        "commit_lsn": log_position,
    }
    images = {"before": row} if op == "d" else {"after": row}
    return json.dumps(
        {
            "payload": {
                **images,
                "op": op,
                "source": {**source, "event_serial_no": 1},
                "ts_ms": ts_ms,
            }
        }
    )


def make_logging_transport(bodies_by_url: dict[str, str], log_path: Path) -> Transport:
    """Create a fake transport that serves `bodies_by_url` and logs each requested URL to `log_path`."""
    log_path.touch()

    class LoggingTransport(Transport):
        def send(self, request, attempt, timeout_seconds):
            with log_path.open("a") as log_file:
                log_file.write(f"{request.url}\n")
            return (
                Response(200, [bodies_by_url[request.url].encode()])
                if request.url in bodies_by_url
                else Response(404)
            )

    return LoggingTransport()


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_struct(column.type):
        return [value and tuple(value.items()) for value in column.to_pylist()]
    return column.to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*map(_to_comparable_values, table.columns)))


def fetch_sql_rows(duckdb_conn, job_name: str) -> list[dict]:
    return duckdb_conn.sql(build_job_sql(job_name)).to_arrow_table().to_pylist()


def assert_matches_sql(
    result: pa.Table,
    duckdb_conn,
    job_name: str,
    ignored_columns: Sequence[str] = (),
    summed: str | None = None,
):
    """Assert that column names, types and rows match the job's SQL result, excluding `ignored_columns`.

    The double column named by `summed` is compared with a floating-point tolerance.
    """
    actual, expected = (
        result.drop_columns(list(ignored_columns)),
        duckdb_conn.sql(build_job_sql(job_name)).to_arrow_table(),
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    if summed:
        actual_sums, expected_sums = (
            dict(zip(_to_tuples(table.drop_columns(summed)), table[summed].to_numpy()))
            for table in (actual, expected)
        )
        assert actual_sums == pytest.approx(expected_sums, rel=1e-12, nan_ok=True)
        actual, expected = actual.drop_columns(summed), expected.drop_columns(summed)
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    assert (
        list(actual_rows - expected_rows)[:3]
        == list(expected_rows - actual_rows)[:3]
        == []
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run `action` and return the number of shuffle bytes its jobs write."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
