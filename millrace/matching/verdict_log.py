"""Persists the verdict of every verifier call, so that only calls with invalid replies need to be retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.matching.resolution import with_documents
from millrace.matching.verifiers import Verifier, validate_replies
from millrace.operators.merge_rules import KeepLatest
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Warehouse

_REQUEST_COLUMNS = ("call_id", "record_id", "entity_id", "shown_id", "shown_score")


class VerdictLog(KeyedTable):
    """One row per `call_id` with its latest `reply`, `status` and `verdict`, and the attempt count `n_asks`.

    Run numbers must increase. Repeating a completed run makes no verifier calls.
    """

    def __init__(self, warehouse: Warehouse, name: str, **options):
        super().__init__(
            warehouse, name, KeepLatest(["call_id"], ["n_asks"]), **options
        )

    def _store(self, replies: DataFrame, run_no: int) -> None:
        self.merge(
            validate_replies(replies.select(*_REQUEST_COLUMNS, "n_asks", "reply")),
            batch_id=run_no,
        )

    def load(self, calls: DataFrame, run_no: int) -> None:
        """Validate logged calls and upsert them as first attempts."""
        self._store(calls.withColumn("n_asks", F.lit(1)), run_no)

    def ask_again(
        self, records: DataFrame, entities: DataFrame, verifier: Verifier, run_no: int
    ) -> None:
        """Retry calls that have no valid verdict, skipping those whose record or entity no longer exists."""
        failed = (
            self.read()
            .filter("status <> 'valid'")
            .selectExpr(*_REQUEST_COLUMNS, "n_asks + 1 AS n_asks")
        )
        original_inputs = {
            "document_id": F.col("shown_id"),
            "similarity_score": F.col("shown_score"),
        }
        self._store(
            verifier(
                with_documents(failed, records, entities).withColumns(original_inputs)
            ),
            run_no,
        )
