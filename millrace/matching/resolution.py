"""Entity resolution: embed documents, generate candidates, verify them and select the best verdict.

`records` and `entities` are document DataFrames. All model output is materialized before use,
so retries and additional consumers do not repeat the model calls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.vectors import is_valid_vector
from millrace.matching.documents import validate_ids, read_csv_documents
from millrace.matching.embedders import Embedder, hash_tokens
from millrace.matching.verifiers import (
    Verifier,
    attribute_agreement,
    select_best_verdicts,
    validate_replies,
)
from millrace.operators.exact_search import ExactSearchIndex, nearest
from millrace.operators.joins import lookup
from millrace.operators.similarity import keep_best
from millrace.operators.sizing import repartition_if_underutilized
from millrace.storage.scratch import materialize
from millrace.storage.tables import BatchTable, Table
from millrace.streaming.sinks import start_foreach_batch

Search = Callable[[DataFrame, DataFrame, int], DataFrame]

CANDIDATES_PER_RECORD = 3
_MATCH_COLUMNS_DDL = "`from` string, `to` string, rank int, similarity_score double, confidence_score double, reason string"


def embed(documents: DataFrame, embedder: Embedder) -> DataFrame:
    """Add embedding vectors to the documents and materialize the result."""
    return materialize(
        embedder(repartition_if_underutilized(documents, "id")), "embedded"
    )


def filter_searchable(documents: DataFrame) -> DataFrame:
    """Return the documents that have a valid vector."""
    return documents.filter(is_valid_vector("vector"))


def generate_candidates(
    records: DataFrame,
    entities: DataFrame,
    k: int = CANDIDATES_PER_RECORD,
    search: Search = nearest,
) -> DataFrame:
    """Return `record_id`, `rank`, `entity_id` and `similarity_score` of each embedded record's `k` nearest entities."""
    neighbours = search(filter_searchable(records), filter_searchable(entities), k)
    return neighbours.toDF("record_id", "rank", "entity_id", "similarity_score")


def update_candidates(
    existing: DataFrame,
    records: DataFrame,
    new_entities: DataFrame,
    k: int = CANDIDATES_PER_RECORD,
) -> DataFrame:
    """Update the existing candidates with `new_entities`, adding each candidate's `previous_rank`.

    An existing entity outside a record's top `k` cannot move into it, so only the new entities are searched.
    """
    all_candidates = existing.withColumn("previous_rank", F.col("rank")).unionByName(
        generate_candidates(records, new_entities, k), allowMissingColumns=True
    )
    return keep_best(all_candidates, k, "record_id", "entity_id")


def with_documents(
    pairs: DataFrame, records: DataFrame, entities: DataFrame
) -> DataFrame:
    """Add `record` and `entity` structs to materialized, distinct id pairs, dropping pairs that lack either."""
    id_pairs, field_aliases = pairs, {}
    # Join records last so that all pairs for a record are in one task and can be aggregated before the next shuffle.
    for side, documents in (("entity", entities), ("record", records)):
        # Build the structs after the joins so that unused fields, such as vectors, are pruned instead of shuffled.
        field_aliases[side] = {
            name: f"_{side}_{i}" for i, name in enumerate(documents.drop("id").columns)
        }
        aliased = documents.select("id", *field_aliases[side]).toDF(
            f"{side}_id", *field_aliases[side].values()
        )
        pairs = lookup(
            pairs,
            aliased,
            [f"{side}_id"],
            id_pairs.columns,
            "inner",
            keys_from=id_pairs,
        )
    for side, fields in reversed(field_aliases.items()):
        struct = F.struct(
            *(F.col(column).alias(name) for name, column in fields.items())
        )
        pairs = pairs.withColumn(side, struct).drop(*fields.values())
    return pairs


def verify(
    candidates: DataFrame,
    records: DataFrame,
    entities: DataFrame,
    verifier: Verifier = attribute_agreement,
) -> DataFrame:
    """Run `verifier` once per candidate pair and add `document_id`, `reply`, `status` and `verdict`."""
    pairs = with_documents(materialize(candidates, "candidates"), records, entities)
    replies = verifier(
        pairs.withColumn("document_id", F.col("entity_id").cast("string"))
    )
    return validate_replies(replies.select(*candidates.columns, "document_id", "reply"))


def with_texts(
    matches: DataFrame, records: DataFrame, entities: DataFrame, keep: str
) -> DataFrame:
    """Add the record text (`from`) and entity text (`to`) to materialized matches.

    `keep` selects the preserved side of the outer join: `matches` or `records`.
    """
    entity_texts = entities.selectExpr("id AS entity_id", "combined AS `to`")
    enriched = lookup(
        matches, entity_texts, ["entity_id"], ["record_id"], keys_from=matches
    )
    record_texts = records.drop("attributes", "vector").withColumnsRenamed(
        {"id": "record_id", "combined": "from"}
    )
    return enriched.join(
        record_texts, "record_id", {"matches": "left", "records": "right"}[keep]
    )


def _match_schema(records: DataFrame, entities: DataFrame) -> StructType:
    record_fields = records.drop("attributes", "combined", "vector").withColumnRenamed(
        "id", "record_id"
    )
    entity_id = entities.selectExpr("id AS entity_id")
    return StructType(
        [
            *record_fields.schema,
            *entity_id.schema,
            *StructType.fromDDL(_MATCH_COLUMNS_DDL),
        ]
    )


def match_records(
    records: DataFrame,
    entities: DataFrame,
    verifier: Verifier = attribute_agreement,
    k: int = CANDIDATES_PER_RECORD,
    search: Search = nearest,
) -> DataFrame:
    """Return one row per embedded record with its best entity, or nulls if no candidate has a valid verdict.

    No threshold is applied, and many records may match one entity. `similarity_score` is the computed
    cosine similarity of the verified pair, regardless of what the verifier reported.
    """
    verdicts = materialize(
        verify(
            generate_candidates(records, entities, k, search),
            records,
            entities,
            verifier,
        ),
        "verdicts",
    )
    best_matches = select_best_verdicts(verdicts, ["rank"], "document_id").select(
        "record_id",
        "entity_id",
        "winner.rank",
        "winner.similarity_score",
        "winner.verdict.confidence_score",
        "winner.verdict.reason",
    )
    matches = with_texts(
        materialize(best_matches, "matches"), records, entities, keep="records"
    )
    return matches.select(_match_schema(records, entities).names)


def resolve(
    records: DataFrame,
    entities: DataFrame,
    embedder: Embedder = hash_tokens,
    verifier: Verifier = attribute_agreement,
    k: int = CANDIDATES_PER_RECORD,
    search: Search = nearest,
) -> DataFrame:
    """Validate the ids of both inputs, embed the documents and run `match_records`."""
    validate_ids(records, "records")
    validate_ids(entities, "entities")
    return match_records(
        embed(records, embedder), embed(entities, embedder), verifier, k, search
    )


def resolve_files(
    matches: Table,
    records_path: str,
    record_id: str,
    entities_path: str,
    entity_id: str,
    **options,
) -> DataFrame:
    """Run `resolve` on two CSV exports with arbitrary columns and overwrite `matches` with the result.

    The id columns keep their source names, unless those names are identical.
    """
    records = read_csv_documents(matches.spark, records_path, record_id)
    entities = read_csv_documents(matches.spark, entities_path, entity_id)
    id_names = (
        {"record_id": record_id, "entity_id": entity_id}
        if record_id != entity_id
        else {}
    )
    resolved = resolve(records, entities, **options).drop("rank")
    return matches.replace(
        resolved.toDF(*(id_names.get(name, name) for name in resolved.columns))
    )


class MatchLog(BatchTable):
    """Exactly-once log of the match for each record in a stream of embedded records."""

    def follow(
        self,
        records: DataFrame,
        entities: DataFrame,
        every: str | None = None,
        verifier: Verifier = attribute_agreement,
        k: int = CANDIDATES_PER_RECORD,
        search: Search | None = None,
    ) -> StreamingQuery:
        """Append the `match_records` output for each micro-batch. Replays of committed batches are skipped.

        Entities are materialized once at stream start and, unless `search` is given, indexed for exact search.
        """
        entities = materialize(entities, "entities")
        index = None if search else ExactSearchIndex(filter_searchable(entities), k)
        search = search or (lambda queries, *_: index.nearest(queries))

        def match_and_append(batch: DataFrame, batch_id: int) -> None:
            if not self.holds(batch_id):
                self.append(
                    match_records(
                        materialize(batch, "records"), entities, verifier, k, search
                    ),
                    batch_id,
                )

        self.declare(_match_schema(records, entities))
        return start_foreach_batch(records, self.progress(), match_and_append, every)
