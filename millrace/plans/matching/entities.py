"""Entity resolution jobs that match archived business records against the master data."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.once import pushdown_barrier
from millrace.functions.vectors import cosine_similarity, is_valid_vector
from millrace.matching import evaluation, golden, master, resolution
from millrace.matching.documents import (
    metadata_json,
    read_csv_documents,
    to_documents,
    write_csv,
)
from millrace.matching.embedders import Embedder, TrigramEmbedder, hash_tokens
from millrace.matching.evaluation import PAIR_KEY
from millrace.matching.hosted import HostedModels
from millrace.matching.pair_model import cross_validate
from millrace.matching.verdict_log import VerdictLog
from millrace.matching.verifiers import (
    Verifier,
    attribute_agreement,
    select_best_verdicts,
    validate_replies,
    build_comparison_prompt,
)
from millrace.operators.cell_index import CellIndex, approximate_nearest
from millrace.operators.merge_rules import KeepLatest
from millrace.operators.sizing import repartition_if_underutilized
from millrace.sources.archive import Archive
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import await_queries

ATTRIBUTES = ("name", "street", "city", "postcode", "phone")
EMBEDDING_DIMENSIONS = 64
_ID_COLUMNS = {"unresolved_records": "record_id", "resolved_entities": "entity_id"}


def _to_embedded_documents(
    rows: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Convert rows to documents whose vector is the precomputed embedding, or null if it is invalid."""
    vector = F.when(
        is_valid_vector("embedding", EMBEDDING_DIMENSIONS), F.col("embedding")
    )
    return to_documents(
        rows.withColumn("vector", vector),
        id_column,
        ATTRIBUTES,
        keep=["vector", time_column],
    )


def _load_records_and_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return (
        _to_embedded_documents(
            archive.table("unresolved_records"), "record_id", "received_at"
        ),
        _to_embedded_documents(
            archive.table("resolved_entities"), "entity_id", "added_at"
        ),
    )


def _load_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    records, entities = (
        df.select("id", "attributes", "combined")
        for df in _load_records_and_entities(spark, data_dir)
    )
    return records.withColumn("side", F.lit("unresolved")).union(
        entities.withColumn("side", F.lit("resolved"))
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.majority_labels(Archive(spark, data_dir).table("match_labels"))


def _load_verifier_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("verifier_replies")


def _table(spark: SparkSession, name: str) -> Table:
    return Table(Warehouse.scratch(spark, "entities"), name)


def resolve_entities(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = hash_tokens,
    verifier: Verifier = attribute_agreement,
) -> DataFrame:
    """Read records and entities from CSV, and write each record's best match among its top three by text similarity."""
    matches_table = _table(spark, "matches")
    document_dfs = []
    for name, id_column in _ID_COLUMNS.items():
        export_path = (matches_table.warehouse.root / "exports" / name).path
        write_csv(
            Archive(spark, data_dir).table(name).select(id_column, *ATTRIBUTES),
            export_path,
        )
        document_dfs.append(
            read_csv_documents(spark, export_path, id_column, id_type="bigint")
        )
    return matches_table.replace(
        resolution.resolve(*document_dfs, embedder, verifier).drop("rank")
    )


def resolve_entities_hosted_models(
    spark: SparkSession, data_dir: str, models: HostedModels | None = None
) -> DataFrame:
    """Run `resolve_entities` with hosted embedding and chat models, defaulting to those in the session config."""
    models = models or HostedModels.configured(spark.conf.getAll)
    return resolve_entities(spark, data_dir, models.embed, models.verify)


def resolve_entities_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming records by their precomputed embeddings, and append each match once."""
    _, entities = _load_records_and_entities(spark, data_dir)
    records = _to_embedded_documents(
        Archive(spark, data_dir).stream("unresolved_records"),
        "record_id",
        "received_at",
    )
    match_log = resolution.MatchLog(Warehouse.scratch(spark, "entities"), "matches")
    await_queries(match_log.follow(records, entities))
    return match_log.read().drop("from", "to", "reason")


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record and entity as a document with its ID, text and JSON-encoded attributes."""
    documents = _load_all_documents(spark, data_dir)
    return documents.select(
        "side",
        F.col("id").alias("doc_id"),
        "combined",
        metadata_json().alias("metadata"),
    )


def entity_text_vectors(
    spark: SparkSession, data_dir: str, embedder: Embedder = hash_tokens
) -> DataFrame:
    """Write a text embedding for every document, and return the non-zero vector components."""
    vectors = embedder(
        repartition_if_underutilized(_load_all_documents(spark, data_dir), "id")
    )
    stored_vectors = _table(spark, "text_vectors").replace(
        vectors.selectExpr("side", "id AS doc_id", "vector")
    )
    components = stored_vectors.selectExpr(
        "side", "doc_id", "posexplode(vector) AS (slot, weight)"
    )
    return components.filter("weight <> 0").withColumn(
        "weight", F.col("weight").cast("double")
    )


def nearest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top three entities by exact nearest-neighbour search on the precomputed embeddings."""
    return resolution.generate_candidates(*_load_records_and_entities(spark, data_dir))


def nearest_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three candidate entities per record using an approximate nearest-neighbour (ANN) index."""
    return resolution.generate_candidates(
        *_load_records_and_entities(spark, data_dir), search=approximate_nearest
    )


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ANN index, and return each entity's cell and its distance from the cell's centroid."""
    _, entities = _load_records_and_entities(spark, data_dir)
    nonzero_vectors = resolution.filter_searchable(entities).filter(
        "array_max(vector) > 0 OR array_min(vector) < 0"
    )
    index = CellIndex.learn(nonzero_vectors).save(
        Warehouse.scratch(spark, "entities"), "entity_index"
    )
    return index.members.selectExpr("id AS entity_id", "cell", "distance")


def candidate_index_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Write candidates from entities added before `built_at`, then update them incrementally with newer entities."""
    records, entities = _load_records_and_entities(spark, data_dir)
    table = _table(spark, "candidates")
    added_before_build = F.col("added_at") < built_at
    initial_candidates = table.replace(
        resolution.generate_candidates(records, entities.filter(added_before_build))
    )
    return table.replace(
        resolution.update_candidates(
            initial_candidates, records, entities.filter(~added_before_build)
        )
    )


def pair_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat model's comparison prompt for each logged record-entity pair."""
    replies = Archive(spark, data_dir).scan("verifier_replies")
    calls = replies.select("call_id", *PAIR_KEY, "shown_id", "shown_score").distinct()
    pairs = resolution.with_documents(
        calls, *_load_records_and_entities(spark, data_dir)
    ).select(
        *calls.columns,
        metadata_json("record.attributes").alias("entity_1"),
        metadata_json("entity.attributes").alias("entity_2"),
    )
    return pairs.withColumn(
        "prompt",
        build_comparison_prompt("shown_id", "shown_score", "entity_1", "entity_2"),
    )


def verify_pairs(
    spark: SparkSession, data_dir: str, verifier: Verifier = attribute_agreement
) -> DataFrame:
    """Verify each record against its three nearest entities, and write the validated verdicts."""
    records, entities = _load_records_and_entities(spark, data_dir)
    verdicts = resolution.verify(
        resolution.generate_candidates(records, entities), records, entities, verifier
    )
    return _table(spark, "verdicts").replace(verdicts).select(*PAIR_KEY, "verdict.*")


def verdict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logged chat model replies, and quarantine invalid ones with their raw text."""
    replies = repartition_if_underutilized(
        Archive(spark, data_dir).scan("verifier_replies").distinct(), "call_id"
    )
    validated = materialize(validate_replies(replies), "checked_replies")
    _table(spark, "reply_quarantine").replace(
        validated.filter("status <> 'valid'").drop("verdict")
    )
    return validated.selectExpr(
        "call_id", "status", "verdict.*", "verdict.document_id = shown_id AS id_echoed"
    )


def verdict_retry_invalid(
    spark: SparkSession, data_dir: str, verifier: Verifier = attribute_agreement
) -> DataFrame:
    """Write the logged verdicts, then retry only the pairs with an invalid reply and update their rows."""
    verdict_log = VerdictLog(Warehouse.scratch(spark, "entities"), "verdicts")
    verdict_log.load(_load_verifier_replies(spark, data_dir), run_no=1)
    verdict_log.ask_again(
        *_load_records_and_entities(spark, data_dir), verifier, run_no=2
    )
    return verdict_log.read().select(
        "call_id", "n_asks", "status", "verdict.document_id", "verdict.confidence_score"
    )


def best_verdict_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's highest-confidence logged verdict and the candidate it references."""
    best_verdicts = select_best_verdicts(
        validate_replies(_load_verifier_replies(spark, data_dir)),
        ["asked_no", "call_id"],
        "shown_id",
    )
    best_verdicts = materialize(
        best_verdicts.select(*PAIR_KEY, "winner.shown_score", "winner.verdict.*"),
        "best_verdicts",
    )
    return resolution.with_texts(
        best_verdicts, *_load_records_and_entities(spark, data_dir), keep="matches"
    ).select(
        *PAIR_KEY,
        "from",
        "to",
        "similarity_score",
        "shown_score",
        "confidence_score",
        "reason",
    )


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match records to entities one-to-one, in descending order of similarity."""
    return master.one_to_one(nearest_candidates(spark, data_dir)).select(
        *PAIR_KEY, "rank", "similarity_score"
    )


def master_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of master entities that are similar enough to be likely duplicates."""
    return master.find_duplicate_pairs(_load_records_and_entities(spark, data_dir)[1])


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities and records into one cluster per business, linking duplicates transitively."""
    return master.build_clusters(*_load_records_and_entities(spark, data_dir))


def entity_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one golden record per business, with values chosen by vote, and a mapping from source IDs to golden IDs."""
    records, entities = _load_records_and_entities(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "entities")
    id_mapping = Table(warehouse, "golden_ids").replace(
        golden.assign_golden_ids(records, entities)
    )
    return Table(warehouse, "golden_records").replace(
        golden.build_golden_records(id_mapping, records, entities)
    )


def master_fill_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing master attributes from matched records, and write unmatched records to a review table."""
    records, entities = _load_records_and_entities(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "entities")
    matches = master.find_confident_matches(records, entities)
    master_table = KeyedTable(warehouse, "master", KeepLatest(["entity_id"]))
    initial_entities = entities.selectExpr(
        "id AS entity_id", "attributes.*", "0L AS n_records", "0 AS n_filled"
    )
    master_table.merge(initial_entities, batch_id=0, one_per_key=True)
    master_table.merge(
        master.fill_from_records(entities, records, matches, ["received_at"]),
        batch_id=1,
    )
    incoming_records = records.selectExpr(
        "id AS record_id", "attributes.*", "received_at"
    )
    Table(warehouse, "records_to_review").replace(
        incoming_records.join(matches, "record_id", "left_anti")
    )
    return master_table.read()


def learned_pair_verifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a verifier on the labelled pairs, and return out-of-fold scores with folds grouped by record."""
    scored_pairs, model = cross_validate(
        resolution.with_documents(
            _load_labels(spark, data_dir), *_load_records_and_entities(spark, data_dir)
        )
    )
    model.save(_table(spark, "pair_model"))
    return scored_pairs.withColumn("predicted", F.col("confidence_score") >= 0.5)


def learned_text_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a text embedder on the master data only, then retrieve candidates by ANN search on its vectors."""
    records, entities = (
        df.select("id", "attributes")
        for df in _load_records_and_entities(spark, data_dir)
    )
    embedder = TrigramEmbedder.fit(entities, _table(spark, "trigram_counts"))
    embedded_dfs = (resolution.embed(df, embedder) for df in (records, entities))
    # A record with missing attributes is embedded far from its entity, so probe more cells than for model embeddings.
    return resolution.generate_candidates(
        *embedded_dfs, search=partial(approximate_nearest, breadth=1.5)
    )


def match_quality_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of embedding similarity and chat model confidence, for threshold tuning."""
    labels = _load_labels(spark, data_dir)
    pairs = resolution.with_documents(
        labels,
        *(
            resolution.filter_searchable(df)
            for df in _load_records_and_entities(spark, data_dir)
        ),
    )
    validated = validate_replies(_load_verifier_replies(spark, data_dir))
    confidence_scores = validated.groupBy(*PAIR_KEY).agg(
        F.max("verdict.confidence_score").alias("score")
    )
    return evaluation.quality_by_threshold(
        {
            "similarity": pairs.select(
                "label",
                pushdown_barrier(
                    cosine_similarity("record.vector", "entity.vector")
                ).alias("score"),
            ),
            "confidence": labels.join(confidence_scores, PAIR_KEY),
        }
    )


def candidate_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k of candidate retrieval, for choosing how many candidates to verify."""
    return evaluation.recall_at_k(
        _load_labels(spark, data_dir), *_load_records_and_entities(spark, data_dir)
    )
