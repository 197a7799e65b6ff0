"""Verifiers and reply validation.

A verifier adds a string column `reply` to pairs that have `document_id`, `similarity_score` and the
document structs `record` and `entity`. The reply should be a single JSON object with the `VERDICT_FIELDS`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_values import (
    number_at,
    object_at,
    parse_document,
    string_at,
)
from millrace.functions.once import pushdown_barrier
from millrace.matching.documents import metadata_json
from millrace.operators.sizing import repartition_evenly

Verifier = Callable[[DataFrame], DataFrame]

# Maps each verdict field to its JSON type.
VERDICT_FIELDS = {
    "document_id": "string",
    "similarity_score": "number",
    "confidence_score": "number",
    "reason": "string",
}

_PROMPT_TEMPLATE = """Decide whether two records describe the same real-world entity. Compare them on all of their \
attributes, and use only the information given here.

Id of the candidate: %s
Similarity found by the search: %s
Incoming record: %s
Candidate: %s

Answer with one JSON object. Repeat the id as document_id and the similarity as similarity_score, give \
a confidence_score from zero (certainly different) to one (certainly the same), and explain it in reason."""


def build_comparison_prompt(
    document_id: str, score: str, record_json: Column | str, entity_json: Column | str
) -> Column:
    # Cast to decimal so that small doubles are not formatted in scientific notation.
    plain_score = F.regexp_replace(
        F.col(score).try_cast("decimal(38, 24)").cast("string"),
        r"(?<=\.\d{1,24})0+$",
        "",
    )
    score_text = F.when(F.abs(score).between(1e-6, 1e-3), plain_score).otherwise(
        F.col(score).cast("string")
    )
    return F.format_string(
        _PROMPT_TEMPLATE, document_id, score_text, record_json, entity_json
    )


def build_reply(confidence: Column, reason: Column) -> Column:
    """Build the JSON reply for a verifier implemented with column expressions."""
    return F.to_json(
        F.struct(
            "document_id",
            "similarity_score",
            confidence.alias("confidence_score"),
            reason.alias("reason"),
        )
    )


def common_attribute_names(pairs: DataFrame) -> list[str]:
    """Return the attribute names present on both sides, in record schema order."""
    record_attrs, entity_attrs = (
        pairs.schema[side].dataType["attributes"].dataType.names
        for side in ("record", "entity")
    )
    return [name for name in record_attrs if name in entity_attrs]


def attribute_agreement(pairs: DataFrame) -> DataFrame:
    """Score each pair by the fraction of common attributes that match, ignoring case and surrounding spaces.

    This is the default verifier and requires no model.
    """
    names = common_attribute_names(pairs)

    def normalize(side: str, name: str) -> Column:
        return F.nullif(F.lower(F.trim(F.col(side)["attributes"][name])), F.lit(""))

    matching_attrs = F.array(
        *(
            F.when(normalize("record", name) == normalize("entity", name), name)
            for name in names
        )
    )
    reason = F.expr(
        "concat('Agreeing attributes: ', IF(size(_agreeing) = 0, 'none', array_join(_agreeing, ', ')))"
    )
    compared = pairs.withColumn(
        "_agreeing", F.array_compact(matching_attrs.cast("array<string>"))
    )
    return compared.withColumn(
        "reply", build_reply(F.size("_agreeing") / max(len(names), 1), reason)
    ).drop("_agreeing")


def model_verifier(
    load_model: Callable[[], Callable[[list[str]], Sequence[str | None]]],
) -> Verifier:
    """Create a verifier backed by a user-supplied chat model.

    `load_model` runs once per task and returns a function that maps prompts to replies.
    """

    @F.arrow_udf("string")
    def generate_replies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for prompts in batches:
            yield pa.array(list(model(prompts.to_pylist())), pa.string())

    # Mark the UDF nondeterministic, or the optimizer may copy it into a filter and call the model twice.
    reply_udf = generate_replies.asNondeterministic()

    def verify(pairs: DataFrame) -> DataFrame:
        documents = metadata_json("record.attributes"), metadata_json(
            "entity.attributes"
        )
        prompt = build_comparison_prompt("document_id", "similarity_score", *documents)
        return repartition_evenly(pairs, "record_id", "entity_id").withColumn(
            "reply", reply_udf(prompt)
        )

    return verify


def validate_replies(calls: DataFrame) -> DataFrame:
    """Add a `status` for each `reply` and, if it is `valid`, the parsed `verdict`. Invalid replies are not repaired."""
    extractors = {"string": string_at, "number": number_at}
    fields = [
        extractors[json_type]("_document", f"$.{name}").alias(name)
        for name, json_type in VERDICT_FIELDS.items()
    ]
    status = (
        F.when(F.col("reply").isNull(), "no_reply")
        .when(object_at("_document").isNull(), "not_json")
        .when(
            F.expr(" OR ".join(f"verdict.{name} IS NULL" for name in VERDICT_FIELDS)),
            "bad_field",
        )
        .when(~F.col("verdict.confidence_score").between(0, 1), "out_of_range")
        .otherwise("valid")
    )
    return (
        calls.withColumn("_document", pushdown_barrier(parse_document("reply")))
        .withColumn("verdict", F.struct(*fields))
        .withColumn("status", status)
        .withColumn("verdict", F.expr("IF(status = 'valid', verdict, NULL)"))
        .drop("_document")
    )


def select_best_verdicts(
    calls: DataFrame, order_by: Sequence[str], candidate_id_column: str
) -> DataFrame:
    """Return each record's highest-confidence valid call as `winner`, with the `entity_id` its verdict refers to.

    Ties go to the earliest call by `order_by`. A model may return the id of a different candidate than the one in
    its prompt, so the id is looked up in `candidate_id_column` across that record's calls. An unknown id gives null.
    """
    sort_key = F.when(
        F.col("verdict").isNotNull(),
        F.struct(-F.col("verdict.confidence_score"), *order_by),
    )
    best_calls = calls.groupBy("record_id").agg(
        F.min_by(F.struct(*calls.drop("reply").columns), sort_key).alias("winner")
    )
    entity_lookup = calls.groupBy(
        "record_id", F.col(candidate_id_column).alias("_named")
    ).agg(F.min_by("entity_id", F.struct(*order_by)).alias("entity_id"))
    with_join_key = best_calls.withColumn("_named", F.col("winner.verdict.document_id"))
    return with_join_key.join(entity_lookup, ["record_id", "_named"], "left").drop(
        "_named"
    )
