"""Entity resolution tests with the default, custom, hosted and trained models. All businesses are fictional."""

from __future__ import annotations

import json
import random
import re
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from millrace.matching import golden, master
from millrace.matching.documents import read_csv_documents, to_documents, write_csv
from millrace.matching.embedders import TrigramEmbedder, hash_tokens, model_embedder
from millrace.matching.hosted import HostedModels
from millrace.matching.pair_model import PairModel, cross_validate
from millrace.matching.resolution import (
    MatchLog,
    resolve,
    resolve_files,
    with_documents,
    with_texts,
)
from millrace.matching.verdict_log import VerdictLog
from millrace.matching.verifiers import (
    validate_replies,
    build_comparison_prompt,
    model_verifier,
    build_reply,
)
from millrace.operators.cell_index import approximate_nearest
from millrace.sources.transport import Response, RetryPolicy, Transport
from millrace.storage.tables import Table
from millrace.streaming.sinks import await_queries
from tests.support import delete_last_commit, create_df, rows_of, measure_shuffle_bytes

ENTITY_SCHEMA = "id bigint, name string, city string"
ENTITIES = [
    (30, "Blue Mill", "Oak"),
    (10, "Blue Mill", "Oak"),
    (20, "Oak Blue", "Mill"),
    (40, "Red Barn", "Elm"),
]


def make_documents(spark, rows):
    return to_documents(create_df(spark, rows, ENTITY_SCHEMA), "id", ["name", "city"])


def verdict(document_id="1", confidence=0.5, **overrides) -> str:
    """Build a mock chat model reply as a JSON string."""
    return json.dumps(
        {
            "document_id": document_id,
            "similarity_score": 9,
            "confidence_score": confidence,
            "reason": "r",
        }
        | overrides
    )


def test_combined_text_preserves_null_positions_and_casts_numbers(spark):
    df = create_df(
        spark, [(1, None, 7, " x")], "id long, a string, `b.c` int, d string"
    )
    assert to_documents(df, "id", ["a", "b.c", "d"]).first().combined == " | 7 |  x"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " padded ",
        "06001",
        'a "b", c',
        '"',
        '""',
        "back\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "cr\r",
        "#x",
        "é🙂",
        None,
    ]
    rows = [(i, value, value) for i, value in enumerate(values)]
    write_csv(
        create_df(spark, rows, ENTITY_SCHEMA).coalesce(1), str(tmp_path / "export")
    )
    loaded_df = read_csv_documents(spark, str(tmp_path / "export"), "id", id_type="int")
    assert rows_of(loaded_df, "id", "attributes.*") == rows


def test_generates_unique_ids_without_id_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,zip\nBlue Mill,06001\nBlue Mill,06001\n")
    actual = rows_of(
        read_csv_documents(spark, str(tmp_path), None, line_breaks=False),
        "id",
        "combined",
    )
    assert [text for _, text in actual] == ["Blue Mill | 06001"] * 2 and len(
        dict(actual)
    ) == 2


@pytest.mark.parametrize(
    ("ids", "problem"), [([1, 1], "share the id 1"), ([1, None], "no valid id")]
)
def test_rejects_null_and_duplicate_ids(spark, ids, problem):
    with pytest.raises(ValueError, match=problem):
        resolve(
            make_documents(spark, [(i, "a", "b") for i in ids]),
            make_documents(spark, ENTITIES),
        )


def test_prefers_confidence_over_similarity_and_breaks_ties_by_candidate_rank(
    spark, either_join
):
    records = make_documents(
        spark, [(1, " BLUE MILL", "oak"), (2, "Oak Blue", "Mill"), (3, None, None)]
    )
    assert rows_of(
        resolve(records, make_documents(spark, ENTITIES)).drop("reason")
    ) == [
        (1, 10, " BLUE MILL | oak", "Blue Mill | Oak", 1, 1.0, 1.0),
        (2, 20, "Oak Blue | Mill", "Oak Blue | Mill", 2, 1.0, 1.0),
        (3, 10, " | ", "Blue Mill | Oak", 1, 0.0, 0.0),
    ]


def test_preserves_records_when_entities_are_empty(spark):
    matches_df = resolve(
        make_documents(spark, [(1, "a", "b")]), make_documents(spark, [])
    )
    assert rows_of(matches_df) == [(1, None, "a | b", *[None] * 5)]


def test_verdict_can_only_select_entities_in_candidate_set(spark):
    def mock_verifier(pairs):
        overridden_df = pairs.withColumn("shown", F.col("document_id")).withColumn(
            "document_id", F.col("record.attributes.city")
        )
        return overridden_df.withColumn(
            "reply", build_reply(F.lit(1), F.lit("r"))
        ).withColumn("document_id", F.col("shown"))

    records = make_documents(
        spark, [(1, "Blue Mill", "30"), (2, "Blue Mill", "40"), (3, "Blue Mill", None)]
    )
    matches_df = resolve(
        records, make_documents(spark, ENTITIES), verifier=mock_verifier
    )
    best_matches = rows_of(matches_df, "record_id", "entity_id", "confidence_score")
    assert best_matches == [(1, 30, 1.0), (2, None, 1.0), (3, None, None)]


def test_validates_replies_without_repairing_them(spark):
    expected_statuses = {
        None: "no_reply",
        **dict.fromkeys(
            [
                "",
                "null",
                f"[{verdict()}]",
                f"Sure! {verdict()}",
                f"{verdict()} Done.",
                verdict()[:-1],
            ],
            "not_json",
        ),
        **dict.fromkeys(
            [
                verdict(1),
                verdict(reason=None),
                verdict(confidence="0.5"),
                verdict(confidence=True),
                "{}",
            ],
            "bad_field",
        ),
        **dict.fromkeys(
            [verdict(confidence=-1e-9), verdict(confidence=85)], "out_of_range"
        ),
        **dict.fromkeys(
            [
                verdict(confidence=0),
                verdict(confidence=1, reason="", more=[]),
                f"\n {verdict()}\n",
            ],
            "valid",
        ),
    }
    validated_rows = validate_replies(
        create_df(spark, [(reply,) for reply in expected_statuses], "reply string")
    ).collect()
    assert {row.reply: row.status for row in validated_rows} == expected_statuses
    assert all(
        (row.verdict is not None) == (row.status == "valid") for row in validated_rows
    )


def test_prompt_includes_attributes_verbatim(spark):
    pair_df = create_df(
        spark,
        [("%d", 0.0005, '{"a":"100%s {x}"}', "{}")],
        "id string, score double, one string, other string",
    )
    prompt = pair_df.select(
        build_comparison_prompt("id", "score", "one", "other")
    ).first()[0]
    assert all(
        f": {part}\n" in prompt for part in ("%d", "0.0005", '{"a":"100%s {x}"}')
    )


def test_restart_does_not_reverify_completed_batches(spark, warehouse, tmp_path):
    call_log = tmp_path / "asked"
    reply = verdict("40")

    def mock_chat(prompts):
        with call_log.open("a") as log_file:
            log_file.write("x" * len(prompts))
        return [reply] * len(prompts)

    embedder = model_embedder(
        lambda: lambda texts: [
            [text.count("Red"), text.count("Blue")] for text in texts
        ]
    )
    match_log = MatchLog(warehouse, "matches")
    input_dir = str(tmp_path / "records")

    def run_stream():
        records = embedder(
            to_documents(
                spark.readStream.schema(ENTITY_SCHEMA).parquet(input_dir),
                "id",
                ["name", "city"],
            )
        )
        await_queries(
            match_log.follow(
                records,
                embedder(make_documents(spark, ENTITIES)),
                verifier=model_verifier(lambda: mock_chat),
            )
        )

    for record in ((1, "Red Inn", None), (2, "Blue Inn", None)):
        create_df(spark, [record], ENTITY_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        run_stream()
    delete_last_commit(match_log.progress())
    run_stream()
    assert rows_of(match_log.read(), "record_id", "entity_id") == [(1, 40), (2, None)]
    assert len(call_log.read_text()) == 6


def test_retries_only_invalid_replies(spark, warehouse, tmp_path):
    call_log = tmp_path / "asked"
    reply = verdict("b", 0.7)

    def mock_chat(prompts):
        with call_log.open("a") as log_file:
            log_file.write("x" * len(prompts))
        return [reply] * len(prompts)

    calls = [
        (1, 1, 10, "a", 0.9, verdict("a")),
        *[(2, 1, 20, "b", 0.8, "Sorry")] * 2,
        (3, 1, 99, "c", 0.7, None),
    ]
    schema = "call_id long, record_id long, entity_id long, shown_id string, shown_score double, reply string"
    document_dfs = make_documents(spark, [(1, "Blue Inn", None)]), make_documents(
        spark, ENTITIES
    )
    verdict_log = VerdictLog(warehouse, "verdicts")
    verdict_log.load(create_df(spark, calls, schema), run_no=1)
    for run_no in (2, 2, 3):
        verdict_log.ask_again(*document_dfs, model_verifier(lambda: mock_chat), run_no)
    actual = rows_of(
        verdict_log.read(), "call_id", "n_asks", "verdict.confidence_score"
    )
    assert actual == [(1, 1, 0.5), (2, 2, 0.7), (3, 1, None)]
    assert call_log.read_text() == "x"


def test_hosted_models_are_called_once_per_text_and_pair(spark, tmp_path):
    call_log = tmp_path / "calls"
    reply = verdict("40", 0.9)

    class MockModelTransport(Transport):
        def send(self, request, attempt, timeout_seconds):
            if attempt == 1:
                return Response(429)
            payload = json.loads(request.payload)
            with call_log.open("a") as log_file:
                n_inputs = len(payload["input"]) if "input" in payload else 1
                log_file.write(
                    f"{request.url} {payload['model']} {request.headers['Authorization']}\n"
                    * n_inputs
                )
            embeddings = [
                {"index": i, "embedding": [text.count("Red"), 0.5]}
                for i, text in enumerate(payload.get("input", ()))
            ]
            return Response(
                200,
                [
                    json.dumps(
                        {
                            "data": embeddings[::-1],
                            "choices": [{"message": {"content": reply}}],
                        }
                    ).encode()
                ],
            )

    # The token is a dummy value for this test.
    policy = RetryPolicy(first_pause_seconds=0, also_retry=(429,), strict=True)
    models = HostedModels(
        "https://models.example/v1/",
        "small",
        "large",
        "t0ken",
        MockModelTransport(),
        policy,
    )
    matches_df = resolve(
        make_documents(spark, [(1, "Red Inn", "Elm")]),
        make_documents(spark, ENTITIES),
        models.embed,
        models.verify,
    )
    assert rows_of(matches_df, "to", "similarity_score", "confidence_score") == [
        ("Red Barn | Elm", 1.0, 0.9)
    ]
    assert sorted(call_log.read_text().splitlines()) == [
        *["https://models.example/v1/chat/completions large Bearer t0ken"] * 3,
        *["https://models.example/v1/embeddings small Bearer t0ken"] * 5,
    ]
    assert "t0ken" not in repr(models)
    with pytest.raises(ValueError, match="millrace.models.chat_model"):
        HostedModels.configured({"millrace.models.base_url": "https://models.example"})


def test_saved_embedder_tolerates_case_whitespace_accents_and_typos(spark, warehouse):
    entities = make_documents(spark, ENTITIES)
    TrigramEmbedder.fit(entities, Table(warehouse, "trigrams"))
    records = make_documents(
        spark, [(1, " RÉD BA\u0301RN ", "elm"), (2, "RedBarm", None)]
    )
    actual = rows_of(
        resolve(records, entities, TrigramEmbedder.load(Table(warehouse, "trigrams"))),
        "entity_id",
        "similarity_score",
    )
    assert [entity_id for entity_id, _ in actual] == [40, 40] and actual[1][1] == 1.0


def test_approximate_search_matches_records_with_typo_in_every_word(spark, warehouse):
    rng = random.Random(3)

    def generate_words(count: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)
        )

    entity_rows = [(i, generate_words(3), generate_words(1)) for i in range(900)]
    typo_rows = [
        (i, *(re.sub(r"\b(\w{5})\w", r"\g<1>0", text) for text in texts))
        for i, *texts in entity_rows[:100]
    ]
    entities = make_documents(spark, entity_rows)
    embedder = TrigramEmbedder.fit(entities, Table(warehouse, "trigrams"))
    matches_df = resolve(
        make_documents(spark, [*typo_rows, (-1, "123", None)]),
        entities,
        embedder,
        search=approximate_nearest,
    )
    matches = dict(rows_of(matches_df, "record_id", "entity_id"))
    assert (
        None not in matches.values()
        and sum(record_id == entity_id for record_id, entity_id in matches.items())
        >= 85
    )


def test_saved_pair_model_works_as_verifier(spark, warehouse):
    businesses = spark.range(60).selectExpr(
        "id", "md5(string(id)) AS name", "string(id % 2) AS city"
    )
    document_dfs = [to_documents(businesses, "id", ["name", "city"])] * 2
    labels = spark.range(120).selectExpr(
        "id div 2 AS record_id",
        "(id div 2 + id % 2) % 60 AS entity_id",
        "id % 2 = 0 AS label",
    )
    scored_df, model = cross_validate(with_documents(labels, *document_dfs))
    assert all(row.label == (row.confidence_score > 0.5) for row in scored_df.collect())
    model.save(Table(warehouse, "model"))
    verifier = PairModel.load(Table(warehouse, "model"))
    matches_df = resolve(
        make_documents(spark, [(1, "Oak Bleu", "Mill")]),
        make_documents(spark, ENTITIES),
        verifier=verifier,
    )
    assert rows_of(matches_df, "entity_id") == [(20,)]
    positive_only_df, _ = cross_validate(
        with_documents(labels.filter("label AND record_id = 0"), *document_dfs)
    )
    assert rows_of(positive_only_df, "confidence_score") == [(0.5,)]


def test_many_duplicate_entities_form_one_cluster(spark, either_join):
    entities = hash_tokens(
        make_documents(
            spark,
            [
                *((i, "Blue Mill", "Oak") for i in range(5, 2005)),
                (1, "Red Barn", "Elm"),
            ],
        )
    )
    records = hash_tokens(
        make_documents(
            spark, [(1, "blue mill", "oak"), (2, "Nowhere", None), (3, "Else", None)]
        )
    )
    cluster_counts_df = (
        master.build_clusters(records, entities)
        .groupBy("cluster_id", "n_entities", "n_records")
        .count()
    )
    assert rows_of(cluster_counts_df) == [
        (None, 0, 1, 2),
        (1, 1, 0, 1),
        (5, 2000, 1, 2001),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"search": approximate_nearest}], ids=["exact", "indexed"]
)
def test_resolves_files_with_string_ids_and_different_schemas(
    spark, warehouse, tmp_path, options
):
    (tmp_path / "a.csv").write_text(
        "ref no.,name,note,city\n6f1e-77,blue mill,,Elm\n007,Red Barn,old,Elm\n"
    )
    (tmp_path / "b.csv").write_text(
        "city,name,code\nOak,Blue Mill,C-9\nOak,Blue Mill,C-10\nElm,Red Barn,é\n"
    )
    source_args = str(tmp_path / "a.csv"), "ref no.", str(tmp_path / "b.csv"), "code"
    matches_df = resolve_files(Table(warehouse, "matches"), *source_args, **options)
    assert rows_of(matches_df, "`ref no.`", "code", "confidence_score") == [
        ("007", "é", 1.0),
        ("6f1e-77", "C-10", 0.5),
    ]


def test_golden_records_prefer_entity_values_and_give_unmatched_records_provisional_ids(
    spark,
):
    def make_embedded_documents(rows):
        return to_documents(
            create_df(spark, rows, f"{ENTITY_SCHEMA}, vector array<float>"),
            "id",
            ["name", "city"],
            ["vector"],
        )

    entities = make_embedded_documents(
        [(5, "Mill", " ", [1, 0]), (3, " Blue Mill ", None, [1, 0])]
    )
    records = [(1, "Inn", "Elm", [1, 0]), *((i, "Inn", "Oak", [1, 0]) for i in (2, 3))]
    records = make_embedded_documents(
        [
            *records,
            (8, "Barn", None, [0, 1]),
            (7, None, None, [0, 1]),
            (9, None, None, None),
        ]
    )
    assert rows_of(
        golden.build_golden_records(
            golden.assign_golden_ids(records, entities), records, entities
        )
    ) == [
        ("E-3", "Blue Mill", "Oak", 2, 3),
        ("R-7", "Barn", None, 0, 2),
        ("R-9", None, None, 0, 1),
    ]


def test_document_joins_do_not_shuffle_a_copy_per_pair(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    n_rows = 300
    text_length = 4000
    documents = make_documents(
        spark,
        [
            (key, "".join(rng.choices(ascii_lowercase, k=text_length)), None)
            for key in range(n_rows)
        ],
    )
    pairs = spark.range(3 * n_rows).selectExpr(
        "id div 3 AS record_id", f"id % {n_rows} AS entity_id"
    )
    matches_df = spark.range(n_rows).selectExpr("id AS record_id", "id AS entity_id")
    documents, attributes, text_bytes = (
        documents.drop("attributes"),
        documents.drop("combined"),
        n_rows * text_length,
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: with_documents(pairs, attributes, attributes).collect()
        )
        < 5.5 * text_bytes
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: with_texts(matches_df, documents, documents, "records").collect(),
        )
        < 3.5 * text_bytes
    )


def test_document_lookup_follows_join_semantics_for_null_unmatched_and_duplicate_ids(
    spark, either_join
):
    records = make_documents(
        spark, [(1, "Inn", None), (1, "Bar", ""), (2, None, None), (None, "Hut", "Elm")]
    )
    entities = make_documents(
        spark, [(10, "Mill", "Oak"), (10, "Barn", None), (None, "Shed", "Elm")]
    )
    pairs = create_df(
        spark,
        [(1, 10), (2, None), (2, 99), (None, 10)],
        "record_id bigint, entity_id bigint",
    )
    names = rows_of(
        with_documents(pairs, records, entities),
        "record.attributes.name",
        "entity.attributes.name",
    )
    assert names == [("Bar", "Barn"), ("Bar", "Mill"), ("Inn", "Barn"), ("Inn", "Mill")]
    unmatched_df = with_texts(pairs, records, entities, keep="records").filter(
        "`to` IS NULL"
    )
    assert rows_of(unmatched_df, "record_id", "from") == [
        (None, "Hut | Elm"),
        (2, " | "),
        (2, " | "),
    ]
