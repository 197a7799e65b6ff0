from __future__ import annotations

from collections import Counter

import corpus_pipeline
from millrace.llm.corpus import read_documents
from millrace.storage.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    # The token is a fake test credential.
    original = make_prose(3000, 1)
    text_with_secret = make_prose(200, 2) + " token = made_up_token_value"
    injected_rows = [
        (-1, "too short", "z"),
        (-3, original, "z"),
        (-2, original + " Again.", "z"),
        (-4, text_with_secret, "z"),
    ]
    docs_df = read_documents(spark, data_dir).unionByName(
        make_documents_df(spark, injected_rows), allowMissingColumns=True
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        outputs.append(docs_df)
    filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in outputs[:4]
    )
    assert [doc_id for doc_id in sorted(filtered) if doc_id < 0] == [-4, -3, -2]
    assert [doc_id for doc_id in sorted(deduplicated) if doc_id < 0] == [-4, -3]
    assert (
        deduplicated < filtered
        and redacted == deduplicated
        and mixed.keys() <= redacted.keys()
    )
    assert set(mixed.values()) == {1, 2}
    assert set(rows_of(outputs[3].filter("doc_id = -4"), "text")) == {
        (make_prose(200, 2) + " token = [REDACTED]",)
    }
    assert (
        Counter(row.doc_id for row in outputs[4].filter("piece = 0").collect()) == mixed
    )


def test_handles_edge_case_rows(spark, tmp_path):
    with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents())
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(rows_of(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == {
        (5,),
        (7,),
        (8,),
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path, monkeypatch):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "sequences")), "sequence_id", "ids")
        == []
    )
