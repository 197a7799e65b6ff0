from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from millrace.llm.count_min import PARTS_SCHEMA, ShardedSketch, estimate_counts
from millrace.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    sort_nulls_first,
    make_documents_df,
    make_edge_case_documents,
    split_words,
    with_clashing_columns,
)
from tests.support import rows_of


def remove_substrings_reference(rows, width: int) -> list[tuple]:
    def enumerate_windows(words):
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    documents = sorted(
        (math.inf if row[0] is None else row[0], split_words(row[1])) for row in rows
    )
    first_doc_ids, result = {}, []
    for doc_id, words in documents:
        duplicate_starts = [
            start
            for start, window in enumerate_windows(words)
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        removed_indices = {
            index for start in duplicate_starts for index in range(start, start + width)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        result.append(
            (
                None if doc_id == math.inf else doc_id,
                remaining_words,
                len(words),
                len(removed_indices),
            )
        )
    return sort_nulls_first(result)


def run_substring_removal(spark, rows, width: int, **options) -> list[tuple]:
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), width, **options
    )
    result_rows = rows_of(
        deduplicated_df, "document.doc_id", "document.text", "n_words", "n_removed"
    )
    return sort_nulls_first(
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in result_rows
    )


@pytest.mark.parametrize(
    ("width", "block_bytes", "fan_out"), [(1, 2**20, 99), (7, 2**20, 99), (7, 100, 3)]
)
def test_overlapping_texts_match_reference_across_block_sizes_and_fan_outs(
    spark, width, block_bytes, fan_out
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(200), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(150)
    ]
    rows += [(1000 + i, "the same eight words in every single copy") for i in range(75)]
    assert run_substring_removal(
        spark, rows, width, block_bytes=block_bytes, fan_out=fan_out
    ) == remove_substrings_reference(rows, width)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_cases_match_reference(spark, rows):
    assert run_substring_removal(spark, rows, 50) == remove_substrings_reference(
        rows, 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c\n\na b c ", " x\ty a\nb  c z\n", "k a b c", "A b c", None, "a b c"]
    input_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    deduplicated_df = remove_repeated_passages(input_df, 3).select("document.*")
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [
        (texts[0], -1),
        (" x\ty z\n", 7),
        ("k", 1),
        ("A b c", -1),
        (None, -1),
        ("", 0),
    ]
    assert [
        row[1:] for row in rows_of(deduplicated_df, "doc_id", "text", "n_chars")
    ] == expected


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(1).choice(2**32, 100_000, replace=False).astype(np.uint32)
    )
    estimates = estimate_counts(np.concatenate([keys, keys[:1000]]))
    assert (
        (estimates[:1000] == 2).all()
        and (estimates[-1000:] == 2).all()
        and estimates.min() == 1
    )
    assert np.mean(estimates[1000:-1000] == 2) < 0.01


def test_relays_match_direct_sharding_and_limit_parts_per_sender(spark):
    def find_duplicate_candidates(fan_out: int) -> list[tuple]:
        sharded_sketch = ShardedSketch(n_shards=20, n_tasks=8, fan_out=fan_out)

        def build_sketch(table: pa.Table):
            return sharded_sketch.of_sender(table["key"].to_numpy().view(np.uint64))

        keys_df = spark.range(30_000).selectExpr(
            "id", "int(id % 11) AS sender", "xxhash64(id % 29000) AS key"
        )
        keys_by_sender = keys_df.groupBy("sender")
        parts_df = keys_by_sender.applyInArrow(
            lambda table: build_sketch(table).parts(table["sender"][0]), PARTS_SCHEMA
        )
        assert parts_df.count() <= 11 * fan_out
        cogrouped = keys_by_sender.cogroup(
            sharded_sketch.answers(parts_df).groupBy("sender")
        )
        candidates_df = cogrouped.applyInArrow(
            lambda table, responses: table.filter(
                build_sketch(table).repeated(responses)
            ),
            keys_df.schema,
        )
        return rows_of(candidates_df, "id")

    direct_candidates = find_duplicate_candidates(fan_out=20)
    assert (
        find_duplicate_candidates(fan_out=3) == direct_candidates
        and len(direct_candidates) < 2300
    )
    assert {(row_id,) for row_id in (*range(1000), *range(29_000, 30_000))} <= set(
        direct_candidates
    )
