from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.token_counts import count_tokens
from tests.support import rows_of

EOS_TOKEN_ID = 256


def split_sequences_reference(file_name: str, token_ids) -> list[tuple]:
    rows, start = [], 0
    for index, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            rows.append((file_name, len(rows), start, index - start, True))
            start = index + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10_000)]
)
def test_documents_spanning_blocks_match_sequential_reference(
    spark, tmp_path, id_type, block_tokens
):
    tokens_by_file = {
        "random 100%.bin": np.random.default_rng(1)
        .integers(EOS_TOKEN_ID - 12, EOS_TOKEN_ID + 1, 900)
        .tolist(),
        "long.bin": [5] * 300 + [EOS_TOKEN_ID, EOS_TOKEN_ID, EOS_TOKEN_ID] + [6] * 200,
        # The EOS byte pattern also appears across the boundaries between these token IDs.
        "straddling.bin": [0, 1, 0, 1, 1, 0],
        "separator.bin": [EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for file_name, token_ids in tokens_by_file.items():
        np.array(token_ids, id_type).tofile(tmp_path / file_name)
    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, id_type, block_tokens)
    actual_df = counts_df.withColumn(
        "file", F.url_decode(F.substring_index("file", "/", -1))
    )
    assert rows_of(actual_df) == sorted(
        row
        for file_name, token_ids in tokens_by_file.items()
        for row in split_sequences_reference(file_name, token_ids)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert rows_of(count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)) == []


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="cut.bin does not hold whole ids"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
