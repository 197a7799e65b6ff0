"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

`tokenize_and_chunk` tokenizes, `pack_chunks` assigns each chunk to a sequence, and `assemble_sequences` concatenates
the token ids. Spark counts the chunks of each length, `compute_packing_patterns` combines the lengths, and each chunk
is then matched to a slot by its rank among chunks of the same length. Packing is therefore global, regardless of the
corpus size and partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import to_utf8
from millrace.llm.packing_patterns import PackingPattern, compute_packing_patterns
from millrace.llm.running_totals import RunningTotals
from millrace.llm.tokenizing import ID_TYPE, encode_batches, make_encoder_loader
from millrace.llm.windows import to_binary_array
from millrace.storage.scratch import materialize

_SLOT_COLUMNS = (
    "group",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into chunks of `capacity` tokens. The last may be shorter.

    Each chunk has its `doc_id`, its zero-based index `piece`, its `start` and `length` within the document's tokens,
    and its token `ids` as little-endian uint32 values. A null or empty text yields one chunk containing only `eos_id`.
    Every row is processed, including duplicates and rows with a null id. Other columns are ignored.
    """
    load_encoder = make_encoder_loader(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, ends in encode_batches(batches, load_encoder(), eos_id):
            lengths = np.diff(ends, prepend=0)
            row_idx = np.repeat(np.arange(len(batch)), -(-lengths // capacity))
            chunk_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            chunks = to_binary_array(
                ids,
                np.append((ends - lengths)[row_idx] + chunk_idx * capacity, len(ids)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": np.int32(chunk_idx),
                    "ids": chunks,
                }
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, ids binary"
    return (
        documents.select("doc_id", to_utf8("text").alias("text"))
        .mapInArrow(chunk_batches, schema)
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def _slots(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build the slot lookup table: the chunk rank range, first sequence and first offset per pattern and length."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(length_counts.items(), reverse=True):
            end_rank = n_assigned[length] + per_sequence * n_sequences
            rows.append(
                (
                    length,
                    n_assigned[length],
                    end_rank,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] = end_rank
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length chunks are assigned to slots in
    hash order of `doc_id` and `piece`, so the result is deterministic. Duplicate rows each get their own slot. Existing
    `sequence_id` and `offset` columns are replaced, and other columns are preserved. A null or out-of-range length
    raises an error, and empty input returns no rows.

    Only the length histogram is collected, and only the slot table (a few rows per length) is broadcast.
    """
    length = F.col("length")
    validated = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"a length is not 1 to {capacity}")
    )
    materialized = materialize(
        chunks.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    ranks = RunningTotals(
        materialized, validated.cast("long"), F.lit(1), ["doc_id", "piece"]
    )
    patterns = compute_packing_patterns(dict(ranks.totals().collect()), capacity)
    slots = chunks.sparkSession.createDataFrame(_slots(patterns))
    return (
        ranks.rows()
        .join(F.broadcast(slots), "group")
        .filter("before >= first_rank AND before < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (before - first_rank) % per_sequence * row.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed chunks per `sequence_id`, and list the chunk `lengths` in offset order."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (a, b) -> a || b) AS ids",
            "pieces.length AS lengths",
        )
    )
