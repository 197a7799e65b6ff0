"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Most word windows occur only once, and grouping them all would shuffle several times the corpus size. A count-min sketch
never underestimates, so windows with a count of one can be skipped. Documents are hash-partitioned into blocks:

1. Build a sketch of each block's windows.
2. Merge the sketches and flag each block's candidate duplicate windows.
3. Hash the words of each block's candidate windows, and group by digest in Spark.
4. Remove from each block the windows that also occur in an earlier document.

The texts are shuffled once, and steps 1, 3 and 4 reuse that shuffle output.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from millrace.llm.corpus import estimate_num_partitions, to_utf8, with_text
from millrace.llm.count_min import PARTS_SCHEMA, ShardedSketch
from millrace.llm.windows import TokenStream, coverage_mask, run_start_mask
from millrace.session import get_parallelism

_BLOCKS_PER_SHARD = 4
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_CANDIDATE_SCHEMA = (
    "high long, low long, doc_id long, block int, start int, more_starts array<int>"
)


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True)
    )
    return boundaries[0::2], boundaries[1::2]


def _sort_documents(documents: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """Return a block's rows and texts in a deterministic order, so that word offsets match across all steps."""
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return documents, documents["text"].to_pylist()


class _Windows:
    """A block's sliding word windows: the token `stream`, the window offsets in it (`starts`) and their `sketch`."""

    def __init__(
        self, texts: list[bytes], window_words: int, sharded_sketch: ShardedSketch
    ):
        self.stream = TokenStream(text.split() for text in texts)
        self.starts = self.stream.window_starts(window_words)
        self.sketch = sharded_sketch.of_sender(
            self.stream.window_hashes(self.starts, window_words)
        )


def _hash_windows(text: bytes, starts: np.ndarray, window_words: int) -> bytes:
    normalized = b" ".join(text.split())
    word_starts, word_ends = _word_bounds(normalized)
    spans = zip(
        word_starts[starts].tolist(), word_ends[starts + window_words - 1].tolist()
    )
    return b"".join([xxh3_128_digest(normalized[start:end]) for start, end in spans])


def _find_candidates(
    documents: pa.Table,
    repeat_flags: pa.Table,
    window_words: int,
    sharded_sketch: ShardedSketch,
) -> pa.Table:
    """Hash the windows that the sketch flags as repeated in a block, and reduce them to `_CANDIDATE_SCHEMA` rows."""
    documents, texts = _sort_documents(documents)
    windows = _Windows(texts, window_words, sharded_sketch)
    starts = windows.starts[windows.sketch.repeated(repeat_flags)]
    bounds = windows.stream.bounds
    digests = b"".join(
        _hash_windows(texts[row], starts[begin:end] - bounds[row], window_words)
        for row, (begin, end) in enumerate(pairwise(np.searchsorted(starts, bounds)))
        if end > begin
    )
    doc_ids = documents["doc_id"].to_numpy()[windows.stream.text_of[starts]]
    digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return _deduplicate_by_digest(
        documents["block"][0], digest_halves, doc_ids, starts.astype(np.int32)
    )


def _deduplicate_by_digest(
    block_id: pa.Scalar, digests: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> pa.Table:
    """Return one row per digest (`high`, `low`) with its smallest document id and all its starts in that document.

    `doc_ids` must be sorted ascending. Windows with a larger id are already known to be duplicates, so they are
    collected in one final row that has a null id and is keyed by `block_id`.
    """
    order = np.lexsort(digests.T)
    (high, low), doc_ids, starts = digests[order].T, doc_ids[order], starts[order]
    is_first = run_start_mask(high) | run_start_mask(low)
    is_duplicate = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
    is_same_doc_repeat = ~is_first & ~is_duplicate
    offsets = np.append(
        np.cumsum(is_same_doc_repeat)[is_first], is_same_doc_repeat.sum()
    ).astype(np.int32)
    candidates = pa.table(
        {"high": high, "low": low, "doc_id": doc_ids, "start": starts}
    ).filter(is_first)
    more_starts = pa.ListArray.from_arrays(
        offsets, starts[is_same_doc_repeat], mask=pa.array(np.diff(offsets) == 0)
    )
    duplicates = pa.table(
        {
            "high": [block_id.as_py()],
            "more_starts": pa.array([starts[is_duplicate]], more_starts.type),
        }
    )
    rows = pa.concat_tables(
        [candidates.append_column("more_starts", more_starts), duplicates],
        promote_options="default",
    )
    return rows.append_column("block", pa.repeat(block_id, len(rows)))


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words and their trailing whitespace, preserving the rest of the formatting."""
    word_starts, _ = _word_bounds(text)
    is_kept = np.repeat(
        np.concatenate([[True], ~is_removed]),
        np.diff(word_starts, prepend=0, append=len(text)),
    )
    cleaned_text = np.frombuffer(text, np.uint8)[is_kept].tobytes()
    return cleaned_text.rstrip() if is_removed[-1] else cleaned_text


def _remove_windows(
    documents: pa.Table, duplicates: pa.Table, window_words: int
) -> pa.Table:
    documents, texts = _sort_documents(documents)
    n_words = [len(text.split()) for text in texts]
    starts = np.concatenate(
        [duplicates["start"].drop_null(), pc.list_flatten(duplicates["more_starts"])]
    )
    removal_masks = np.split(
        coverage_mask(starts, window_words, sum(n_words)), np.cumsum(n_words)[:-1]
    )
    cleaned_texts = [
        _remove_words(text, mask) if mask.any() else text
        for text, mask in zip(texts, removal_masks)
    ]
    n_removed = [int(mask.sum()) for mask in removal_masks]
    columns = {
        "kept": pa.array(cleaned_texts, pa.binary()),
        "n_words": n_words,
        "n_removed": n_removed,
    }
    return pa.table({"document": documents["document"], **columns})


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 50,
    block_bytes: int = 4 * 2**20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove from each `text` all windows of `window_words` words that occur in a document with a smaller `doc_id`.

    Returns each row as a `document` struct with its remaining text, plus the original `n_words` and `n_removed`.
    Windows are compared on the original input, using a 128-bit digest of their words. The first document containing a
    passage keeps all its occurrences, and texts with nothing to remove are unchanged. Each block contributes a window
    to the grouping only once, however frequent it is. Neither `block_bytes`, the approximate amount of text that a task
    holds at once, nor the sketch's `fan_out` affects the result.

    A null text has no words and stays null. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Ids must be integers. Empty input returns no rows.
    """
    (n_bytes,) = documents.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_partitions = estimate_num_partitions(documents.sparkSession, n_bytes, block_bytes)
    n_blocks = max(n_partitions, -(-n_bytes // block_bytes))
    n_shards = max(
        get_parallelism(documents.sparkSession), n_blocks // _BLOCKS_PER_SHARD
    )
    sharded_sketch = ShardedSketch(n_shards, n_partitions, fan_out)

    def build_sketch(block: pa.Table) -> pa.Table:
        return _Windows(
            block["text"].to_pylist(), window_words, sharded_sketch
        ).sketch.parts(block["block"][0])

    def group_by_block(df: DataFrame) -> GroupedData:
        """Group by block, partitioning directly by block id because hash partitioning would cause skew."""
        return df.repartitionById(n_partitions, "block").groupBy("block")

    prepared_df = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), n_blocks).cast("int").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        to_utf8("text").alias("text"),
        # The text is shuffled as a separate column. In the struct, an empty string marks it as non-null.
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("document"),
    )
    blocks = group_by_block(prepared_df)
    sketch_parts = blocks.applyInArrow(build_sketch, PARTS_SCHEMA)
    repeat_flags = sharded_sketch.answers(sketch_parts).withColumnRenamed(
        "sender", "block"
    )
    candidates = blocks.cogroup(group_by_block(repeat_flags)).applyInArrow(
        lambda block, flags: _find_candidates(
            block, flags, window_words, sharded_sketch
        ),
        _CANDIDATE_SCHEMA,
    )
    first_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicates = candidates.withColumn("first_id", first_id).filter(
        "doc_id IS NULL OR doc_id > first_id"
    )
    schema = StructType(
        [
            prepared_df.schema["document"],
            *StructType.fromDDL("kept binary, n_words long, n_removed long"),
        ]
    )
    cleaned_df = blocks.cogroup(
        group_by_block(duplicates.select("block", "start", "more_starts"))
    ).applyInArrow(
        lambda block, starts: _remove_windows(block, starts, window_words), schema
    )
    text = F.when(F.isnotnull("document.text"), F.col("kept").cast("string"))
    document = with_text(
        F.col("document"), documents.schema, text, changed=F.col("n_removed") > 0
    )
    return cleaned_df.select(document.alias("document"), "n_words", "n_removed")
