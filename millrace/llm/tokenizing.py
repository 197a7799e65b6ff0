"""Tokenize text inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from millrace.llm.windows import batch_ranges

ID_TYPE = np.dtype("<u4")

_WORD_BREAK = "\n"
_PROBE_TEXT = "It's  two\twords,\n or 3. "
_CACHE_BYTES = 24 * 2**20
_TEXT_BATCH_BYTES = 3 * 2**20
_NEW_WORD_BATCH_SIZE = 256


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case, words are deduplicated with
    Arrow and only cache misses are sent to the tokenizer. The cache holds the first few hundred thousand distinct
    words, which include all the frequent ones.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        self._break_id: int | None = None
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _PROBE_TEXT.encode().split()]
        )
        if (
            np.array_equal(self._ids(_PROBE_TEXT.encode()), per_word_ids)
            and tokenizer.token_to_id(_WORD_BREAK) is None
        ):
            tokenizer.add_tokens([AddedToken(_WORD_BREAK, normalized=False)])
            self._break_id = tokenizer.token_to_id(_WORD_BREAK)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call, using a dedicated delimiter token after each word."""
        ids = self._ids(
            _WORD_BREAK.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        )
        is_break = ids == self._break_id
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_break) - np.arange(len(words))]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_break])

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token ids for distinct `words`. The hash table is built on `words`, not on the much larger cache."""
        indices = pc.index_in(self._words, value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        starts = range(0, len(new_words), _NEW_WORD_BATCH_SIZE)
        new_ids = [
            self._encode_words(new_words.slice(start, _NEW_WORD_BATCH_SIZE))
            for start in starts
        ]
        ids = pa.concat_arrays([self._word_ids.filter(indices.is_valid()), *new_ids])
        if (
            self._words.nbytes + self._word_ids.nbytes + new_words.nbytes
            <= _CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 `texts` and the end offset of each text's ids."""
        if self._break_id is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )


def encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode binary `text` a few megabytes at a time. Yield rows, ids with `end_id` after each text, and end offsets."""
    for batch in batches:
        for start, stop in batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BATCH_BYTES
        ):
            ids, ends = encoder.encode(batch["text"][start:stop])
            yield batch[start:stop], np.insert(ids, ends, end_id), ends + np.arange(
                1, len(ends) + 1
            )
            # Arrow would otherwise retain its working memory, which is several times the size of the texts.
            pa.default_memory_pool().release_unused()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_encoder_loader(
    spark: SparkSession, path: str, specials_as_text: bool = False
) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to load the `TextEncoder` for the `tokenizers` file at `path`.

    Only the file contents (a few megabytes) are broadcast. Each worker caches its encoder in the broadcast value and
    reuses it across tasks. With `specials_as_text`, special token strings are encoded as ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def load_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["definition"], specials_as_text
            )
        return broadcast.value["encoder"]

    return load_encoder
