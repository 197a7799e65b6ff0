"""Embedders: functions that add a `vector` column to documents. Documents with a null vector are excluded from search."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import normalize_text, trigrams
from millrace.functions.vectors import to_list_array
from millrace.storage.tables import Table

Embedder = Callable[[DataFrame], DataFrame]

VECTOR_TYPE = "array<float>"
TOKEN_SLOTS = 256


def _sum_into_slots(
    terms: pa.Array, slots: np.ndarray, weights: np.ndarray | None, dimensions: int
) -> pa.Array:
    """Sum `weights` by slot into one vector per list in `terms`. `slots` and `weights` are flattened across all lists."""
    flat_indices = pc.list_parent_indices(terms).to_numpy() * dimensions + slots
    return to_list_array(
        np.bincount(flat_indices, weights, len(terms) * dimensions)
        .astype(np.float32)
        .reshape(-1, dimensions)
    )


def hash_tokens(documents: DataFrame) -> DataFrame:
    """Embed documents as alphanumeric token counts, bucketed by first MD5 byte. This default embedder needs no model."""

    @F.arrow_udf(VECTOR_TYPE)
    def count_slots(slots: pa.Array) -> pa.Array:
        return _sum_into_slots(slots, slots.flatten().to_numpy(), None, TOKEN_SLOTS)

    tokens = F.regexp_extract_all(F.lower("combined"), F.lit(r"[\p{L}\p{N}]+"), 0)
    slots = F.transform(
        tokens,
        lambda token: F.conv(F.substring(F.md5(token), 1, 2), 16, 10).cast("int"),
    )
    return documents.withColumn("vector", count_slots(slots))


def model_embedder(
    load_model: Callable[[], Callable[[list[str]], Sequence]],
) -> Embedder:
    """Wrap a custom model as an embedder. `load_model` runs once per task and returns a function that embeds texts."""

    @F.arrow_udf(VECTOR_TYPE)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array(list(model(texts.to_pylist())), pa.list_(pa.float32()))

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and evaluate it twice.
    embed_once = embed.asNondeterministic()
    return lambda documents: documents.withColumn("vector", embed_once("combined"))


@dataclass(frozen=True)
class TrigramEmbedder:
    """TF-IDF over the character trigrams of each attribute, fitted to the master list.

    Trigrams tolerate typos and formatting differences, and IDF gives rare ones more weight. They are hashed into
    `BUCKETS` to bound the model size, then projected to `dimensions` with signed hashing, which preserves cosine
    similarity in expectation (Weinberger et al., "Feature Hashing for Large Scale Multitask Learning", 2009).
    """

    BUCKETS = 2**18
    _ALL_DOCUMENTS = -1

    weights: np.ndarray
    dimensions: int = 512

    @classmethod
    def _buckets(cls, documents: DataFrame) -> Column:
        def hash_attribute(name: str) -> Column:
            ngrams = trigrams(normalize_text(F.col("attributes")[name]))
            return F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(cls.BUCKETS)),
            )

        return F.array_distinct(
            F.concat(
                *map(hash_attribute, documents.schema["attributes"].dataType.names)
            )
        )

    @classmethod
    def fit(cls, documents: DataFrame, table: Table) -> TrigramEmbedder:
        """Write each bucket's document frequency to `table` and return the embedder loaded from it."""
        buckets = F.array_append(cls._buckets(documents), cls._ALL_DOCUMENTS)
        table.replace(
            documents.select(F.explode(buckets).alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        return cls.load(table)

    @classmethod
    def load(cls, table: Table) -> TrigramEmbedder:
        arrow_table = table.read().toArrow()
        doc_freqs = np.zeros(cls.BUCKETS + 1)
        doc_freqs[arrow_table["bucket"].to_numpy()] = arrow_table["count"].to_numpy()
        # Trigrams absent from the master list cannot match any entity, so they get zero weight.
        idf = np.log1p(doc_freqs[cls._ALL_DOCUMENTS] / np.maximum(doc_freqs, 1)) * (
            doc_freqs > 0
        )
        return cls(idf[: cls.BUCKETS].astype(np.float32))

    def __call__(self, documents: DataFrame) -> DataFrame:
        dimensions = self.dimensions
        signs = 1 - 2 * (np.arange(self.BUCKETS) // dimensions % 2)
        signed_weights = documents.sparkSession.sparkContext.broadcast(
            (self.weights * signs).astype(np.float32)
        )

        @F.arrow_udf(VECTOR_TYPE)
        def project(buckets: pa.Array) -> pa.Array:
            flat_buckets = buckets.flatten().to_numpy()
            return _sum_into_slots(
                buckets,
                flat_buckets % dimensions,
                signed_weights.value[flat_buckets],
                dimensions,
            )

        return documents.withColumn("vector", project(self._buckets(documents)))
