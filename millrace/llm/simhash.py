"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): two fingerprints within the Hamming
radius are guaranteed to match under at least one mask, so comparing only within buckets finds every such pair.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from millrace.llm.corpus import apply_text_udf
from millrace.llm.windows import batch_ranges
from millrace.operators.graphs import connected_components
from millrace.operators.joins import lookup
from millrace.operators.sizing import repartition_evenly
from millrace.storage.scratch import materialize

_BITS = 64
_SEED = 42
_COMPARISON_BATCH_SIZE = 2**18


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, _SEED) for shingle in map(b" ".join, shingles)], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than `shingle_words`
    words is a single shingle. A null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words), LongType(), text
    )


def covering_masks(radius: int) -> list[int]:
    """Return `2 ** (radius + 1) - 1` signed masks such that any `radius` bits are all excluded by at least one mask.

    Each bit position and each mask is assigned a binary vector of length `radius + 1`. A mask keeps the bits whose dot
    product with its vector is odd, which is about half of them. `radius` vectors cannot span the space, so some mask's
    vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_vectors = random.Random(_SEED).sample(
        vectors, _BITS, counts=[-(-_BITS // len(vectors))] * len(vectors)
    )
    masks = (
        sum(
            (vec & mask_vec).bit_count() % 2 << bit
            for bit, vec in enumerate(bit_vectors)
        )
        for mask_vec in vectors
    )
    return [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]


def _buckets(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Group fingerprints into `members` lists so that any two that match under a mask share a list.

    Buckets larger than `tile_size` are salted into parts of about that size, and each pair of parts becomes a list.
    """
    masked = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask in covering_masks(radius))
    )
    entries = repartition_evenly(fingerprints, "fingerprint").select(
        "fingerprint", F.posexplode(masked).alias("mask", "bucket")
    )
    part_counts = entries.groupBy("mask", "bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_parts")
    )
    skewed_buckets = materialize(part_counts.filter("n_parts > 1"), "crowded_buckets")
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("n_parts"))
    other_salts = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1), salt
    )
    tiles = F.transform(
        other_salts,
        lambda other: F.least(salt, other) * F.col("n_parts") + F.greatest(salt, other),
    )
    return (
        lookup(entries, skewed_buckets, ["mask", "bucket"], spread_by=["fingerprint"])
        .withColumn("tile", F.explode_outer(tiles))
        .repartition("mask", "bucket", "tile")
        .groupBy("mask", "bucket", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so that every entry of `roots` points to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of the same-bucket pairs within `radius`, which has fewer edges than fingerprints."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(nodes))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        match_indices = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        _union_sets(roots, node_ids[match_indices], node_ids[match_indices + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"low_id": nodes[roots[has_parent]], "high_id": nodes[has_parent]}
    )


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        for start, stop in batch_ranges(
            buckets.value_lengths().to_numpy(), _COMPARISON_BATCH_SIZE
        ):
            yield _spanning_edges(buckets[start:stop], radius)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 2048
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Expects a materialized table of `doc_id` and `fingerprint`. Two fingerprints are connected if their Hamming distance
    is at most `max_distance`. Fingerprints are deduplicated first, so exact duplicates add no comparisons. Each task
    reduces its matching pairs to spanning edges, so the full set of pairs is never emitted as rows. `tile_size` limits
    how much a task compares at once and does not affect the result.
    """
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "distinct",
    )
    buckets = _buckets(distinct_df, max_distance, tile_size)
    edges = buckets.mapInArrow(
        partial(_links, radius=max_distance), "low_id long, high_id long"
    ).distinct()
    components = connected_components(edges).withColumnRenamed("id", "fingerprint")
    labelled_df = distinct_df.join(components, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "labelled",
    )
    component_ids = labelled_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    mapping_df = lookup(
        labelled_df, component_ids, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "component_id")
    clustered_df = lookup(
        fingerprints, mapping_df, ["fingerprint"], spread_by=["doc_id"]
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate cluster.

    Null and blank texts all have fingerprint 0, so they share a cluster. Duplicate rows are preserved. A row with a
    null id is assigned to a cluster but never determines its `component_id`. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    If several rows share an id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    kept_ids = cluster_near_duplicates(documents, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(materialize(kept_ids.select("doc_id"), "kept_ids"), "doc_id", "left_semi")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter("copy = 1")
        .select("row.*")
    )
