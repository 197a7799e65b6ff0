"""A distributed count-min sketch for finding candidate duplicate keys across many senders.

A count-min sketch (Cormode and Muthukrishnan, 2005) never underestimates. It must grow with the data to stay useful,
so it is sharded by key range and is never collected or broadcast. Each sender builds a sparse sketch of its own keys
and sends one partial sketch (a "part") per range, at four bytes per key. Each shard merges the parts it receives and
responds with one bit per key.

With very many shards, each part would contain only one or two keys. To avoid this, a sender addresses at most
`fan_out` ranges, and relays merge several senders' parts for a wide range before splitting them into subranges.
Responses follow the same path in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.windows import ODD_MULTIPLIER, to_binary_array, run_start_mask

PARTS_SCHEMA = "range int, sender int, keys binary"

_RESPONSE_SCHEMA = "range int, sender int, repeated binary"
_SHARD_KEY_SPACE = 2**32
_DEPTH = 3
_COUNTERS_PER_KEY = 6
_REPEAT_THRESHOLD = 2


def _from_binary_array(
    values: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array and its row offsets. Inverse of `to_binary_array`."""
    array = values.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
        (bounds - bounds[0]) // np.dtype(dtype).itemsize,
    )


def _bit_offsets(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bit offset and each part's byte bounds in a bitmap where every part is byte-aligned."""
    sizes = np.diff(bounds)
    byte_bounds = np.concatenate([[0], np.cumsum((sizes + 7) // 8)])
    return (
        np.arange(bounds[-1]) + np.repeat(8 * byte_bounds[:-1] - bounds[:-1], sizes),
        byte_bounds,
    )


def _key_dtype(range_size: int) -> type:
    return np.uint32 if range_size == _SHARD_KEY_SPACE else np.uint64


class SparseSketch:
    """One sender's sketch: sorted keys, capped at two occurrences each and partitioned into ranges of `range_size`."""

    def __init__(self, keys: np.ndarray, range_size: int):
        self._order = np.argsort(keys)
        keys = keys[self._order]
        self._is_listed = np.ones(len(keys), bool)
        self._is_listed[_REPEAT_THRESHOLD:] = (
            keys[_REPEAT_THRESHOLD:] != keys[:-_REPEAT_THRESHOLD]
        )
        ranges = (keys[self._is_listed] // np.uint64(range_size)).astype(np.int32)
        self._listed = keys[self._is_listed].astype(_key_dtype(range_size))
        self._bounds = np.append(np.flatnonzero(run_start_mask(ranges)), len(ranges))
        self._ranges = ranges[self._bounds[:-1]]

    def parts(self, sender: pa.Scalar) -> pa.Table:
        """Serialize the sketch as one `PARTS_SCHEMA` row per non-empty key range."""
        senders = pa.repeat(sender, len(self._ranges))
        return pa.table(
            {
                "range": self._ranges,
                "sender": senders,
                "keys": to_binary_array(self._listed, self._bounds),
            }
        )

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Decode the `responses` to this sketch's parts into a mask of candidate duplicates, in input key order."""
        flags = np.empty(len(self._order), bool)
        if len(flags):
            bits, _ = _from_binary_array(
                responses.sort_by("range")["repeated"], np.uint8
            )
            flags[self._order] = np.unpackbits(bits)[_bit_offsets(self._bounds)[0]][
                np.cumsum(self._is_listed) - 1
            ]
        return flags


def estimate_counts(keys: np.ndarray) -> np.ndarray:
    """Estimate the count of each of a shard's `keys`. Counters saturate at two, which suffices to detect duplicates."""
    n_counters = np.uint64(_COUNTERS_PER_KEY * len(keys))
    estimates = np.full(len(keys), _REPEAT_THRESHOLD, np.uint8)
    for row in range(_DEPTH):
        buckets = keys * np.uint64(pow(ODD_MULTIPLIER, row + 1, 2**64))
        buckets >>= np.uint64(32)
        buckets *= n_counters
        buckets = (buckets >> np.uint64(32)).astype(np.uint32)
        counters = np.zeros(n_counters, np.uint8)
        sorted_buckets = np.sort(buckets)
        counters[sorted_buckets] = 1
        counters[sorted_buckets[~run_start_mask(sorted_buckets)]] = _REPEAT_THRESHOLD
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _build_responses(
    parts: pa.Table, bounds: np.ndarray, is_repeated: np.ndarray
) -> pa.Table:
    bit_offsets, byte_bounds = _bit_offsets(bounds)
    flags = np.zeros(8 * byte_bounds[-1], bool)
    flags[bit_offsets] = is_repeated
    return parts.select(["range", "sender"]).append_column(
        "repeated", to_binary_array(np.packbits(flags), byte_bounds)
    )


def _query_shard(parts: pa.Table) -> pa.Table:
    keys, bounds = _from_binary_array(parts["keys"], np.uint32)
    return _build_responses(parts, bounds, estimate_counts(keys) >= _REPEAT_THRESHOLD)


@dataclass(frozen=True)
class ShardedSketch:
    """Sharding layout of a count-min sketch. Aim for a few million keys per shard."""

    n_shards: int
    n_tasks: int
    fan_out: int

    @property
    def _widest_range(self) -> int:
        shards_per_range = 1
        while self.n_shards > shards_per_range * self.fan_out:
            shards_per_range *= self.fan_out
        return shards_per_range * _SHARD_KEY_SPACE

    def of_sender(self, hashes: np.ndarray) -> SparseSketch:
        """Build a sparse sketch from one sender's 64-bit hashes."""
        return SparseSketch(
            hashes % np.uint64(self.n_shards * _SHARD_KEY_SPACE), self._widest_range
        )

    def answers(self, parts: DataFrame) -> DataFrame:
        """Return one response per row, given the `parts` of all senders. Senders must be numbered from 0."""
        return self._answers(
            parts,
            self._widest_range,
            -(-self.n_shards * _SHARD_KEY_SPACE // self._widest_range),
        )

    def _answers(
        self, parts: DataFrame, range_size: int, parts_per_sender: int
    ) -> DataFrame:
        if range_size == _SHARD_KEY_SPACE:
            shards = parts.repartitionById(
                min(self.n_tasks, self.n_shards), "range"
            ).groupBy("range")
            return shards.applyInArrow(_query_shard, _RESPONSE_SCHEMA)
        subrange_size = range_size // self.fan_out

        def relay_parts(group: pa.Table) -> pa.Table:
            return SparseSketch(
                _from_binary_array(group["keys"], np.uint64)[0], subrange_size
            ).parts(group["relay"][0])

        def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            keys, bounds = _from_binary_array(group["keys"], np.uint64)
            return _build_responses(
                group, bounds, SparseSketch(keys, subrange_size).repeated(responses)
            )

        # Each relay receives as many parts as one sender emits, so it holds about as many keys as a sender.
        relayed = parts.withColumn(
            "relay", F.expr(f"int(sender DIV {parts_per_sender})")
        )
        relays = relayed.repartition(self.n_tasks, "range", "relay").groupBy(
            "range", "relay"
        )
        responses = self._answers(
            relays.applyInArrow(relay_parts, PARTS_SCHEMA), subrange_size, self.fan_out
        )
        by_relay = responses.withColumn(
            "wider", F.expr(f"int(range DIV {self.fan_out})")
        ).groupBy("wider", "sender")
        return relays.cogroup(by_relay).applyInArrow(relay_responses, _RESPONSE_SCHEMA)
