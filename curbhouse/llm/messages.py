"""Batched key lookup requests and responses, each serialized into a single row for a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from curbhouse.llm.arrays import (
    change_mask,
    hash_strings,
    list_array,
    lengths_to_offsets,
    string_array,
    string_bytes,
)

# A response has the same sender and receiver as its request.
MESSAGE_SCHEMA = "sender long, receiver long, content array<binary>"
_ARROW_SCHEMA = pa.schema(
    {"sender": "int64", "receiver": "int64", "content": pa.list_(pa.binary())}
)

_STRINGS, _LISTS = b"strings", b"lists"


class KeyCounts(NamedTuple):
    """Distinct strings or 64-bit hashes, with a count for each."""

    distinct: pa.Array
    counts: np.ndarray


def build_requests(
    keys: KeyCounts, sender: int, first_receiver: int, num_partitions: int
) -> pa.Table:
    """Hash-partition the keys over consecutive receivers, with one request per non-empty partition."""
    order, partition_ids = _partition_keys(keys.distinct, num_partitions)
    starts = np.flatnonzero(change_mask(partition_ids))
    runs = np.split(order, starts)[1:]
    payloads = ([keys.distinct.take(run), pa.array(keys.counts[run])] for run in runs)
    return _serialize_messages(
        np.full(len(starts), sender), first_receiver + partition_ids[starts], payloads
    )


def merged(requests: pa.Table) -> KeyCounts:
    """Deduplicate the keys across requests and sum their counts."""
    return _merge_requests(requests)[0]


def build_responses(
    requests: pa.Table, resolve: Callable[[KeyCounts], pa.Array]
) -> pa.Table:
    """Look up the merged keys with ``resolve`` and build one response per request."""
    keys, request_indices = _merge_requests(requests)
    resolved = resolve(keys)
    return _serialize_messages(
        requests["sender"],
        requests["receiver"],
        ([resolved.take(indices)] for indices in request_indices),
    )


def values(keys: KeyCounts, responses: pa.Table, num_partitions: int) -> pa.Array:
    """Return the values in key order, given all responses to :func:`build_requests` for the keys."""
    order, _ = _partition_keys(keys.distinct, num_partitions)
    inverse_order = np.empty(len(order), np.int64)
    inverse_order[order] = np.arange(len(order))
    return pa.concat_arrays(
        [resolved for resolved, in _deserialize_messages(responses.sort_by("receiver"))]
    ).take(inverse_order)


def _partition_keys(
    keys: pa.Array, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by partition, and the sorted partition ids.

    Partitions cover equal hash ranges. The sorted key order is independent of the input order.
    """
    hashes = hash_strings(keys) if pa.types.is_string(keys.type) else keys.to_numpy()
    partition_ids = (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).astype(np.int64)
    order = pc.sort_indices(keys).to_numpy()
    order = order[np.argsort(partition_ids[order], kind="stable")]
    return order, partition_ids[order]


def _merge_requests(requests: pa.Table) -> tuple[KeyCounts, list[pa.Array]]:
    """Return the merged key counts and each request's indices into them."""
    keys, counts = zip(*_deserialize_messages(requests))
    encoded = pa.concat_arrays(keys).dictionary_encode()
    totals = np.bincount(encoded.indices, pa.concat_arrays(counts)).astype(np.int64)
    bounds = pairwise(lengths_to_offsets(list(map(len, keys))))
    return KeyCounts(encoded.dictionary, totals), [
        encoded.indices[start:end] for start, end in bounds
    ]


def _serialize_messages(
    senders: Iterable, receivers: Iterable, payloads: Iterable[list[pa.Array]]
) -> pa.Table:
    """Serialize each message to a row, grouping bytes by significance for much better compression."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_numeric(values: np.ndarray) -> bytes:
        byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        return values.dtype.char.encode() + compress(byte_planes.tobytes())

    def pack(array: pa.Array) -> list[bytes]:
        if pa.types.is_string(array.type):
            return [_STRINGS, *map(encode_numeric, string_bytes(array))]
        if pa.types.is_list(array.type):
            return [_LISTS, *pack(array.value_lengths()), *pack(array.flatten())]
        return [encode_numeric(array.to_numpy())]

    packed = [[part for array in arrays for part in pack(array)] for arrays in payloads]
    return pa.table([senders, receivers, packed], schema=_ARROW_SCHEMA)


def _deserialize_messages(table: pa.Table) -> Iterator[list[pa.Array]]:
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_numeric(packed: bytes) -> np.ndarray:
        dtype = np.dtype(chr(packed[0]))
        byte_planes = np.frombuffer(decompress(packed[1:]), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return np.ascontiguousarray(byte_planes.T).reshape(-1).view(dtype)

    def unpack(first: bytes, rest: Iterator[bytes]) -> pa.Array:
        if build_array := {_STRINGS: string_array, _LISTS: list_array}.get(first):
            return build_array(decode_numeric(next(rest)), decode_numeric(next(rest)))
        return pa.array(decode_numeric(first))

    for parts in map(iter, table["content"].to_pylist()):
        yield [unpack(first, parts) for first in parts]
