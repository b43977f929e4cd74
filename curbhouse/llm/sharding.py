"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: a fast and reliable software network load balancer" (NSDI 2016). Each
shard has its own permutation of the lookup table's slots, and shards claim their next free slot in
round-robin order. Slot counts therefore differ by at most one, and few slots are reassigned when a
shard is added or removed. Assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from curbhouse.sources.store import Release, Store

SHARDED_TABLE = "documents"
TABLE_SIZE = 65_537

# Capped because the table is broadcast. This supports 10,000 shards with at most 1% size skew.
MAX_TABLE_SIZE = 1 << 20


def shard_names(shard_count: int) -> list[str]:
    """Return shard names that are stable as the count grows, so existing shards keep their slots."""
    return [f"shard-{index:05d}" for index in range(shard_count)]


def build_lookup_table(
    shards: Iterable[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Build the slot-to-shard lookup table. Input order and duplicate names have no effect.

    ``table_size`` must be prime so that every step size visits all slots. Keep it constant across
    runs, since it determines which slot a row hashes to.
    """
    names = sorted(set(shards))
    if not 1 <= len(names) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"Need 1 <= shards <= table_size <= {MAX_TABLE_SIZE}")
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, isqrt(table_size) + 1)
    ):
        raise ValueError(f"The table size {table_size} is not prime")

    shard_by_slot: dict[int, str] = {}
    preferences = {name: _preferred_slots(name, table_size) for name in names}
    for name in islice(cycle(names), table_size):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(table_size)]


def with_shards(
    df: DataFrame,
    shards: Iterable[str],
    key_columns: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based only on each row's ``key_columns``.

    No rows are dropped. Rows with equal keys, including null keys, go to the same shard. The
    default key spreads a large source or duplicate cluster across all shards.
    """
    lookup_data = {
        "shard": build_lookup_table(shards, table_size),
        "slot": range(table_size),
    }
    lookup = df.sparkSession.createDataFrame(pa.table(lookup_data))
    hashed = df.withColumn("slot", pmod(xxhash64(*key_columns), lit(table_size))).drop(
        "shard"
    )
    sharded = hashed.join(broadcast(lookup), hashed["slot"] == lookup["slot"], "left")
    return sharded.drop(lookup["slot"])


def write_shards(df: DataFrame, store: Store) -> Release:
    """Publish the rows partitioned by ``shard``. Large shards are written by multiple tasks."""
    draft = store.draft()
    draft.replace(SHARDED_TABLE, df, partition_by="shard")
    return draft.publish()


def _preferred_slots(name: str, table_size: int) -> Iterator[int]:
    offset, step = divmod(xxhash.xxh3_128_intdigest(name.encode()), 1 << 64)
    return (
        slot % table_size
        for slot in count(offset % table_size, step % (table_size - 1) + 1)
    )
