from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from curbhouse.llm.sharding import (
    SHARDED_TABLE,
    build_lookup_table,
    shard_names,
    with_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, get_final_plan


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(100))
    assert set(Counter(lookup_table).values()) == {655, 656}
    assert build_lookup_table(2 * shard_names(100)[::-1]) == lookup_table


def test_removing_shard_reassigns_few_slots_from_other_shards():
    names = shard_names(20)
    assignments = zip(
        build_lookup_table(names), build_lookup_table(names[:7] + names[8:])
    )
    assert (
        sum(before not in (after, names[7]) for before, after in assignments)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (3, 9), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(shards), size)


@pytest.mark.usefixtures("without_broadcast")
def test_distributes_rows_evenly_without_shuffle(spark):
    sharded_df = with_shards(
        spark.range(16_000).toDF("doc_id"), shard_names(8), table_size=1009
    )
    assert "hashpartitioning" not in get_final_plan(sharded_df)
    assert all(
        1800 < count < 2200
        for _, count in sharded_df.groupBy("shard").count().collect()
    )


def test_writes_edge_case_documents_to_assigned_shards(odd_documents, store):
    sharded_df = with_shards(odd_documents, shard_names(3), table_size=13)
    assert sorted(sharded_df.columns) == sorted(odd_documents.columns)
    write_shards(sharded_df, store)
    release = write_shards(sharded_df, store)
    rows = release.read(SHARDED_TABLE).collect()
    lookup_table = build_lookup_table(shard_names(3), 13)
    assert_rows_equal([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({row.shard for row in rows if row.doc_id == 50}) == 1
    assert len(list(Path(*release.paths(SHARDED_TABLE)).glob("shard=*"))) == 3


def test_empty_input_writes_empty_table(no_documents, store):
    sharded_df = with_shards(no_documents, shard_names(3), table_size=13)
    assert write_shards(sharded_df, store).read(SHARDED_TABLE).isEmpty()
