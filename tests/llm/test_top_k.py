from __future__ import annotations

from importlib import resources
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from curbhouse.llm.queries import nearest_embeddings
from curbhouse.llm.top_k import SortedLists, quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_by_brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), n) for n, vector in candidates
        ]
        top_hits = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_hits, start=1)
        )


def test_nearest_embeddings_matches_reference_sql(spark, data_root):
    source = data_root / "sf0.001"
    sql = (
        resources.files("curbhouse.llm") / "sql" / "nearest_embeddings.sql"
    ).read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(str(source / "embeddings.parquet")).create_view(
            "embeddings"
        )
        assert_rows_equal(
            nearest_embeddings(spark, str(source)), connection.sql(sql).fetchall()
        )


def test_top_k_matches_brute_force_across_blocks_with_ties_and_duplicates(spark):
    rng = Random(1)
    rows = [
        (n, [rng.randint(-2, 2) if n % 3 else 1 for _ in range(4)]) for n in range(150)
    ]
    queries_df = create_dataframe(spark, VECTOR_SCHEMA, rows[::7])
    candidates_df = create_dataframe(spark, VECTOR_SCHEMA, rows + rows[:9])
    result_df = top_k(
        queries_df, candidates_df, 5, candidates_per_block=40, queries_per_block=8
    )
    assert_rows_equal(result_df, find_top_k_by_brute_force(rows[::7], rows, 5))


@pytest.mark.parametrize("offset", [0, 2300, 10**9, 17 * 10**8])
@settings(deadline=None)
@given(arrays(np.int64, (25, 3), elements=st.integers(-3, 3)), st.integers(1, 30))
def test_threshold_algorithm_returns_exact_top_k_and_scores(offset, deltas, k):
    vectors = offset + deltas
    ids, scores, _ = SortedLists(np.arange(25), vectors).best(vectors[0], k, excluded=0)
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(ids, scores)) == [
        hit[2:] for hit in find_top_k_by_brute_force(rows[:1], rows, k)
    ]


def test_threshold_algorithm_terminates_early():
    vectors = np.random.default_rng(1).normal(0, 100, (4000, 3)).astype(np.int64)
    query = np.array([5, -2, 1])
    _, scores, num_scored = SortedLists(np.arange(4000), vectors).best(query, 5)
    assert (
        scores.tolist() == sorted(vectors @ query, reverse=True)[:5]
        and num_scored < 1000
    )


def test_handles_edge_case_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (8, [3e38, 0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_dataframe(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors_df = with_conflicting_columns(quantize(embeddings_df))
    assert_rows_equal(
        top_k(vectors_df.filter("vec_id IN (1, 3, 4, 6)"), vectors_df, 5),
        [(1, 1, 8, 2**63 - 1), (1, 2, 2, 128 * 256), (1, 3, 3, 0)]
        + [(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 8, 0)],
    )


def test_handles_empty_inputs_self_matches_and_invalid_k(spark):
    single_df = create_dataframe(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_dataframe(spark, VECTOR_SCHEMA, [])
    assert all(
        top_k(*inputs, 5).isEmpty()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )
    assert_rows_equal(
        top_k(single_df, single_df, 5, exclude_own_id=False), [(1, 1, 1, 1)]
    )
    with pytest.raises(ValueError):
        top_k(single_df, single_df, 0)
