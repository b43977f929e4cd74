"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Candidates and
queries are hash-partitioned into blocks of bounded size. Each task sorts one candidate block along
every dimension, then scans those lists for each query until no unseen vector can beat the k-th
result. The per-block top-k results are then merged.
"""

from __future__ import annotations

from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from curbhouse.frames.basics import top_per_group
from curbhouse.llm.workers import ship_library

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096

# Integer dot products use the fastest dtype guaranteed to represent every sum exactly.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.int64: 2**62}
_LONG = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding`` component.

    Null and non-finite components become null, which excludes the vector from searches.
    """

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return embeddings.select(
        "vec_id", transform("embedding", quantize_component).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped, and the rest are deduplicated. Short vectors are
    zero-padded. Scores are exact, but clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(candidates.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = ceil(max(queries.count(), 1) / queries_per_block)
    n_candidate_blocks = ceil(max(candidates.count(), 1) / candidates_per_block)

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = []
        if query_table.num_rows and candidate_table.num_rows:
            index = SortedLists(
                candidate_table["vec_id"].to_numpy(), _to_matrix(candidate_table)
            )
            for query_id, query in zip(
                query_table["vec_id"].to_pylist(), _to_matrix(query_table)
            ):
                ids, scores, _ = index.best(
                    query, k, query_id if exclude_own_id else None
                )
                hits += [(query_id, *hit) for hit in zip(ids.tolist(), scores.tolist())]
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, 3).T), schema=_HIT_SCHEMA
        )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_blocks(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        return df.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        ).groupBy("row", "column")

    hits = (
        group_by_blocks(
            queries, hash_to_block(n_query_blocks), explode_blocks(n_candidate_blocks)
        )
        .cogroup(
            group_by_blocks(
                candidates,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """Index over a block of vectors, sorted by each dimension in descending and ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors_as = cache(vectors.astype)
        self._magnitudes = np.abs(vectors.astype(float)).max(axis=0)
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending[:, ::-1], ascending])

    def best(
        self, query: np.ndarray, k: int, excluded: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` vectors, and the number of vectors scored."""
        _, n_dims, n_vectors = self._lists.shape
        query = np.append(query, np.zeros(n_dims, np.int64))[:n_dims]
        score_bound = np.abs(query.astype(float)) @ self._magnitudes
        dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if score_bound < limit
            ),
            object,
        )
        vectors = self._vectors_as(dtype)
        query = query.astype(dtype)
        dimensions = np.flatnonzero(query)
        directions = (query[dimensions] < 0).astype(int)
        is_unseen = self._ids != excluded
        ids = self._ids[:0]
        scores = np.empty(0, np.int64)
        n_scored = 0
        depth = 0

        while is_unseen.any():
            # Double the sorted-access depth each round, then score new vectors by random access.
            next_depth = min(2 * depth + k, n_vectors)
            scanned = self._lists[directions, dimensions, depth:next_depth]
            is_scanned = np.full(n_vectors, not len(dimensions))
            is_scanned[scanned] = True
            new_indices = np.flatnonzero(is_scanned & is_unseen)
            is_unseen[new_indices], n_scored, depth = (
                False,
                n_scored + len(new_indices),
                next_depth,
            )

            new_scores = _to_int64(vectors.take(new_indices, axis=0) @ query)
            meets_cutoff = new_scores >= (scores[-1] if len(ids) == k else _LONG.min)
            ids = np.concatenate([ids, self._ids[new_indices[meets_cutoff]]])
            scores = np.concatenate([scores, new_scores[meets_cutoff]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]

            # Compare strictly: an unseen vector tied with the k-th score could have a smaller id.
            (threshold,) = _to_int64(
                vectors[scanned[:, -1], dimensions][None] @ query[dimensions]
            )
            if len(ids) == k and scores[-1] > threshold:
                break
        return ids, scores, n_scored


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda value: value.isNotNull()
    )
    typed_columns = col("vec_id").cast("long"), col("vector").cast("array<long>")
    return df.filter(is_valid).select(*typed_columns).distinct()


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _to_int64(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        values = np.clip(values, _LONG.min, _LONG.max)
    return values.astype(np.int64)
