"""Cluster MinHash buckets into connected components, equivalent to verifying all pairs per bucket.

A pair only needs verifying while its texts are in different components, so most are skipped:

1. Compare each bucket's members with one pivot, its most representative text. This takes linear
   time and merges a group of near-duplicates of any size.
2. Group large buckets whose other members still span several components by their largest component,
   so that each group (``crowd``) is resolved once rather than once per band. Split it into small
   buckets of texts that share an edit and could match because of it (``crowds.py``).
3. Split each bucket that still spans several components into slices of bounded size, usually just
   one. A task takes two slices, compares only texts in different components, and emits just enough
   edges to connect them. Texts in the bucket's largest component are not compared with each other.

Let ``r`` be the weight of a text's unique shingles divided by the weight of those it shares with
any other text. The similarity of two texts is at most ``1 / (1 + r + r')``, so ``r`` is quantized
into a ``grade`` and pairs whose grades sum to more than a limit are pruned. This avoids comparing
large groups of variants that all fall just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbhouse.frames.basics import join_summary
from curbhouse.frames.components import connected_components
from curbhouse.functions.records import named, make_struct
from curbhouse.llm.arrays import lengths_to_offsets
from curbhouse.llm.crowds import split_hot_buckets
from curbhouse.llm.weighted_minhash import similarity, unpack_vectors
from curbhouse.scratch import materialize

# Approximate number of shingles per slice. Each text counts as at least _MIN_LOAD shingles.
MAX_SLICE_LOAD = 300_000
_MIN_LOAD = 1000

# Two texts can match only if their grades sum to at most this value.
_GRADES = 16

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def cluster_buckets(
    sketches: DataFrame, threshold: float, slice_load: int
) -> DataFrame:
    """Assign each sketched ``text_id`` a ``component``, identified by one of its member text ids.

    A sketch has the ``size``, ``shingles``, ``weights`` and ``own_share`` of a text's vector, and
    its ``buckets``. ``weights`` may hold several concatenated weightings. A match under any of them
    creates an edge, and ``own_share`` is then the minimum across weightings. ``sketches`` is read
    several times, so it should be materialized.
    """
    vectors = sketches.select("text_id", "shingles", "weights")
    candidates = materialize(_find_pivot_candidates(sketches, threshold))
    pivot_components = connected_components(
        _find_pivot_edges(candidates, vectors, threshold)
    )
    singletons = sketches.select("text_id", col("text_id").alias("component"))
    components = materialize(_apply_merges(singletons, pivot_components))

    unresolved = materialize(
        _find_unresolved_buckets(candidates.join(components, "text_id"), slice_load)
    )
    return _apply_merges(
        components,
        connected_components(
            _find_bucket_edges(unresolved, vectors, threshold, slice_load)
        ),
    )


def _find_pivot_candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the members that may match their bucket's ``pivot``, the text of lowest ``own_share``.

    Pruned members cannot match any other member of the bucket.
    """
    unique_to_shared_ratio = col("own_share") / (1 - col("own_share"))
    grade = floor(_GRADES * unique_to_shared_ratio / (1 / threshold - 1))
    members = sketches.select(
        "text_id",
        "own_share",
        *named(grade=grade, load=greatest("size", lit(_MIN_LOAD))),
        explode("buckets").alias("bucket"),
    )
    pivot = F.min(struct("own_share", "text_id", "grade"))
    pivots = members.groupBy("bucket").agg(*named(pivot=pivot, members=count("*")))
    return (
        join_summary(members, pivots.filter(col("members") > 1), "bucket")
        .filter(col("text_id") != col("pivot.text_id"))
        .filter(col("grade") + col("pivot.grade") <= _GRADES)
        .select(
            "bucket", col("pivot.text_id").alias("pivot"), "text_id", "grade", "load"
        )
    )


def _find_pivot_edges(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = map(
                similarity, *unpack_vectors(batch), *unpack_vectors(batch, "pivot_")
            )
            is_match = np.fromiter(similarities, float) >= threshold
            yield pa.record_batch(
                [batch["pivot"], batch["text_id"]], _EDGE_SCHEMA
            ).filter(is_match)

    pairs = candidates.select("pivot", "text_id").distinct()
    return (
        pairs.join(vectors, "text_id")
        .join(vectors.toDF("pivot", "pivot_shingles", "pivot_weights"), "pivot")
        .mapInArrow(verify_pairs, "a long, b long")
    )


def _find_unresolved_buckets(members: DataFrame, slice_load: int) -> DataFrame:
    """Return the members of buckets that span several components, each with its slice ``kind``.

    Buckets with identical members, which different bands often produce, are deduplicated. Buckets
    that fit in one slice are not split by grade. The rest get their largest component as ``crowd``.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        *named(load=F.sum("load"), roster=bit_xor(xxhash64("text_id", "grade")))
    )
    largest = F.max(struct("load", "component"))
    buckets = (
        component_stats.groupBy("bucket")
        .agg(*named(total=F.sum("load"), roster=bit_xor("roster"), largest=largest))
        .filter(col("total") > col("largest.load"))
        .groupBy("roster", "total", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_large = col("total") > slice_load
    kind = make_struct(
        grade=when(is_large, col("grade")).otherwise(0),
        in_largest=col("component") == col("largest.component"),
    )
    crowd_id = when(is_large, col("largest.component"))
    joined = join_summary(members, buckets, "bucket")
    return joined.select(
        "bucket", "text_id", "component", "load", *named(kind=kind, crowd=crowd_id)
    )


def _find_bucket_edges(
    members: DataFrame, vectors: DataFrame, threshold: float, slice_load: int
) -> DataFrame:
    """Return edges that connect the components of all similar pairs in the unresolved buckets."""

    def compare_slices(bucket_members: DataFrame) -> DataFrame:
        tiles = _tiles(bucket_members, vectors, slice_load).groupBy(
            "bucket", "first_slice", "second_slice"
        )
        return tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold), "a long, b long"
        )

    hot_members = members.filter(isnotnull("crowd")).select(
        "crowd", "text_id", "component", "load"
    )
    if hot_members.isEmpty():
        return compare_slices(members)
    centre_edges, edit_buckets = split_hot_buckets(
        materialize(hot_members.distinct()), vectors, threshold
    )
    graded = edit_buckets.withColumn(
        "grade", when(col("distant"), _GRADES).otherwise(0)
    )
    refined = materialize(_find_unresolved_buckets(materialize(graded), slice_load))
    return centre_edges.union(
        compare_slices(members.filter(isnull("crowd")).unionByName(refined))
    )


def _tiles(members: DataFrame, vectors: DataFrame, slice_load: int) -> DataFrame:
    """Join each member to its vector and replicate it for every slice pair (tile) it belongs to."""
    slice_count = least(ceil(F.sum("load") / slice_load), count("*"))
    layouts = (
        members.groupBy("bucket", "kind")
        .agg(slice_count.alias("slices"))
        .groupBy("bucket")
        .agg(map_from_entries(collect_list(struct("kind", "slices"))).alias("layout"))
    )
    kind = col("kind")
    other_kind = col("other_kind")

    def encode_slice_id(kind: Column, index: Column) -> Column:
        return 2 * (index * (_GRADES + 1) + kind["grade"]) + kind["in_largest"].cast(
            "int"
        )

    own_slice = encode_slice_id(kind, pmod(xxhash64("text_id"), col("layout")[kind]))
    other_slice = encode_slice_id(other_kind, col("other_number"))
    return (
        join_summary(members, layouts, "bucket")
        .join(vectors, "text_id")
        .select("*", explode("layout").alias("other_kind", "other_slices"))
        .filter(kind["grade"] + other_kind["grade"] <= _GRADES)
        .filter(~(kind["in_largest"] & other_kind["in_largest"]))
        .withColumn("other_number", explode(sequence(lit(0), col("other_slices") - 1)))
        .select(
            "bucket",
            *named(
                first_slice=least(own_slice, other_slice),
                second_slice=greatest(own_slice, other_slice),
                slice=own_slice,
            ),
            "component",
            "shingles",
            "weights",
        )
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges that connect the components of all similar pairs across a tile's two slices."""
    tile = tile.sort_by("slice")
    first_end = int((tile["slice"].to_numpy() == tile["first_slice"][0].as_py()).sum())
    second_start = int(
        (tile["slice"].to_numpy() < tile["second_slice"][0].as_py()).sum()
    )
    shingles, weights = unpack_vectors(tile)
    offsets = lengths_to_offsets(list(map(len, shingles)))
    vocabulary, shingle_ids = np.unique(np.concatenate(shingles), return_inverse=True)
    weights = np.concatenate(weights, axis=1).astype(float)
    totals = np.add.reduceat(weights, offsets[:-1], axis=1)

    components = tile["component"].to_numpy().copy()
    edges = []
    dense_weights = np.zeros(len(vocabulary))
    for i in range(first_end):
        candidates = slice(max(i + 1, second_start), len(tile))
        in_other_component = components[candidates] != components[i]
        if not in_other_component.any():
            continue
        text_span = slice(offsets[i], offsets[i + 1])
        candidate_span = slice(offsets[candidates.start], None)
        is_similar = np.zeros_like(in_other_component)
        for weighting, total in zip(weights, totals):
            dense_weights[shingle_ids[text_span]] = weighting[text_span]
            min_weights = np.minimum(
                dense_weights[shingle_ids[candidate_span]], weighting[candidate_span]
            )
            dense_weights[shingle_ids[text_span]] = 0
            overlaps = np.add.reduceat(
                min_weights, offsets[candidates] - candidate_span.start
            )
            is_similar |= overlaps >= threshold * (
                total[i] + total[candidates] - overlaps
            )
        for other_component in np.unique(
            components[candidates][in_other_component & is_similar]
        ):
            edges.append({"a": components[i], "b": other_component})
            components[components == other_component] = components[i]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _apply_merges(classes: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel the texts of every component that was merged into another."""
    component_mapping = merges.select(
        *named(component=col("node"), merged=col("component"))
    )
    joined = classes.join(component_mapping, "component", "left")
    return joined.select("text_id", coalesce("merged", "component").alias("component"))
