"""Split a large group of similar texts (a ``crowd``) into small buckets by edit, losing no matches.

Each text is encoded as edits to the group's consensus vector: the weight that it is missing and the
weight that it adds. For threshold ``t``, its contribution to the required overlap, ``need``, is::

    missing weight + t / (1 + t) * text weight - consensus weight / 2

Two texts match if and only if the weight of their shared edits is at least their summed ``need``:

- Two texts that match without a shared edit both match the centre, the text with minimum ``need``.
- Any other match is found in the bucket of the pair's rarest shared edit, as in prefix filtering.
  There, each text's ``need`` is at most the other's slack, ``room``: the weight of that edit and
  all more frequent ones, minus its own ``need``.

This holds for any consensus vector and edit order, so sampling to estimate them only affects cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbhouse.frames.basics import join_summary
from curbhouse.functions.records import named
from curbhouse.llm.weighted_minhash import unpack_vectors
from curbhouse.scratch import materialize

# Approximate consensus sample size, in shingles or in texts, whichever gives the larger sample.
_SAMPLE_LOAD = 300_000
_SAMPLE_TEXTS = 8

_EDIT_SCHEMA = pa.schema(
    {
        "crowd": pa.int64(),
        "text_id": pa.int64(),
        "component": pa.int64(),
        "load": pa.int32(),
        "weighting": pa.int32(),
        "need": pa.float64(),
        "edit": pa.list_(pa.int64()),
        "room": pa.list_(pa.float64()),
    }
)


def split_hot_buckets(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges to each group's centre, and buckets covering all other cross-component matches.

    ``members`` has one row per ``crowd`` and ``text_id``, with its ``component`` and ``load``, and
    should be materialized. Two texts that are both flagged ``distant`` in a bucket do not need to
    be compared there.
    """
    encoded = materialize(
        join_summary(members, _build_consensus_vectors(members, vectors), "crowd")
        .join(vectors, "text_id")
        .mapInArrow(
            lambda batches: _encode_as_edits(batches, threshold),
            from_arrow_schema(_EDIT_SCHEMA),
        )
    )
    group_keys = ["crowd", "weighting"]
    centre = F.min(struct("need", "text_id", "component")).alias("centre")
    with_centre = join_summary(
        encoded, encoded.groupBy(group_keys).agg(centre), group_keys
    )

    component = col("component")
    centre_component = col("centre.component")
    min_required_overlap = col("centre.need")
    matches_centre = col("need") + min_required_overlap <= 0
    edges = with_centre.where(matches_centre).select(
        *named(a=component, b=centre_component)
    )

    # Texts in the centre's component only have to be compared with texts outside it, whose required
    # overlap is too high to match the centre.
    in_centre_component = matches_centre | (component == centre_component)
    min_slack = when(in_centre_component, -min_required_overlap).otherwise(
        min_required_overlap
    )
    prefix_edits = F.filter(
        arrays_zip("edit", "room"), lambda entry: entry["room"] >= min_slack
    )
    entries = with_centre.withColumn("entry", explode(prefix_edits)).select(
        xxhash64(*group_keys, "entry.edit").alias("bucket"),
        "text_id",
        "load",
        "need",
        "entry.room",
        *named(
            inside=in_centre_component,
            component=when(in_centre_component, centre_component).otherwise(component),
        ),
    )
    return edges, _filter_matchable_entries(entries)


def _filter_matchable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose required overlap and slack could allow a match within their bucket."""
    required_overlap = col("need")
    slack = col("room")
    in_centre_component = col("inside")
    bucket_bounds = entries.groupBy("bucket").agg(
        *named(
            least_need=F.min(required_overlap),
            most_room=F.max(slack),
            least_outer_need=F.min(when(~in_centre_component, required_overlap)),
            most_outer_room=F.max(when(~in_centre_component, slack)),
        )
    )
    may_match_any = (slack >= col("least_need")) & (
        required_overlap <= col("most_room")
    )
    may_match_outside = (slack >= col("least_outer_need")) & (
        required_overlap <= col("most_outer_room")
    )
    return (
        join_summary(entries, bucket_bounds, "bucket")
        .where(when(in_centre_component, may_match_outside).otherwise(may_match_any))
        .select(
            "bucket",
            "text_id",
            "component",
            "load",
            (required_overlap > slack).alias("distant"),
        )
    )


def _build_consensus_vectors(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build each group's consensus vector and ``usual_edits`` from a bounded, non-empty sample."""
    sample_hash = xxhash64("text_id")
    stride = ceil(least(F.sum("load") / _SAMPLE_LOAD, count("*") / _SAMPLE_TEXTS))
    strides = members.groupBy("crowd").agg(
        *named(stride=stride, first_draw=F.min(sample_hash))
    )
    schema = (
        "crowd long, common_shingles binary, common_weights binary, usual_edits binary"
    )
    return (
        join_summary(members, strides, "crowd")
        .where(pmod(sample_hash, "stride") == pmod("first_draw", "stride"))
        .join(vectors, "text_id")
        .groupBy("crowd")
        .applyInArrow(_compute_consensus_vector, schema)
    )


def _compute_consensus_vector(sample: pa.Table) -> pa.Table:
    """Return the sample's median vector and the most frequent edits to it, most frequent last."""
    shingles, weights = unpack_vectors(sample)
    vocabulary, doc_freqs = np.unique(np.concatenate(shingles), return_counts=True)
    consensus_shingles = vocabulary[doc_freqs >= min(len(sample) / 2, doc_freqs.max())]
    dense_weights = [
        _lookup_weights(consensus_shingles, *vector)
        for vector in zip(shingles, weights)
    ]
    medians = np.sort(dense_weights, axis=0)[len(sample) // 2]

    edit_keys = [
        keys
        for vector in zip(shingles, weights)
        for keys, _ in _compute_edits(*vector, consensus_shingles, medians)
    ]
    edits, counts = np.unique(np.concatenate(edit_keys), return_counts=True)
    frequent_edits = edits[np.argsort(counts, kind="stable")][
        -2 * len(consensus_shingles) :
    ]
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "common_shingles": [consensus_shingles.tobytes()],
            "common_weights": [medians.astype(np.float32).tobytes()],
            "usual_edits": [frequent_edits.tobytes()],
        }
    )


def _encode_as_edits(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compute the required overlap, edits (rarest first) and their slack per text and weighting."""
    for batch in batches:
        members = batch.select(["crowd", "text_id", "component", "load"]).to_pylist()
        rows = []
        vectors = zip(*unpack_vectors(batch))
        consensus_vectors = zip(*unpack_vectors(batch, "common_"))
        for member, vector, consensus, packed_edits in zip(
            members, vectors, consensus_vectors, batch["usual_edits"]
        ):
            frequent_edits = np.frombuffer(packed_edits.as_buffer(), np.int64)
            totals = vector[1].sum(-1, float)
            consensus_totals = consensus[1].sum(-1, float)
            base_overlaps = threshold / (1 + threshold) * totals - consensus_totals / 2
            for weighting, (edits, deltas) in enumerate(
                _compute_edits(*vector, *consensus)
            ):
                required_overlap = base_overlaps[weighting] - deltas[deltas < 0].sum()
                order = _argsort_by_rarity(edits, frequent_edits)
                slack = np.abs(deltas)[order][::-1].cumsum()[::-1] - required_overlap
                edit_fields = {
                    "weighting": weighting,
                    "need": required_overlap,
                    "edit": edits[order],
                    "room": slack,
                }
                rows.append(member | edit_fields)
        yield pa.RecordBatch.from_pylist(rows, _EDIT_SCHEMA)


def _argsort_by_rarity(edits: np.ndarray, frequent_edits: np.ndarray) -> np.ndarray:
    """Return indices that sort ``edits`` consistently across texts, ``frequent_edits`` last."""
    _, indices, frequent_indices = np.intersect1d(
        edits, frequent_edits, assume_unique=True, return_indices=True
    )
    ranks = np.full(len(edits), -1)
    ranks[indices] = frequent_indices
    return np.lexsort((edits, ranks))


def _compute_edits(
    shingles: np.ndarray,
    weights: np.ndarray,
    consensus_shingles: np.ndarray,
    consensus_weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each weighting, yield a text's edit keys and nonzero weight deltas from the consensus."""
    all_shingles = np.union1d(shingles, consensus_shingles)
    deltas_by_weighting = _lookup_weights(
        all_shingles, shingles, weights
    ) - _lookup_weights(all_shingles, consensus_shingles, consensus_weights)
    for deltas in deltas_by_weighting:
        keys = np.where(deltas > 0, all_shingles, ~all_shingles).view(np.int64)
        yield keys[deltas != 0], deltas[deltas != 0]


def _lookup_weights(
    query_shingles: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(shingles, query_shingles).clip(max=len(shingles) - 1)
    return weights[:, indices].astype(float) * (shingles[indices] == query_shingles)
