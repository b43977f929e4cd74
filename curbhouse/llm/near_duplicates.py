"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are merged first. Each distinct text becomes a vector of word shingles, weighted by
term frequency times ``1 + ln((1 + texts) / (1 + texts with the shingle))``, which downweights
boilerplate. However, the more near-duplicates a text has, the less their shared content weighs
relative to their edits. Each vector is therefore also weighted by term frequency alone, which is
independent of the rest of the corpus.

Consistent weighted samples for both weightings are banded into LSH buckets. Texts that share a
bucket are linked if their exact weighted Jaccard similarity meets the threshold under either
weighting. Each connected component is a duplicate cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbhouse.frames.basics import join_summary
from curbhouse.functions.records import named
from curbhouse.llm.blocks import Blocks, BlockSizes, store_in_blocks
from curbhouse.llm.buckets import MAX_SLICE_LOAD, cluster_buckets
from curbhouse.llm.messages import KeyCounts
from curbhouse.llm.shingles import Postings
from curbhouse.llm.weighted_minhash import band_keys, compute_signature
from curbhouse.llm.workers import text_or_empty
from curbhouse.scratch import materialize
from curbhouse.session import overridden_settings

# Every step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Weights are stored in single precision. A pair exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-6

_SKETCH_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "size": pa.int32(),
        "own_share": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters.

    With the defaults, the false negative rate is 1 in 14,000 at the threshold and 1 in a million
    at a similarity of 0.85. ``block_sizes`` and ``slice_load`` bound task memory without losing
    matches. In buckets larger than a slice, pairs that LSH would miss may still be found.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    block_sizes: BlockSizes = BlockSizes()
    slice_load: int = MAX_SLICE_LOAD


DEFAULTS = MinHashSettings()


def find_duplicate_clusters(
    documents: DataFrame, settings: MinHashSettings = DEFAULTS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its duplicate cluster.

    Matching ignores case and whitespace, so null, empty and blank texts form one cluster. A text
    shorter than one shingle only matches texts with the same words. Texts are never truncated.
    Duplicate rows and null ids are preserved; a cluster with only null ids has a null ``class_id``.
    """
    clusters = _cluster_by_digest(documents, settings).select("digest", "class_id")
    digests = documents.select("doc_id", _text_digest().alias("digest"))
    return digests.join(clusters, "digest").drop("digest")


def deduplicate_documents(
    documents: DataFrame, settings: MinHashSettings = DEFAULTS
) -> DataFrame:
    """Keep exactly one unchanged row per duplicate cluster, the one with the smallest id.

    See :func:`find_duplicate_clusters` for the matching rules.
    """
    canonical = _cluster_by_digest(documents, settings).where("is_first")
    keys_to_keep = canonical.select(
        struct(col("class_id").alias("doc_id"), "digest").alias("key")
    )
    keyed = documents.select(
        struct("doc_id", _text_digest().alias("digest")).alias("key"),
        struct("*").alias("row"),
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def _cluster_by_digest(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``digest`` and ``class_id`` per distinct text; ``is_first`` marks canonical texts."""
    distinct_texts = (
        documents.groupBy(text_or_empty())
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            "*", *named(digest=_text_digest(), text_id=monotonically_increasing_id())
        )
    )
    with overridden_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        blocks = store_in_blocks(distinct_texts, settings.block_sizes)
        sketches = materialize(_build_sketches(blocks, settings))
        components = cluster_buckets(
            sketches, settings.threshold - _ROUNDING_TOLERANCE, settings.slice_load
        )

    texts = blocks.rows.join(components, "text_id", "left").select(
        "doc_id", "digest", coalesce("component", "text_id").alias("component")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    canonical = texts.groupBy("component").agg(F.min(sort_key).alias("first"))
    return join_summary(texts, canonical, "component").select(
        "digest",
        *named(
            class_id=col("first.doc_id"), is_first=col("first.digest") == col("digest")
        ),
    )


def _build_sketches(blocks: Blocks, settings: MinHashSettings) -> DataFrame:
    """Compute the vector and LSH buckets of each text that overlaps others enough to match."""
    text_count = blocks.row_count
    sample_count = settings.bands * settings.samples_per_band

    def build_postings(texts: pa.Array) -> tuple[Postings, KeyCounts]:
        postings = Postings.of(texts, settings.shingle_words)
        return postings, postings.holders()

    def sketch_batch(
        batch: pa.RecordBatch, postings: Postings, frequencies: pa.Array
    ) -> pa.Table:
        sketches = []
        min_overlap = settings.threshold - _ROUNDING_TOLERANCE
        for vector in postings.vectors(frequencies.to_numpy(), text_count, min_overlap):
            signature = compute_signature(vector.shingles, vector.weights, sample_count)
            sketches.append(
                {
                    "text_id": batch["text_id"][vector.text].as_py(),
                    "size": len(vector.shingles),
                    "own_share": vector.own_share,
                    "shingles": vector.shingles.tobytes(),
                    "weights": vector.weights.tobytes(),
                    "buckets": band_keys(signature, len(signature) * settings.bands),
                }
            )
        return pa.Table.from_pylist(sketches, _SKETCH_SCHEMA)

    schema = from_arrow_schema(_SKETCH_SCHEMA)
    return blocks.look_up(
        build_postings, lambda shingles: pa.array(shingles.counts), sketch_batch, schema
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))
