"""Homomorphic multiset hashes of documents.

Each paragraph (a non-empty line) is hashed to a wide vector, and a fingerprint is the sum of these
vectors modulo 2^16, as in Bellare and Micciancio, "A new paradigm for collision-free hashing"
(1997). A fingerprint depends on paragraph counts but not on their order, and can be updated for an
inserted or deleted paragraph without reading the rest of the document.

The first lanes take any value, which makes accidental collisions negligible. The others take 1 or
-1, so that the angle between two sums estimates the documents' paragraph overlap. Counts also wrap
around: 65,536 copies of a paragraph cancel out. Use this for change detection, not authentication.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from curbhouse.llm.workers import ship_library

FULL_LANES = 64
SIGN_LANES = 192
LANE = np.dtype("<i2")

_DIGEST_BYTES = FULL_LANES * LANE.itemsize + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096


def with_fingerprints(
    df: DataFrame, texts: Mapping[str, str] | None = None
) -> DataFrame:
    """Add binary fingerprint columns, by default a single ``fingerprint`` of ``text``.

    ``texts`` maps output column names to input columns. Null, empty and newline-only texts have
    an all-zero fingerprint. Texts are never truncated, and no rows are dropped.
    """
    ship_library(df.sparkSession)
    fingerprint_udf = arrow_udf(_compute_fingerprints, "binary")
    texts = texts or {"fingerprint": "text"}
    return df.withColumns(
        {name: fingerprint_udf(text_col) for name, text_col in texts.items()}
    )


def with_updated_fingerprint(
    df: DataFrame,
    output_col: str,
    fingerprint: Column | str,
    deleted: Column | str,
    inserted: Column | str,
) -> DataFrame:
    """Incrementally update a fingerprint with the paragraphs in ``deleted`` and ``inserted``.

    The output column is a struct of the new ``fingerprint`` and its similarity to the old one
    (``likeness``). A null in any of the three inputs is treated as having no paragraphs.
    """
    ship_library(df.sparkSession)
    update_udf = arrow_udf(_update_fingerprints, "fingerprint binary, likeness double")
    return df.withColumn(output_col, update_udf(fingerprint, deleted, inserted))


def with_similarity(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a similarity score from 0 to 1 for each named pair of fingerprint columns.

    Equal fingerprints score 1. Otherwise the score estimates the cosine similarity of the paragraph
    multisets, with a standard error of at most 0.073. Null is treated as empty text.
    """
    ship_library(df.sparkSession)
    similarity_udf = arrow_udf(_estimate_similarity, "double")
    return df.withColumns({name: similarity_udf(*pair) for name, pair in pairs.items()})


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return _lanes_to_binary(_sum_paragraph_vectors(texts))


def _update_fingerprints(
    old: pa.Array, deleted: pa.Array, inserted: pa.Array
) -> pa.Array:
    new = _lanes_to_binary(
        _binary_to_lanes(old)
        - _sum_paragraph_vectors(deleted)
        + _sum_paragraph_vectors(inserted)
    )
    return pa.StructArray.from_arrays(
        [new, _estimate_similarity(old, new)], ["fingerprint", "likeness"]
    )


def _estimate_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    first = _binary_to_lanes(first)
    second = _binary_to_lanes(second)
    a = first[:, FULL_LANES:].astype(float)
    b = second[:, FULL_LANES:].astype(float)
    norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    cosines = np.vecdot(a, b) / np.maximum(norms, 1)
    return pa.array(np.where((first == second).all(axis=1), 1.0, cosines.clip(0, 1)))


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    """Sum the paragraph hash vectors of each text."""
    sums = np.zeros((len(texts), FULL_LANES + SIGN_LANES), LANE)
    for total, text in zip(sums, texts.fill_null("").cast(pa.large_binary())):
        paragraphs = list(filter(None, text.as_py().split(b"\n")))
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            digests = b"".join(
                [shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in batch]
            )
            vectors = np.frombuffer(digests, LANE).reshape(len(batch), -1)
            bits = np.unpackbits(vectors[:, FULL_LANES:].view(np.uint8), axis=1)
            total[:FULL_LANES] += vectors[:, :FULL_LANES].sum(axis=0, dtype=LANE)
            total[FULL_LANES:] += 2 * bits.sum(axis=0, dtype=LANE) - len(batch)
    return sums


def _lanes_to_binary(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes], pa.binary())


def _binary_to_lanes(fingerprints: pa.Array) -> np.ndarray:
    width = FULL_LANES + SIGN_LANES
    filled = fingerprints.fill_null(bytes(width * LANE.itemsize)).to_numpy(
        zero_copy_only=False
    )
    return np.frombuffer(b"".join(filled), LANE).reshape(len(fingerprints), width)
