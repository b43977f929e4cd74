"""Weighted Jaccard similarity and the weighted MinHash signatures that estimate it.

Sampling follows Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
The probability that two weighted sets produce the same sample equals their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from curbhouse.llm.arrays import mix64

_SHINGLE_BATCH_SIZE = 256


def compute_signature(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` independent samples, each a hash of a shingle and its quantized weight.

    If ``weights`` has multiple rows, one signature is returned per row.
    """
    samples = np.zeros((*weights.shape[:-1], 1, num_samples), np.uint64)
    running_min = np.full(samples.shape, np.inf, np.float32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        r, c, beta = _draw_variates(shingles[batch], num_samples)
        levels = np.floor(np.log(weights[..., batch, None]) / r + beta)
        log_a = np.log(c) - r * (levels - beta + 1)

        argmin = log_a.argmin(axis=-2, keepdims=True)
        level = np.take_along_axis(levels, argmin, -2).astype(np.int64).view(np.uint64)
        batch_min = np.take_along_axis(log_a, argmin, -2)
        samples = np.where(
            batch_min < running_min, mix64(shingles[batch][argmin] + level), samples
        )
        running_min = np.minimum(running_min, batch_min)
    return samples.squeeze(-2)


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples to a signed key that is specific to that band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signature.reshape(num_bands, -1).T:
        keys = mix64(mix64(keys) + row)
    return keys.view(np.int64)


def similarity(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Compute the weighted Jaccard similarity. Shingles must be sorted and distinct.

    With multiple rows of weights, return the maximum similarity across rows.
    """
    indices = np.searchsorted(other_shingles, shingles).clip(
        max=len(other_shingles) - 1
    )
    is_shared = other_shingles[indices] == shingles
    overlap = (np.minimum(weights, other_weights.take(indices, -1)) * is_shared).sum(
        -1, float
    )
    return (
        overlap / (weights.sum(-1, float) + other_weights.sum(-1, float) - overlap)
    ).max()


def unpack_vectors(
    batch: pa.Table | pa.RecordBatch, prefix: str = ""
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Decode each row's binary ``shingles`` and ``weights`` into an array and a weight matrix."""

    def decode_column(column: str, dtype: type) -> list[np.ndarray]:
        return [
            np.frombuffer(value.as_buffer(), dtype) for value in batch[prefix + column]
        ]

    shingles = decode_column("shingles", np.uint64)
    weights = decode_column("weights", np.float32)
    return shingles, [
        flat.reshape(-1, len(hashes)) for hashes, flat in zip(shingles, weights)
    ]


def _draw_variates(
    shingles: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and one uniform per shingle and sample, seeded by shingle."""
    seeds = mix64(np.arange(1, (5 * size + 1) // 2 + 1, dtype=np.uint64))
    bits = mix64(shingles[:, None] + seeds).view(np.uint32) >> np.uint32(9)
    uniform = (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-23)
    u1, u2, u3, u4, beta = (uniform[:, n * size : (n + 1) * size] for n in range(5))
    return -np.log(u1 * u2), -np.log(u3 * u4), beta
