"""A gap-weighted subsequence kernel for words, and an SVM that approximates it with landmarks.

The kernel follows Lodhi et al., "Text classification using string kernels" (2002): two words are
similar if they share three-character subsequences, and each skipped character decays the weight of
a match. The kernel is cosine-normalized and raised to a power.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from curbhouse.llm.arrays import (
    change_mask,
    code_points,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from curbhouse.llm.workers import slices

GAP_DECAY = 0.6
MAX_GAPS = 3
POWER = 2

_FEATURE_BITS = 20
_LETTER_BATCH_SIZE = 8192
_NEWTON_STEPS = 30


@dataclass
class Landmarks:
    """Landmark words that the kernel is evaluated against instead of the full training set."""

    words: list[str]

    def kernel_rows(self, words: list[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        offsets, landmark_ids, landmark_weights = self._by_feature
        n_landmarks = len(self.words)
        for batch in slices(np.fromiter(map(len, words), int) + 2, _LETTER_BATCH_SIZE):
            word_ids, features, weights = _unit_features(words[batch])
            starts = offsets[features]
            match_counts = offsets[features + 1] - starts
            entries = concat_ranges(starts, match_counts)
            flat_indices = (
                np.repeat(word_ids * n_landmarks, match_counts) + landmark_ids[entries]
            )
            products = np.repeat(weights, match_counts) * landmark_weights[entries]
            n_words = batch.stop - batch.start
            yield np.bincount(flat_indices, products, n_words * n_landmarks).reshape(
                n_words, n_landmarks
            ) ** POWER

    def kernel(self, words: list[str]) -> np.ndarray:
        return np.concatenate(
            [np.empty((0, len(self.words))), *self.kernel_rows(words)]
        )

    def fit(
        self,
        positives: Mapping[str, float],
        negatives: Mapping[str, float],
        cost: float,
    ) -> tuple[np.ndarray, float]:
        """Fit an SVM on the weighted words and return the landmark coefficients and the bias.

        Uses the Nystroem method: whitening with the landmarks' kernel matrix maps kernel values to
        features on which a linear SVM is equivalent to the kernel SVM.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        batches = self.kernel_rows([*positives, *negatives])
        with_bias = [
            np.insert(batch @ whitening, 0, 1, axis=1).astype(np.float32)
            for batch in batches
        ]
        labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
        costs = cost * np.float32([*positives.values(), *negatives.values()])
        weights = _fit_linear_svm(np.concatenate(with_bias), labels, costs)
        return whitening @ weights[1:], float(weights[0])

    @cached_property
    def _by_feature(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inverted index of the landmarks: per-feature offsets, landmark ids and weights."""
        landmark_ids, features, weights = _unit_features(self.words)
        order = np.argsort(features, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(features, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)
        return offsets, landmark_ids[order], weights[order]


def _unit_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word indices, hashed subsequences and L2-normalized weights.

    The start and end of a word each count as a character.
    """
    char_hashes = mix64(
        code_points("".join(f"<{word}>" for word in words)).astype(np.uint64)
    )
    shifted_hashes = [
        (char_hashes >> np.uint64(20 * i)).astype(np.int64) for i in range(3)
    ]
    word_ids = lengths_to_run_ids(np.fromiter(map(len, words), int) + 2).astype(
        np.int64
    )
    feature_mask = (1 << _FEATURE_BITS) - 1

    # Pack the word index, feature and gap count into one integer so a single sort groups them.
    keys = []
    for middle, last in combinations(range(1, MAX_GAPS + 3), 2):
        features = (
            shifted_hashes[0][:-last]
            ^ shifted_hashes[1][middle : middle - last]
            ^ shifted_hashes[2][last:]
        )
        entries = (
            word_ids[last:] << _FEATURE_BITS | features & feature_mask
        ) << 4 | last - 2
        keys.append(entries[word_ids[:-last] == word_ids[last:]])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(change_mask(keys >> 4))
    weights = np.add.reduceat((GAP_DECAY ** np.arange(16))[keys & 15], run_starts)
    keys = keys[run_starts] >> 4
    word_ids = keys >> _FEATURE_BITS
    return (
        word_ids,
        keys & feature_mask,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized, weighted squared hinge loss using Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ weights) < 1
        scales = np.sqrt(costs[is_support])
        support_vectors = features[is_support] * scales[:, None]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights))
        solution = np.linalg.solve(
            hessian, support_vectors.T @ (labels[is_support] * scales)
        )
        step = solution.astype(np.float32) - weights
        new_weights = min((weights + step / 2**i for i in range(8)), key=objective)
        if objective(new_weights) >= objective(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights
