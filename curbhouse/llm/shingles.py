"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbhouse.llm.arrays import (
    change_mask,
    hash_strings,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from curbhouse.llm.messages import KeyCounts
from curbhouse.llm.words import EncodedWords


@dataclass(frozen=True)
class Vector:
    """Sparse shingle vector for the text at index ``text``, sorted by shingle hash.

    ``weights`` has two rows: TF-IDF and raw counts. Shingles unique to this text are merged into
    one entry, which does not affect weighted Jaccard similarity. ``own_share`` is their fraction of
    the raw counts. Since they have the highest IDF, it is a lower bound on their TF-IDF fraction.
    """

    text: int
    shingles: np.ndarray
    weights: np.ndarray
    own_share: float


@dataclass(frozen=True)
class Postings:
    """Term frequency of each hashed shingle in each text of a block, sorted by shingle."""

    shingles: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Postings:
        """Build postings from lowercased, whitespace-split texts, padding short ones to one shingle."""
        words = EncodedWords.split(pc.utf8_lower(texts))
        padded_counts = np.maximum(words.counts, shingle_size)
        offsets = lengths_to_offsets(padded_counts)
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes[concat_ranges(offsets[:-1], words.counts)] = hash_strings(
            words.distinct
        )[words.codes]

        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for position in range(shingle_size):
            hashes = mix64(hashes + word_hashes[position : position + len(hashes)])
        hashes = hashes[concat_ranges(offsets[:-1], padded_counts - shingle_size + 1)]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_ids = lengths_to_run_ids(padded_counts - shingle_size + 1)[order]
        run_starts = np.flatnonzero(change_mask(hashes, text_ids))
        return cls(
            hashes[run_starts],
            text_ids[run_starts],
            np.diff(run_starts, append=len(hashes)),
        )

    def holders(self) -> KeyCounts:
        """Return each distinct shingle with its document frequency within this block."""
        run_starts = np.flatnonzero(change_mask(self.shingles))
        doc_freqs = np.diff(run_starts, append=len(self.shingles)).astype(np.int32)
        return KeyCounts(pa.array(self.shingles[run_starts]), doc_freqs)

    def vectors(
        self, doc_freqs: np.ndarray, text_count: int, min_shared_fraction: float
    ) -> Iterator[Vector]:
        """Yield the vectors that share at least ``min_shared_fraction`` of their weight with others.

        The rest cannot reach that similarity with any vector, so pruning them is lossless.
        ``doc_freqs`` gives the document frequency of each of the block's distinct shingles across
        all ``text_count`` texts in the corpus.
        """
        doc_freqs = doc_freqs[np.cumsum(change_mask(self.shingles)) - 1]
        counts = self.counts.astype(float)
        is_unique = doc_freqs == 1
        unique_counts = np.bincount(self.texts, counts * is_unique)
        unique_fractions = unique_counts / np.bincount(self.texts, counts)

        eligible = np.flatnonzero(
            (1 - unique_fractions >= min_shared_fraction)[self.texts]
        )
        eligible = eligible[np.argsort(self.texts[eligible], kind="stable")]
        for entries in np.split(
            eligible, np.flatnonzero(change_mask(self.texts[eligible]))
        )[1:]:
            text_id = self.texts[entries[0]]
            unique_entries = entries[is_unique[entries]]
            counts[unique_entries[:1]] = unique_counts[text_id]
            entries = np.setdiff1d(entries, unique_entries[1:], assume_unique=True)
            idf = 1 + np.log((1 + text_count) / (1 + doc_freqs[entries]))
            weights = np.float32([counts[entries] * idf, counts[entries]])
            yield Vector(
                text_id, self.shingles[entries], weights, unique_fractions[text_id]
            )
