"""Count tokens under a unigram vocabulary using a Viterbi search without backpointers.

An Aho-Corasick automaton finds the pieces that match at each position. The search tracks only the
best score and its token count per position, following SentencePiece's rules:

- scores are accumulated in single precision and shifted back to zero when they grow too large;
- ties go to the earlier candidate, which is the one with the longer last piece;
- an out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it
  counts as one token per UTF-8 byte; otherwise a run of such characters counts as one token.

Rounding makes a word's segmentation depend on the running score, so whole texts are searched.
"""

from __future__ import annotations

from array import array
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbhouse.llm.arrays import (
    to_string_list,
    code_points,
    list_array,
    lengths_to_offsets,
)
from curbhouse.llm.piece_model import MARKER, PieceModel
from curbhouse.llm.words import WordCache
from curbhouse.llm.workers import make_text_udf

# SentencePiece's constants.
UNKNOWN_PENALTY = 10
LARGEST_SCORE = 100_000
USER_PIECE_SCORE_PER_BYTE = 0.1

# The first code points that need two, three and four bytes in UTF-8.
_UTF8_BOUNDARIES = [0x80, 0x800, 0x10000]

# Approximate cost of one vectorized step over many texts, measured in single-text steps.
_COST_OF_JOINT_STEP = 10


def with_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count from unigram encoding with this model's vocabulary.

    For a unigram model this matches the model's own count. A BPE model's pieces and scores are also
    treated as a unigram vocabulary; use :func:`sentence_pieces.encode` for true BPE segmentation.
    Null or empty texts have 0 tokens. Texts are never truncated, and no rows are dropped.
    """
    counter = UnigramCounter(PieceModel.load(model_path))
    count_udf = make_text_udf(
        documents.sparkSession, counter, UnigramCounter.count, "long"
    )
    return documents.withColumn("n_tokens", count_udf("text"))


class Vocabulary:
    """Piece lookup tables, indexed by the longest piece that matches at a position.

    Every other match is a prefix of the longest, so one row describes them all. The first four rows
    are for characters of one to four bytes where no piece matches. ``scores[n, row]`` is the score
    of the match of length ``n + 1``, and ``unknown_bytes[row]`` is 0 if the first character is
    itself a piece.
    """

    def __init__(self, model: PieceModel):
        entries = model.spec.pieces
        scores = {
            entry.piece: entry.score for entry in entries if entry.type == entry.NORMAL
        }
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        for entry in entries:
            if entry.type == entry.USER_DEFINED:
                scores[entry.piece] = USER_PIECE_SCORE_PER_BYTE * (
                    len(entry.piece.encode()) - 1
                )
        pieces = sorted(scores, key=len)

        self.lengths = np.array([1, 1, 1, 1, *map(len, pieces)], np.int32)
        unknown_bytes = [
            0 if piece[0] in scores else len(piece[0].encode()) for piece in pieces
        ]
        self.unknown_bytes = np.array([1, 2, 3, 4, *unknown_bytes], np.int32)
        self.scores = np.full((len(pieces[-1]), len(self.lengths)), -np.inf, np.float32)
        self.scores[0] = unknown_score
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for row, piece in enumerate(pieces, start=4):
            self._automaton.add_word(piece.replace(MARKER, " "), row)
            for length in range(1, len(piece) + 1):
                if piece[:length] in scores:
                    self.scores[length - 1, row] = scores[piece[:length]]
        self._automaton.make_automaton()

    def rows(self, chunks: pa.Array) -> pa.ListArray:
        """Return the table row of the longest match starting at each character of each chunk."""
        # Markers in the pieces were replaced with spaces, so no match can span two chunks.
        text = MARKER.join(to_string_list(chunks))
        codes = code_points(text)
        rows = np.searchsorted(_UTF8_BOUNDARIES, codes, side="right").astype(np.int32)
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int32)
        match_ends = matches[0::2]
        match_rows = matches[1::2]
        np.maximum.at(rows, match_ends + 1 - self.lengths[match_rows], match_rows)
        return list_array(pc.utf8_length(chunks).to_numpy(), rows[codes != ord(MARKER)])

    @cached_property
    def matches(self) -> list[list[tuple[int, float]]]:
        """The ``(length, score)`` pairs of each row's matches."""
        return [
            [
                (length, score)
                for length, score in enumerate(row.tolist(), 1)
                if score > -np.inf
            ]
            for row in self.scores.T
        ]


class UnigramCounter:
    """Unigram token counter. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, model: PieceModel):
        self._model = model

    def count(self, texts: pa.Array) -> pa.Array:
        words = self._model.chunks(self._model.normalize(texts))
        rows_by_text = words.spell_out(self._rows_of_chunks(words.distinct))
        rows = rows_by_text.values.to_numpy()
        offsets = rows_by_text.offsets.to_numpy()
        longest_first = np.argsort(-np.diff(offsets))
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]

        # Unusually long texts are faster to search individually than in the vectorized batch.
        n_outliers = np.argmin(
            lengths_to_offsets(lengths) + _COST_OF_JOINT_STEP * np.append(lengths, 0)
        )
        counts = np.zeros(len(texts), np.int64)
        for text_id in longest_first[:n_outliers]:
            counts[text_id] = self._search_one(
                rows[offsets[text_id] : offsets[text_id + 1]]
            )
        counts[longest_first[n_outliers:]] = self._search_many(
            rows, starts[n_outliers:], lengths[n_outliers:]
        )
        return pa.array(counts)

    def _search_one(self, rows: np.ndarray) -> int:
        matches = self._vocabulary.matches
        unknown_bytes = self._vocabulary.unknown_bytes.tolist()
        window = len(self._vocabulary.scores)
        byte_fallback = self._byte_fallback
        best_scores = array("f", [0]) + array("f", [-np.inf]) * (len(rows) + window)
        best_counts = array("i", [0]) * len(best_scores)
        candidate_score = array("f", [0])
        unknown_end = -1
        for pos, row in enumerate(memoryview(rows)):
            base_score = best_scores[pos]
            if abs(base_score) > LARGEST_SCORE:
                best_scores[pos : pos + window] = array(
                    "f", [s - base_score for s in best_scores[pos : pos + window]]
                )
                base_score = 0.0
            for length, score in matches[row]:
                candidate_score[0] = base_score + score
                if candidate_score[0] > best_scores[pos + length]:
                    n_tokens = 1
                    if length == 1 and unknown_bytes[row]:
                        n_tokens = (
                            unknown_bytes[row] if byte_fallback else unknown_end != pos
                        )
                        unknown_end = pos + 1
                    best_scores[pos + length], best_counts[pos + length] = (
                        candidate_score[0],
                        best_counts[pos] + n_tokens,
                    )
        return best_counts[len(rows)]

    def _search_many(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized search over texts sorted longest first, with a sliding window of state."""
        scores = self._vocabulary.scores
        unknown_bytes = self._vocabulary.unknown_bytes
        best_scores = np.full((len(scores), len(starts)), -np.inf, np.float32)
        best_scores[0] = 0
        best_counts = np.zeros(best_scores.shape, np.int32)
        counts = np.zeros(len(starts), np.int64)
        prev_is_unknown = np.zeros(len(starts), bool)
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1)
        )
        for pos, n_active in enumerate(active_counts.tolist()):
            if n_active < len(starts):
                counts[n_active : len(starts)] = best_counts[0, n_active:]
                best_scores = best_scores[:, :n_active]
                best_counts = best_counts[:, :n_active]
                starts = starts[:n_active]
                prev_is_unknown = prev_is_unknown[:n_active]
            best_scores -= best_scores[0] * (np.abs(best_scores[0]) > LARGEST_SCORE)
            current_rows = rows[pos:].take(starts)
            candidate_scores = scores.take(current_rows, axis=1)
            candidate_scores += best_scores[0]
            n_unknown_bytes = unknown_bytes.take(current_rows)
            candidate_counts = np.empty_like(best_counts)
            candidate_counts[:] = best_counts[0] + 1
            keep_existing = best_scores[1:] >= candidate_scores[:-1]
            if self._byte_fallback:
                candidate_counts[0] += np.maximum(n_unknown_bytes - 1, 0)
            else:
                candidate_counts[0] -= prev_is_unknown & (n_unknown_bytes > 0)
                prev_is_unknown = (n_unknown_bytes > 0) & ~keep_existing[:1].any(axis=0)
            np.maximum(
                candidate_scores[:-1], best_scores[1:], out=candidate_scores[:-1]
            )
            candidate_counts[:-1] += (
                best_counts[1:] - candidate_counts[:-1]
            ) * keep_existing
            best_scores = candidate_scores
            best_counts = candidate_counts
        return counts

    @cached_property
    def _byte_fallback(self) -> bool:
        return self._model.spec.trainer_spec.byte_fallback

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(self._model)

    @cached_property
    def _rows_of_chunks(self) -> WordCache:
        return WordCache(self._vocabulary.rows)
