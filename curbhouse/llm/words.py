"""Dictionary encoding and caching of words, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbhouse.llm.arrays import lengths_to_offsets

MAX_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Build from one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = lengths_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split on any whitespace. Trim first, as Arrow reads past the end of untrimmed text."""
        return cls.of(pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts)))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spell_out(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        by_position = values_per_word.take(self.codes)
        return pa.ListArray.from_arrays(
            by_position.offsets.take(self.offsets), by_position.values
        )


class WordCache:
    """Caches the per-word results of a vectorized function over distinct words.

    When the cache exceeds ``limit`` bytes, the most recently added half is evicted. Frequent words
    tend to be seen early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > self._limit:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]

        # Build the hash table on the requested words, which are the smaller side of the lookup.
        words = words.cast(pa.string())
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        is_requested = request_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[is_requested]] = np.flatnonzero(is_requested)

        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices)
