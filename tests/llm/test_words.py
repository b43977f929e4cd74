from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from curbhouse.llm.arrays import string_array
from curbhouse.llm.words import WordCache, EncodedWords


def test_concatenates_word_values_per_text_and_skips_empty_words():
    words = EncodedWords.split(pa.array([" a bb a ", "", "bb"]))
    letters = pa.array([list(word) for word in words.distinct.to_pylist()])
    assert words.spell_out(letters).to_pylist() == [list("abba"), [], list("bb")]


def test_split_ignores_buffer_bytes_past_end_of_text():
    texts = string_array(np.array([6]), np.frombuffer(b"ha ha \x80", np.uint8))
    assert EncodedWords.split(texts).distinct.to_pylist() == ["ha"]


def test_cache_computes_each_word_once():
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words.to_pylist()) or pc.utf8_upper(words)
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["A", "B"]
    assert cache(pa.array(["c", "a"])).to_pylist() == ["C", "A"]
    assert computed == ["a", "b", "c"]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("abc", max_size=3), unique=True)))
def test_cache_returns_correct_results_after_eviction(batches):
    cache = WordCache(pc.utf8_reverse, limit=40)
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word[::-1] for word in words
        ]
