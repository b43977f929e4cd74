"""Tokenization from a ``tokenizers`` definition file, encoding each distinct word only once."""

from __future__ import annotations

import re
from codecs import charmap_decode
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbhouse.llm.arrays import to_string_list, list_array, lengths_to_offsets
from curbhouse.llm.words import WordCache, EncodedWords

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 128
_WHITESPACE_PROBE = " One  two,\tthree\r\n4 5\v'll\f(six) "

# Letters that normalize and lowercase independently of context, and allowed trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœЀ-џ"
_MARKS = ".,;:!?"
_PLAIN_PROBE = [
    word
    for letter in re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x500))))
    for word in (letter, f"{letter}nd.", f"The{letter}{letter}ING{_MARKS}")
]

# Byte-level vocabularies map visible bytes to Latin-1 and all others to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


@dataclass
class WordTokenizer:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False).ids``, untruncated, unpadded."""

    definition: str

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Whitespace-sensitive tokenizers encode the full text."""
        if not self._drops_white_space:
            return pa.array(
                list(map(self._ids, to_string_list(texts))), _TOKEN_IDS_TYPE
            )
        words = EncodedWords.of(pc.ascii_split_whitespace(texts))
        return words.spell_out(self._ids_of_words(words.distinct))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._lower_cases_plain_words:
            return self._encode_any(words)
        is_plain = np.asarray(
            pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
        )
        ids = self._encode_any(words.filter(~is_plain)), self._encode_plain(
            words.filter(is_plain)
        )
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Call the model directly, skipping preprocessing that takes 75% of the library's time."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_MARKS}]+", r" \0"
        )
        pretokens = EncodedWords.of(pc.ascii_split_whitespace(normalized))
        tokenize = self._tokenizer.model.tokenize
        byte_level_pretokens = map(_to_byte_level, to_string_list(pretokens.distinct))
        ids = (
            [token.id for token in tokenize(pretoken)]
            for pretoken in byte_level_pretokens
        )
        return pretokens.spell_out(pa.array(ids, _TOKEN_IDS_TYPE))

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches to amortize call overhead, then map tokens to words by offset."""
        strings = to_string_list(words)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = [np.empty(0, np.int32)]
        token_starts = [np.empty(0, np.int64)]
        for batch_start in range(0, len(strings), _WORDS_PER_CALL):
            batch_text = " ".join(strings[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            ids.append(np.array(encoding.ids, np.int32))
            token_starts.append(spans[::2] + word_starts[batch_start])
        token_counts = np.diff(
            np.searchsorted(np.concatenate(token_starts), word_starts)
        )
        return list_array(token_counts, np.concatenate(ids))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        per_word_ids = chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
        return self._ids(_WHITESPACE_PROBE) == list(per_word_ids)

    @cached_property
    def _lower_cases_plain_words(self) -> bool:
        """Whether preprocessing only lowercases plain words and splits off their punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            re.fullmatch(f"[{_LETTERS}{_MARKS}]+", token.content)
            for token in added_tokens
        ):
            return False
        fast_path_ids = self._encode_plain(pa.array(_PLAIN_PROBE)).to_pylist()
        return fast_path_ids == list(map(self._ids, _PLAIN_PROBE))

    @cached_property
    def _ids_of_words(self) -> WordCache:
        return WordCache(self._encode_words)


def _to_byte_level(text: str) -> str:
    return charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)[0]
