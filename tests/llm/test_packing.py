from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbhouse.llm.inputs import tokenizer_path
from curbhouse.llm.packing import (
    END_ID,
    assemble_sequences,
    pack_documents,
    with_checksums,
)
from curbhouse.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_path(request.param)
    return WordTokenizer.load(path), Tokenizer.from_file(path)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("a'sé́Σ1. \n") | st.sampled_from(EDGE_CASE_TEXTS[1:-2])
    )
)
def test_cached_encoding_matches_reference_tokenizer(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_unicode_and_punctuation_encoding_matches_reference_tokenizer(tokenizers):
    (tokenizer, reference), rng = tokenizers, Random(8)
    alphabets = [list(map(chr, range(33, end))) for end in (0x80, 0x180, 0x500)] + [
        "aEßÿŒЖё.!"
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5)))
        + rng.choice(["", ".", "?!"])
        for alphabet in alphabets * 2000
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_matches_added_token_inside_word(word_tokenizer):
    reference = Tokenizer.from_file(word_tokenizer)
    reference.add_tokens(["zork"])
    (token_ids,) = (
        WordTokenizer(reference.to_str()).encode(pa.array(["Unzorked."])).to_pylist()
    )
    assert (
        token_ids == reference.encode("Unzorked.").ids
        and reference.token_to_id("zork") in token_ids
    )


@pytest.mark.parametrize("size", [7, 2048])
def test_packs_edge_case_documents_without_gaps_or_token_loss(
    odd_documents, word_tokenizer, size
):
    pieces_df = with_checksums(pack_documents(odd_documents, word_tokenizer, size))
    position, unpacked = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, size)
        assert (
            0
            < piece.length
            == len(unpack_token_ids(piece.tokens))
            <= size - piece.offset
        )
        assert piece.ids_crc32 == crc32(piece.tokens)
        if piece.start == 0:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(unpacked[-1][2])
        unpacked[-1][2].extend(unpack_token_ids(piece.tokens))
        position += piece.length

    encode = Tokenizer.from_file(word_tokenizer).encode
    expected = [
        (n, encode(t or "", add_special_tokens=False).ids + [END_ID])
        for n, t in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        [(doc_id, count, tuple(ids)) for doc_id, count, ids in unpacked],
        [(doc_id, len(ids), tuple(ids)) for doc_id, ids in expected],
    )


def test_pads_only_last_assembled_sequence(spark, word_tokenizer):
    rng = Random(6)
    pieces_df = pack_documents(
        documents(spark, [(n, generate_text(rng, n)) for n in range(20)]),
        word_tokenizer,
        64,
    )
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    token_ids = [
        token for piece in sorted_pieces for token in unpack_token_ids(piece.tokens)
    ]
    sequences = (
        assemble_sequences(pieces_df, 64, pad_id=9).orderBy("sequence_id").collect()
    )
    padded_ids = [
        token for sequence in sequences for token in unpack_token_ids(sequence.tokens)
    ]
    assert padded_ids == token_ids + [9] * (-len(token_ids) % 64)
    assert [
        tuple(boundary) for sequence in sequences for boundary in sequence.boundaries
    ] == [
        (piece.offset, piece.length, piece.doc_id, piece.start)
        for piece in sorted_pieces
    ]


def test_handles_empty_input_and_rejects_zero_sequence_length(
    no_documents, word_tokenizer
):
    assert assemble_sequences(pack_documents(no_documents, word_tokenizer)).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(no_documents, word_tokenizer, 0)
