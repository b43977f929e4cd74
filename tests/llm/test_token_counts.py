from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from curbhouse.llm.piece_model import PieceModel
from curbhouse.llm.token_counts import UnigramCounter, with_token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, write_unigram_model
from tests.support import assert_rows_equal


def count_tokens_with_sentencepiece(model_path, texts):
    """Count the tokens in each text using SentencePiece's unigram encoder and the model's vocabulary."""
    model_proto = ModelProto.FromString(Path(model_path).read_bytes())
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    reference = SentencePieceProcessor(model_proto=model_proto.SerializeToString())
    return list(map(len, reference.encode(texts)))


def test_edge_case_token_counts_match_sentencepiece(odd_documents, piece_model):
    expected_counts = count_tokens_with_sentencepiece(
        piece_model, [text or "" for _, text in EDGE_CASE_ROWS]
    )
    counts_df = with_token_counts(odd_documents, piece_model)
    assert counts_df.columns == odd_documents.columns
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        zip((n for n, _ in EDGE_CASE_ROWS), expected_counts),
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("scale", [1, 700.1], ids=["exact ties", "rounded ties"])
def test_ties_and_unknown_characters_match_sentencepiece(
    tmp_path, byte_fallback, scale
):
    rng = Random(5)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    pieces = ["▁", "a", "b", "▁a", "▁ab", *rng.sample(pieces, 50)]
    scores = {piece: -scale * (len(piece) + rng.randint(0, 1)) for piece in pieces}
    model_path = write_unigram_model(
        tmp_path, scores, byte_fallback, user_pieces=["<x>", "ab<", "aabba"]
    )
    alphabet = [*"abé 日🍩", "<x>"]
    weights = [9, 9, 4, 2, 1, 1, 1]
    texts = [
        "".join(rng.choices(alphabet, weights, k=size)) for size in range(0, 400, 2)
    ]

    counter = UnigramCounter(PieceModel.load(model_path))
    expected = count_tokens_with_sentencepiece(model_path, texts)
    assert counter.count(pa.array(texts)).to_pylist() == expected
    assert [counter.count(pa.array([text]))[0].as_py() for text in texts] == expected


def test_breaks_score_ties_by_longest_final_piece(tmp_path):
    model_path = write_unigram_model(
        tmp_path, {"▁": -1, "a": -1, "b": -1, "ab": -2}, byte_fallback=False
    )
    assert UnigramCounter(PieceModel.load(model_path)).count(
        pa.array(["ab"])
    ).to_pylist() == [2]


def test_empty_input_returns_no_counts(no_documents, piece_model):
    assert with_token_counts(no_documents, piece_model).collect() == []
