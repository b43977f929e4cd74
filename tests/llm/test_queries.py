"""Run the built-in jobs that no other test covers against the sample corpus."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbhouse.llm import queries
from curbhouse.llm.__main__ import main
from curbhouse.llm.inputs import read_documents
from tests.llm.test_fingerprints import compute_reference_fingerprint
from tests.llm.test_token_counts import count_tokens_with_sentencepiece
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, source):
    return dict(read_documents(spark, source).select("doc_id", "text").collect())


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_sentencepiece_round_trip_preserves_text(spark, source, texts, piece_model):
    encoded = SentencePieceProcessor(model_file=piece_model).encode(
        list(texts.values())
    )
    assert_rows_equal(
        queries.sentence_piece_round_trip(spark, source),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for (doc_id, text), ids in zip(texts.items(), encoded)
        ],
    )


def test_packs_every_token(spark, source, texts, word_tokenizer):
    encode = Tokenizer.from_file(word_tokenizer).encode
    lengths_df = queries.packed_pieces(spark, source).groupBy("doc_id").sum("length")
    assert_rows_equal(
        lengths_df, [(doc_id, len(encode(text)) + 1) for doc_id, text in texts.items()]
    )


def test_token_counts_match_sentencepiece(spark, source, texts, piece_model):
    expected = zip(
        texts, count_tokens_with_sentencepiece(piece_model, list(texts.values()))
    )
    assert_rows_equal(queries.unigram_token_counts(spark, source), expected)


def test_assigns_shard_to_every_document(spark, source, texts):
    sharded_df = queries.sharded_documents(spark, source, shard_count=4).select(
        "doc_id", "text_bytes"
    )
    assert_rows_equal(
        sharded_df, [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
    )


def test_pseudonymization_replaces_pii_and_preserves_other_documents(
    spark, source, texts
):
    rows = queries.pseudonymized_documents(spark, source, key="test key").collect()
    pseudonymized = {row.doc_id: row.text or "" for row in rows}
    find_pii = re.compile(r"\b\d{16}\b|\S+@\S+|\b\d+(?:\.\d+){3}\b").findall
    before, after = (
        find_pii(" ".join(corpus.values())) for corpus in (texts, pseudonymized)
    )
    assert len(before) == len(after) > 0 and not set(before) & set(after)
    pii_free_ids = [
        doc_id for doc_id, text in texts.items() if not re.search(r"[\d@]|AKIA", text)
    ]
    assert pii_free_ids and all(
        pseudonymized[doc_id] == texts[doc_id] for doc_id in pii_free_ids
    )


def test_cli_writes_job_output(spark, source, texts, tmp_path):
    main(
        [
            "document_fingerprints",
            "--source",
            source,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    expected = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), expected)
