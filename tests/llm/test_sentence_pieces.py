from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from curbhouse.llm.blocks import BlockSizes
from curbhouse.llm.sentence_pieces import decode, encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    write_unigram_model,
)
from tests.support import assert_rows_equal, get_final_plan, create_dataframe


def assert_matches_sentencepiece(rows, documents_df, model_path, **options):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    actual = decode(encode(documents_df, model_path, **options), model_path).collect()
    assert_rows_equal(
        [(row.doc_id, tuple(row.ids), row.text) for row in actual],
        [
            (doc_id, tuple(ids), reference.decode(ids) if ids else "")
            for doc_id, ids in expected
        ],
    )


def test_edge_case_round_trip_matches_sentencepiece(odd_documents, piece_model):
    assert_matches_sentencepiece(EDGE_CASE_ROWS, odd_documents, piece_model)


@pytest.mark.parametrize("fan_out", [100, 4], ids=["directly", "through two relays"])
def test_routes_token_ids_from_shards_back_to_source_blocks(
    spark, piece_model, fan_out
):
    rng = Random(4)
    texts = [generate_text(rng, rng.randrange(60), "south") for _ in range(80)] + [
        ""
    ] * 200
    texts += ["".join(rng.choices("ab  ▁\n", k=12)) for _ in range(200)]
    rows = list(enumerate(texts))
    sizes = BlockSizes(1500, fan_out)
    assert_matches_sentencepiece(rows, documents(spark, rows), piece_model, sizes=sizes)


def test_encodes_whole_text_when_pieces_span_word_boundaries(spark, tmp_path):
    model_path = write_unigram_model(
        tmp_path, {"▁": -1, "a": -1, "b": -1, "a▁b": -1}, byte_fallback=False
    )
    rows = list(enumerate(["a b", "  a   b a ?? ", "b a b", None]))
    assert_matches_sentencepiece(rows, documents(spark, rows), model_path)


def test_shuffles_only_chunks_and_token_ids(spark, piece_model):
    plan = get_final_plan(encode(documents(spark, [(1, "a b")]), piece_model))
    assert plan.partition("Initial Plan")[0].count("Exchange") == 2


def test_recomputes_same_token_ids_after_shuffle_output_loss(spark, piece_model):
    rows = [(n, generate_text(Random(n), 50)) for n in range(30)]
    encoded_df = encode(documents(spark, rows), piece_model, BlockSizes(3000))
    before = encoded_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(encoded_df.collect()) == sorted(before) and len(before) == 30


def test_decode_ignores_null_ids_and_preserves_other_columns(spark, piece_model):
    ids = SentencePieceProcessor(model_file=piece_model).encode("hello")
    encoded_df = create_dataframe(
        spark, "n int, ids array<long>", [(1, None), (2, [None, *ids]), (3, [1, 2])]
    )
    decoded_df = decode(encoded_df.withColumn("text", lit("old")), piece_model)
    assert_rows_equal(decoded_df.drop("ids"), [(1, ""), (2, "hello"), (3, "")])


def test_empty_input_returns_no_token_ids(no_documents, piece_model):
    assert decode(encode(no_documents, piece_model), piece_model).isEmpty()
