"""End-to-end corpus pipeline tests. The toxic text and the email address are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from curbhouse.llm.inputs import read_documents
from curbhouse.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_dataframe

EMAIL_ADDRESS = "jo.doe@example.com"


def write_corpus(spark, output_dir, rows, labels):
    docs = create_dataframe(spark, "doc_id long, text string, lang string", rows)
    docs_with_length = docs.withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs_with_length).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_filters_or_modifies_only_expected_documents(
    spark, tmp_path, word_tokenizer
):
    rng = Random(11)
    clean = [(n, generate_text(rng, 120), "no") for n in range(60)]
    clean += [
        (60, generate_text(rng, 20_000), None),
        (None, generate_text(rng, 120), "no"),
    ]
    clean += [(61, f"{generate_text(rng, 120)} {EMAIL_ADDRESS}", "no")]
    toxic = [
        (n, f"{generate_text(rng, 120)} you blockhead", "no") for n in range(100, 112)
    ]
    unknown_lang = [
        (200, None, "no"),
        (201, "", "no"),
        (202, generate_text(rng, 120, "east"), "no"),
    ]
    duplicates = [
        clean[1],
        (300, clean[2][1], "no"),
        (301, f"{clean[3][1]} kaki", "no"),
    ]
    labels = [(n, 0) for n in range(40)] + [(n, 1) for n in range(100, 108)]
    source = write_corpus(
        spark, tmp_path, clean + toxic + unknown_lang + duplicates, labels
    )

    docs = read_documents(spark, source)
    input_dtypes = docs.dtypes
    for (_, stage), expected in zip(
        STAGES, [clean + unknown_lang + duplicates, clean + duplicates, clean, clean]
    ):
        docs = materialize(stage(spark, docs, source))
        assert docs.dtypes == input_dtypes
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            str(r[0]) for r in expected
        )

    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert [n for n, text, _ in clean if texts[n] != text] == [
        61
    ] and EMAIL_ADDRESS not in texts[61]

    packed_tokens = dict.fromkeys(texts, b"")
    for segment in STAGES[-1][1](spark, docs, source).orderBy("start").collect():
        packed_tokens[segment.doc_id] += segment.tokens
    encode = Tokenizer.from_file(word_tokenizer).encode
    assert packed_tokens == {
        n: np.uint32([*encode(text).ids, 1]).tobytes() for n, text in texts.items()
    }


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
