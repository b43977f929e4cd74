from __future__ import annotations

from collections import Counter
from math import log
from random import Random
from statistics import mean

import pytest

from curbhouse.errors import JobError
from curbhouse.llm.inputs import read_documents
from curbhouse.llm.language import (
    fit_language_model,
    filter_known_languages,
    with_language,
)
from curbhouse.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

LABELLED_TEXT_SCHEMA = "lang string, text string"

# The second language is written in two scripts (Latin and Cyrillic).
LANGUAGE_BY_STYLE = {"north": "no", "south": "se", "east": "se"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    rows = [
        (LANGUAGE_BY_STYLE[s], generate_text(rng, rng.randint(5, 90), s))
        for s in LANGUAGE_BY_STYLE
        for _ in range(60)
    ]
    rows += [(None, "unlabelled"), ("blank", None), ("blank", "12 34")]
    return fit_language_model(
        with_conflicting_columns(create_dataframe(spark, LABELLED_TEXT_SCHEMA, rows)),
        sample_size=50,
    )


def test_held_out_documents_are_classified_correctly_and_accepted(spark, data_root):
    source = str(data_root / "sf0.01")
    predictions = predicted_languages(spark, source).join(
        read_documents(spark, source), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert len(held_out) > 200
    assert (
        mean(row.lang == row.lang_pred and not row.rejected for row in held_out) > 0.98
    )


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    texts = [generate_text(Random(8), 80, style) for style in LANGUAGE_BY_STYLE]
    texts += ["Ελληνικό κείμενο που κανείς δεν έμαθε", "wpf jqx vvm xjw " * 30]
    rows = (
        with_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows[:3]] == list(LANGUAGE_BY_STYLE.values())
    assert min(row.score for row in rows[:3]) > 0.8
    assert [row.rejected for row in rows] == [False, False, False, True, True]


def test_classifies_all_edge_case_documents(odd_documents, model):
    predictions = with_language(odd_documents, model)
    rows = predictions.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    for row in rows:
        if row.doc_id in range(4):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        else:
            assert row.lang_pred in LANGUAGE_BY_STYLE.values() and 0 <= row.score <= 1
    filtered_df = filter_known_languages(odd_documents, model).select("doc_id", "score")
    assert_rows_equal(
        filtered_df, [(row.doc_id, "extra") for row in rows if not row.rejected]
    )


def test_idf_uses_all_rows_and_ties_break_by_language_name(spark):
    rows = [("b", "a"), ("a", "a")] * 5 + [("c", "z")]
    model = fit_language_model(
        create_dataframe(spark, LABELLED_TEXT_SCHEMA, rows), sample_size=1
    )
    idf_counts = Counter(model.idf.astype(float).round(4))
    assert [idf_counts[round(1 + log(12 / (1 + n)), 4)] for n in (1, 10, 11)] == [
        4,
        4,
        1,
    ]
    assert with_language(documents(spark, [(1, "A!")]), model).first().lang_pred == "a"


def test_empty_training_set_rejects_only_texts_without_letters(spark, no_documents):
    model = fit_language_model(create_dataframe(spark, LABELLED_TEXT_SCHEMA, []))
    predictions = with_language(
        documents(spark, [(1, "words"), (2, "123")]), model
    ).drop("text")
    assert_rows_equal(predictions, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
    assert with_language(no_documents, model).collect() == []


def test_raises_when_too_many_languages_to_broadcast(spark):
    df = spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
    with pytest.raises(JobError, match="centroids"):
        fit_language_model(df)
