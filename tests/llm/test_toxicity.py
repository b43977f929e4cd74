"""Toxicity classifier tests, using mild placeholder insults in synthetic sentences."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from curbhouse.llm.inputs import read_labels
from curbhouse.llm.queries import toxicity_scores
from curbhouse.llm.string_kernel import GAP_DECAY, MAX_GAPS, POWER, Landmarks
from curbhouse.llm.toxicity import fit_toxicity_model, with_toxicity, filter_non_toxic
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

INSULTS = ["blockhead", "nincompoop", "dimwit", "buffoon"]
LABEL_SCHEMA = "doc_id long, toxic int"


def sentence(rng, insult=""):
    return f"{generate_text(rng, 5)} {insult} {generate_text(rng, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on single sentences, including a few edge-case labels and texts."""
    rng = Random(9)
    texts = [sentence(rng, "" if n % 4 else rng.choice(INSULTS)) for n in range(300)]
    labels = [(n, int(n % 4 == 0)) for n in range(302)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    training_df = with_conflicting_columns(
        documents(spark, enumerate([*texts, None, ""]))
    )
    return fit_toxicity_model(
        training_df, create_dataframe(spark, LABEL_SCHEMA, labels)
    )


def test_string_kernel_matches_reference_implementation():
    def extract_features(word):
        weights, padded = Counter(), f"<{word}>"
        for positions in combinations(range(len(padded)), 3):
            if (gaps := positions[2] - positions[0] - 2) <= MAX_GAPS:
                weights[tuple(padded[position] for position in positions)] += (
                    GAP_DECAY**gaps
                )
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter({trigram: weight / norm for trigram, weight in weights.items()})

    words = ["", "a", "cat", "cart", "banana", "bandana", "größer", "ананас"]
    vectors = list(map(extract_features, words))
    expected = [
        [sum(a[key] * b[key] for key in a) ** POWER for b in vectors[1:]]
        for a in vectors
    ]
    np.testing.assert_allclose(Landmarks(words[1:]).kernel(words), expected, atol=1e-9)


def test_recall_and_specificity_on_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, source).join(
        read_labels(spark, source), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize(
    "disguise",
    ["BLOCKHEAD!", "b.l.o.c.k.h.e.a.d", "d i m w i t", "dim*wit"]
    + ["blockxhead", "nincmpoop", "buffooon"],
)
def test_detects_obfuscated_insult_in_long_clean_text(model, disguise):
    clean_text = generate_text(Random(10), 5000)
    texts = pa.array([clean_text, f"{clean_text} {disguise} {clean_text}"])
    clean_score, toxic_score = model.score(texts).to_pylist()
    assert clean_score < 0.5 <= toxic_score


def test_edge_case_documents_are_non_toxic(odd_documents, model):
    rows = with_toxicity(odd_documents, model).collect()
    assert_rows_equal(
        [(row.doc_id, row.predicted) for row in rows],
        [(n, 0) for n, _ in EDGE_CASE_ROWS],
    )
    assert all((row.score == 0) == (row.doc_id in range(4)) for row in rows)
    assert_rows_equal(filter_non_toxic(odd_documents, model), odd_documents)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    df = documents(spark, [(1, "you dimwit"), (2, None)])
    assert_rows_equal(
        filter_non_toxic(
            df, fit_toxicity_model(df, create_dataframe(spark, LABEL_SCHEMA, labels))
        ),
        df,
    )


def test_empty_input_returns_no_scores(no_documents, model):
    assert with_toxicity(no_documents, model).collect() == []
