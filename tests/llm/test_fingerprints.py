from __future__ import annotations

from hashlib import shake_128
from struct import pack, unpack

import pytest

from curbhouse.llm.fingerprints import (
    with_fingerprints,
    with_similarity,
    with_updated_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, create_dataframe


def compute_reference_fingerprint(text):
    lanes = [0] * 256
    for paragraph in filter(None, (text or "").split("\n")):
        digest = shake_128(paragraph.encode()).digest(152)
        signs = [2 * int(bit) - 1 for byte in digest[128:] for bit in f"{byte:08b}"]
        lanes = [
            (a + b) % 2**16
            for a, b in zip(lanes, [*unpack("<64H", digest[:128]), *signs])
        ]
    return pack("<256H", *lanes)


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_case_fingerprints_equal_sum_of_paragraph_hashes(odd_documents):
    actual = with_fingerprints(odd_documents).select("doc_id", "fingerprint")
    assert_rows_equal(
        actual,
        [
            (doc_id, compute_reference_fingerprint(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    numbers = range(9000)
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb c",
        lines(numbers),
        lines(reversed(numbers)),
    ]
    rows = (
        with_fingerprints(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_incremental_update_needs_only_changed_paragraphs(spark):
    edits = [
        (
            compute_reference_fingerprint("a\nb\nb\nc"),
            "b\nc",
            "d",
            compute_reference_fingerprint("a\nb\nd"),
        ),
        (
            compute_reference_fingerprint("a"),
            "a",
            None,
            compute_reference_fingerprint(""),
        ),
        (None, None, "x\ny", compute_reference_fingerprint("y\nx")),
    ]
    df = create_dataframe(
        spark, "old binary, deleted string, inserted string, wanted binary", edits
    )
    updated_rows = with_updated_fingerprint(
        df, "new", "old", "deleted", "inserted"
    ).collect()
    assert [row.new.fingerprint for row in updated_rows] == [
        row.wanted for row in updated_rows
    ]
    assert [row.new.likeness for row in updated_rows] == pytest.approx(
        [0.71, 0, 0], abs=0.15
    )


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        (
            compute_reference_fingerprint(lines(range(20))),
            compute_reference_fingerprint(lines(range(n, n + 20))),
        )
        for n in (0, 2, 10, 20)
    ]
    df = create_dataframe(
        spark,
        "a binary, b binary",
        [
            *pairs,
            (None, compute_reference_fingerprint("")),
            (None, compute_reference_fingerprint("a")),
        ],
    )
    similarities = [
        row.likeness for row in with_similarity(df, {"likeness": ("a", "b")}).collect()
    ]
    assert similarities == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.15)
    assert similarities[0] == similarities[4] == 1


def test_empty_input_returns_no_fingerprints(no_documents):
    assert with_fingerprints(no_documents).collect() == []
