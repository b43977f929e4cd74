from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import log
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from curbhouse.llm import buckets
from curbhouse.llm.blocks import BlockSizes
from curbhouse.llm.near_duplicates import (
    MinHashSettings,
    find_duplicate_clusters,
    deduplicate_documents,
)
from curbhouse.llm.weighted_minhash import compute_signature, similarity
from curbhouse.llm.workers import ship_library
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_dataframe


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def cluster_by_brute_force(vectors, threshold=0.8, classes=None):
    """Map each key to the smallest key in its cluster, using all-pairs weighted Jaccard similarity."""
    classes = classes or {key: key for key in vectors}
    for a, b in combinations(vectors, 2):
        if (vectors[a] & vectors[b]).total() >= threshold * (
            vectors[a] | vectors[b]
        ).total():
            low, high = sorted((classes[a], classes[b]))
            classes = {
                key: low if value == high else value for key, value in classes.items()
            }
    return classes


def shingle_counts(text):
    words = text.lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def compute_tf_idf(texts):
    counts = {text: shingle_counts(text) for text in texts}
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freqs.items()
    }
    return [Counter({s: n * idf[s] for s, n in counts[text].items()}) for text in texts]


def test_clusters_match_brute_force_across_blocks_relays_and_slices(spark):
    rng = Random(2)
    texts = [generate_text(rng, 150) for _ in range(25)]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 5))
        for text in texts[:10]
        for _ in range(4)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [f"{texts[20]} {generate_text(rng, 60)}" for _ in range(8)]
    texts += [texts[0]] * 40 + [
        texts[1].upper().replace(" ", "\n "),
        "ha " * 50,
        "ha " * 45,
    ]

    settings = MinHashSettings(block_sizes=BlockSizes(8000, fan_out=4), slice_load=2000)
    tf_clusters = cluster_by_brute_force(dict(enumerate(map(shingle_counts, texts))))
    expected = cluster_by_brute_force(
        dict(enumerate(compute_tf_idf(texts))), classes=tf_clusters
    )
    assert 30 < len(set(expected.values())) < len(set(texts)) - 20
    assert_rows_equal(
        find_duplicate_clusters(documents(spark, enumerate(texts)), settings),
        expected.items(),
    )


@pytest.mark.usefixtures("without_broadcast")
def test_large_bucket_finds_all_matches_when_pivot_matches_nothing(spark):
    rng = Random(3)
    shingle_sets = [range(100, 110)]
    for n in range(1, 121):
        unique_shingles = range(1000 * n, 1000 * n + rng.choice([0, 0, 1, 2, 3]))
        shingle_sets.append([*sorted(rng.sample(range(15), 12)), *unique_shingles])

    def build_sketch(n, shingles):
        vector = (
            np.uint64(shingles).tobytes(),
            np.ones(len(shingles), np.float32).tobytes(),
        )
        return n, len(shingles), np.mean(np.array(shingles) >= 1000), *vector, [7, 8]

    sketches = [build_sketch(n, shingles) for n, shingles in enumerate(shingle_sets)]
    columns = (
        "text_id long, size int, own_share double, shingles binary, weights binary"
    )
    ship_library(spark)
    sketches_df = create_dataframe(spark, f"{columns}, buckets array<long>", sketches)
    clusters = dict(
        buckets.cluster_buckets(sketches_df, 0.79, slice_load=9000).collect()
    )
    min_ids = {clusters[n]: n for n in sorted(clusters, reverse=True)}
    expected = cluster_by_brute_force(dict(enumerate(map(Counter, shingle_sets))), 0.79)
    assert 20 < len(set(expected.values())) < 90
    assert {n: min_ids[component] for n, component in clusters.items()} == expected


def test_clusters_many_variants_without_pairwise_comparison(spark):
    rng = Random(4)
    original = generate_text(rng, 400)
    template = generate_text(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(300)]
    texts += [f"{template} {n} {generate_text(rng, 6, 'south')}" for n in range(300)]
    texts += [generate_text(rng, 20) for _ in range(300)]
    one_text_per_slice = MinHashSettings(slice_load=1000)
    with patch.object(buckets, "_tiles", wraps=buckets._tiles) as tiles_spy:
        rows = find_duplicate_clusters(
            documents(spark, enumerate(texts)), one_text_per_slice
        ).collect()
    sizes = Counter(row.class_id for row in rows)
    assert sizes[0] == 300 and sizes[300] == 300 and len(sizes) == 302
    assert buckets._tiles(*tiles_spy.call_args.args).count() < len(texts)


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    rng = Random(5)
    original = generate_text(rng, 100)
    template = generate_text(rng, 100)
    footer = generate_text(rng, 30)
    texts = [original, *(apply_random_edits(rng, original, 2) for _ in range(199))]
    texts += [f"{template} {n} {generate_text(rng, 14, 'south')}" for n in range(200)]
    texts += [f"{generate_text(rng, 30)} {footer}" for _ in range(200)]
    article = generate_text(rng, 100)
    texts += [article, f"{article} {footer}"]
    one_text_per_slice = MinHashSettings(slice_load=1000)
    with patch.object(buckets, "_tiles", wraps=buckets._tiles) as tiles_spy:
        clusters_df = find_duplicate_clusters(
            documents(spark, enumerate(texts)), one_text_per_slice
        )
    canonical_ids = dict.fromkeys(range(200), 0) | {601: 600}
    assert_rows_equal(
        clusters_df, [(n, canonical_ids.get(n, n)) for n in range(len(texts))]
    )
    assert buckets._tiles(*tiles_spy.call_args.args).count() < len(texts)


def test_tile_rows_scale_linearly_for_large_cluster_with_outliers(spark):
    def count_tile_rows(num_variants):
        rng = Random(6)
        original = generate_text(rng, 150)
        texts = [
            original,
            *(
                apply_random_edits(rng, original, 1 + n % 4)
                for n in range(num_variants)
            ),
        ]
        ten_texts_per_slice = MinHashSettings(slice_load=10_000)
        with patch.object(buckets, "_tiles", wraps=buckets._tiles) as tiles_spy:
            clusters_df = find_duplicate_clusters(
                documents(spark, enumerate(texts)), ten_texts_per_slice
            )
        assert (
            num_variants / 10
            < len({row.class_id for row in clusters_df.collect()})
            < num_variants / 4
        )
        return buckets._tiles(*tiles_spy.call_args.args).count()

    small_count = count_tile_rows(200)
    large_count = count_tile_rows(800)
    assert large_count < 5 * small_count and large_count < 800 * MinHashSettings().bands


@pytest.mark.usefixtures("without_broadcast")
def test_links_outliers_that_match_only_through_shared_edits(spark):
    rng = np.random.default_rng(7)
    idf = rng.uniform(1, 4, 90)
    counts = np.tile(np.arange(90) < 40, (250, 1)).astype(int)
    for n, row in enumerate(counts):
        if n > 150:
            row[:] = counts[rng.integers(n)]
        positions = rng.choice(90, rng.integers(2, 14), replace=False)
        row[positions] = rng.integers(0, 3, len(positions))
    weightings = np.float32([counts * idf, counts])

    def build_sketch(n):
        shingles = np.flatnonzero(counts[n])
        vector = np.uint64(shingles).tobytes(), weightings[:, n, shingles].tobytes()
        return n, len(shingles), 0.0, *vector, [7]

    columns = (
        "text_id long, size int, own_share double, shingles binary, weights binary"
    )
    ship_library(spark)
    sketches_df = create_dataframe(
        spark,
        f"{columns}, buckets array<long>",
        list(map(build_sketch, range(len(counts)))),
    )
    clusters = dict(
        buckets.cluster_buckets(sketches_df, 0.79, slice_load=9000).collect()
    )
    min_ids = {clusters[n]: n for n in sorted(clusters, reverse=True)}
    expected = None
    for weights in weightings.tolist():
        vectors = {n: +Counter(dict(enumerate(row))) for n, row in enumerate(weights)}
        expected = cluster_by_brute_force(vectors, 0.79, expected)
    assert 10 < len(set(expected.values())) < 150
    assert {n: min_ids[component] for n, component in clusters.items()} == expected


@pytest.mark.parametrize("size", [5, 1000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles = np.sort(rng.integers(0, 2**64, size, np.uint64))
    weights_a, weights_b = rng.uniform(1, 30, (2, size)).astype(np.float32)
    match_rate = np.mean(
        compute_signature(shingles, weights_a, 3001)
        == compute_signature(shingles, weights_b, 3001)
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert similarity(shingles, weights_a, shingles, weights_b) == pytest.approx(
        jaccard
    )
    assert match_rate == pytest.approx(jaccard, abs=0.03)


def test_assigns_cluster_to_every_edge_case_document(odd_documents):
    canonical_ids = {1: 0, 2: 0, 3: 0, 51: 50}
    assert_rows_equal(
        find_duplicate_clusters(odd_documents),
        [(n, canonical_ids.get(n, n)) for n, _ in EDGE_CASE_ROWS],
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(odd_documents):
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 3, 51)}
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert_rows_equal(
        deduplicate_documents(odd_documents),
        [(*row, *extra_values) for row in expected_rows],
    )


def test_empty_input_returns_no_clusters(no_documents):
    assert find_duplicate_clusters(no_documents).isEmpty()
