"""Compare market basket analysis against brute-force results, with and without large baskets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from curbhouse.operators.baskets import frequent_item_sets, item_pair_affinity
from tests.support import assert_rows_equal, create_warehouse


def create_basket_warehouse(spark, baskets):
    items = sorted({item for basket in baskets for item in basket})
    lines = [(n, item, 1) for n, basket in enumerate(baskets) for item in basket]
    edge_case_lines = [
        (None, items[0], 1),
        (0, None, 1),
        (0, -1, 1),
        (*lines[0][:2], 5),
        lines[1],
    ]
    menu_items = [(item, "Pie", "1.00", None, 1) for item in items]
    return create_warehouse(
        spark, menu_items=menu_items, order_lines=lines + edge_case_lines
    )


@pytest.fixture(scope="module")
def baskets():
    rng = Random(7)
    sizes = [rng.choice([1, 2, 3, 4, 5]) for _ in range(60)] + [7, 7, 8, 9, 9, 12, 14]
    return [sorted(rng.sample(range(14), size)) for size in sizes]


@pytest.mark.parametrize("ordinary_items", [3, 8, 100])
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, baskets, ordinary_items
):
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            n / support[a],
            n * 67 / (support[a] * support[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert len(baskets) == 67 and 0 < len(expected) < len(pair_counts)
    assert_rows_equal(
        item_pair_affinity(create_basket_warehouse(spark, baskets), 5, ordinary_items),
        expected,
    )


@pytest.mark.parametrize("ordinary_items", [4, 100])
def test_finds_frequent_item_sets_of_every_size(spark, baskets, ordinary_items):
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 15)
        for items in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, items)), len(items), n)
        for items, n in counts.items()
        if n >= 5
    ]
    assert max(size for _, size, _ in expected) >= 4
    warehouse = create_basket_warehouse(spark, baskets)
    item_sets_df = frequent_item_sets(
        warehouse, min_orders=2, one_in=15, ordinary_items=ordinary_items
    )
    assert_rows_equal(item_sets_df, expected)


def test_counts_very_large_baskets_without_enumerating_all_pairs(spark):
    large_baskets = [range(60_000), range(60_000), range(60_000)]
    small_baskets = [[item] for item in range(60_000)] + [[1, 2]]
    pairs_df = item_pair_affinity(
        create_basket_warehouse(spark, large_baskets + small_baskets), min_orders=4
    )
    assert_rows_equal(pairs_df.select("item_a", "item_b", "pair_orders"), [(1, 2, 4)])
