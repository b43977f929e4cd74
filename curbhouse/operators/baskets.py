"""Market basket analysis: item pair affinity and frequent itemsets.

A basket is the set of known items on one order. Baskets are stored as (order, item) rows and are
never collected into arrays. Counts are exact for baskets of any size:

* Items below the minimum support cannot be part of a frequent itemset and are pruned first.
* In a regular basket, the number of pairs per item is bounded.
* Large baskets use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A pair with support
  of at least n must occur outside its first item's n - 1 largest baskets. Those baskets generate
  no candidates and are only probed for candidates generated elsewhere, so a few very large orders
  add only linear cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.frames.running import with_row_number
from curbhouse.functions.records import named
from curbhouse.functions.text import format_id_list
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# Baskets with more items than this are treated as large. The value only affects performance.
MAX_REGULAR_BASKET_ITEMS = 128


def item_pair_affinity(
    warehouse: Warehouse,
    min_orders: int = 5,
    ordinary_items: int = MAX_REGULAR_BASKET_ITEMS,
) -> DataFrame:
    """Return item pairs found in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = _Baskets(warehouse, ordinary_items)
    pairs = (
        baskets.pairs(baskets.of_frequent_items(min_orders), [], min_orders)
        .groupBy(*named(item_a=col("item"), item_b=col("partner")))
        .agg(count("*").alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )
    for side in "ab":
        support = baskets.support.toDF(f"item_{side}", f"orders_{side}")
        pairs = join_summary(pairs, support, f"item_{side}")
    pair_orders = col("pair_orders").cast("double")
    orders_a = col("orders_a").cast("double")
    return pairs.select(
        "item_a",
        "item_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        *named(
            confidence=pair_orders / orders_a,
            lift=pair_orders * baskets.count / (orders_a * col("orders_b")),
        ),
    )


def frequent_item_sets(
    warehouse: Warehouse,
    min_orders: int = 20,
    one_in: int = 100_000,
    ordinary_items: int = MAX_REGULAR_BASKET_ITEMS,
) -> DataFrame:
    """Return all frequent itemsets of two or more items.

    An itemset is frequent if it occurs in at least ``min_orders`` baskets and at least
    ``1 / one_in`` of all baskets. Each iteration extends the itemsets by one item, joining frequent
    itemsets in the same basket that differ only in their last item, so the input keeps shrinking.
    """
    baskets = _Baskets(warehouse, ordinary_items)
    min_support = max(min_orders, -(-baskets.count // one_in))
    basket_items = baskets.of_frequent_items(min_support)
    prefix_cols = []
    results = []
    while True:
        new_prefix_col = f"stem_{len(prefix_cols)}"
        renamed_cols = col("item").alias(new_prefix_col), col("partner").alias("item")
        pairs = baskets.pairs(basket_items, prefix_cols, min_support)
        occurrences = materialize(pairs.select("order_id", *prefix_cols, *renamed_cols))
        prefix_cols = [*prefix_cols, new_prefix_col]
        item_cols = [*prefix_cols, "item"]
        itemsets = materialize(
            occurrences.groupBy(item_cols).count().filter(col("count") >= min_support)
        )
        output_cols = named(
            item_ids=format_id_list(array(*item_cols)),
            set_size=len(item_cols),
            order_count=col("count"),
        )
        results.append(itemsets.select(*output_cols))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if len(itemsets.take(len(item_cols) + 1)) <= len(item_cols):
            return union_all(results)
        basket_items = materialize(occurrences.join(itemsets, item_cols, "left_semi"))


class _Baskets:
    """The baskets of a warehouse as rows of ``order_id`` and ``item``."""

    def __init__(self, warehouse: Warehouse, ordinary_items: int):
        self._ordinary_items = ordinary_items
        order_items = (
            warehouse.lines.select("order_id", col("menu_item_id").alias("item"))
            .filter(isnotnull("order_id") & isnotnull("item"))
            .distinct()
        )
        known_items = warehouse.menu_items.select(col("menu_item_id").alias("item"))
        support = (
            order_items.groupBy("item").count().join(known_items, "item", "left_semi")
        )
        self._members = materialize(join_summary(order_items, support, "item"))
        basket_sizes = self._members.groupBy("order_id").agg(count("*").alias("size"))
        is_large = col("size") > ordinary_items
        self.count, large_count = basket_sizes.agg(
            count("*"), count_if(is_large)
        ).first()
        self.support = self._members.groupBy("item").count()
        self._wide = materialize(basket_sizes.filter(is_large)) if large_count else None

    def of_frequent_items(self, min_support: int) -> DataFrame:
        """Return the rows for items that occur in at least ``min_support`` baskets."""
        return self._members.filter(col("count") >= min_support).drop("count")

    def pairs(
        self, basket_items: DataFrame, prefix_cols: list[str], min_support: int
    ) -> DataFrame:
        """Return pair occurrences with ``item < partner`` that share a basket and prefix.

        For pairs that meet ``min_support``, every occurrence is returned exactly once.
        """
        join_keys = ["order_id", *prefix_cols]
        if self._wide is None:
            return _join_item_pairs(basket_items, basket_items, join_keys)

        regular_baskets = basket_items.join(self._wide, "order_id", "left_anti")
        large_baskets = basket_items.join(self._wide, "order_id")
        ranked = materialize(
            with_row_number(
                large_baskets,
                [*prefix_cols, "item"],
                [desc("size"), "order_id"],
                "place",
            )
        )
        large_baskets = ranked.select(*join_keys, "item")
        is_probe_only = col("place") < min_support
        probe_items = ranked.filter(is_probe_only).select(large_baskets.columns)
        seed_items = ranked.filter(~is_probe_only).select(large_baskets.columns)
        large_basket_pairs = self._pair_up_in_blocks(
            seed_items, large_baskets, join_keys
        )
        candidates = materialize(
            _join_item_pairs(regular_baskets, regular_baskets, join_keys).unionByName(
                large_basket_pairs
            )
        )
        return candidates.unionByName(
            _count_candidate_pairs(
                candidates, probe_items, large_baskets, prefix_cols, min_support
            )
        )

    def _pair_up_in_blocks(
        self, seed_items: DataFrame, basket_items: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Generate pairs in large baskets, salted into regular-sized blocks to spread the work."""
        num_blocks = col("blocks")
        block_counts = seed_items.groupBy(join_keys).agg(
            ceil(count("*") / self._ordinary_items).alias("blocks")
        )
        salted_items = join_summary(seed_items, block_counts, join_keys).select(
            *join_keys, "item", pmod(xxhash64("item"), num_blocks).alias("block")
        )
        replicated_items = join_summary(basket_items, block_counts, join_keys).select(
            *join_keys, "item", explode(sequence(lit(0), num_blocks - 1)).alias("block")
        )
        return _join_item_pairs(
            salted_items, replicated_items, [*join_keys, "block"]
        ).drop("block")


def _join_item_pairs(
    seed_items: DataFrame, basket_items: DataFrame, join_keys: list[str]
) -> DataFrame:
    partners = basket_items.withColumnRenamed("item", "partner")
    return seed_items.join(partners, join_keys).filter(col("item") < col("partner"))


def _count_candidate_pairs(
    candidates: DataFrame,
    probe_items: DataFrame,
    large_baskets: DataFrame,
    prefix_cols: list[str],
    min_support: int,
) -> DataFrame:
    """Return occurrences of candidate pairs in their first item's probe-only baskets.

    Candidates that cannot reach ``min_support`` are pruned before the lookup.
    """
    item_keys = [*prefix_cols, "item"]
    probe_counts = probe_items.groupBy(item_keys).agg(count("*").alias("reserve"))
    viable_candidates = (
        join_summary(
            candidates.groupBy(*item_keys, "partner").count(), probe_counts, item_keys
        )
        .filter(col("count") + col("reserve") >= min_support)
        .select(*item_keys, "partner")
    )
    partners = large_baskets.withColumnRenamed("item", "partner")
    return viable_candidates.join(probe_items, item_keys).join(
        partners, partners.columns, "left_semi"
    )
