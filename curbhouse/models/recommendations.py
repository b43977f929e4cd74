"""Popularity-based recommendations of menu items that a customer has not purchased.

Purchases depend on location, so the best signal is what other customers of the same truck bought.
Customers are grouped into cohorts (the ``circle`` column) by their most-used truck, and items are
ranked by distinct buyers within each cohort. The global ranking fills any remaining slots.

This avoids a cross join of customers and items. For a customer with n purchased items, the top
n + k of a ranking contain at least k new ones, so only those ranks are joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from curbhouse.frames.basics import join_summary, top_per_group, union_all
from curbhouse.frames.running import with_row_number
from curbhouse.functions.numbers import total
from curbhouse.functions.records import explode_structs, named, make_struct
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# Bonus given to the home truck in cohort assignment, equivalent to this many purchased items.
HOME_TRUCK_WEIGHT = 1.5

_OWN_CIRCLE, _EVERYONE = 0, 1
_RANKING_KEY = ["audience", "circle"]
_RANKS_PER_BLOCK = 50_000


def item_recommendations(
    warehouse: Warehouse, cutoff: date, count: int = 5
) -> DataFrame:
    """Return the top ``count`` new items for each known customer with a purchase by ``cutoff``."""
    purchases = materialize(_get_purchased_items(warehouse, cutoff))
    cohorts = materialize(_assign_cohorts(purchases, warehouse))
    rankings = _rank_items_by_popularity(purchases, cohorts, warehouse.menu_items)
    candidates = (
        _get_candidate_ranks(cohorts, rankings, count)
        .join(rankings, [*_RANKING_KEY, "rank"])
        .join(purchases, ["customer_id", "menu_item_id"], "left_anti")
    )
    # Over-fetch before deduplicating: fewer than ``count`` cohort items recur in the global list.
    shortlist = top_per_group(
        candidates, ["customer_id"], ["audience", "rank"], 2 * count
    )
    deduped = shortlist.groupBy("customer_id", "menu_item_id").agg(
        F.min("place").alias("merit")
    )
    return top_per_group(deduped, ["customer_id"], ["merit"], count).select(
        "customer_id", "place", "menu_item_id"
    )


def _get_purchased_items(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return distinct customer-item pairs for known items, with the truck that sells each item."""
    orders = warehouse.orders.filter(
        (col("order_date") <= cutoff) & isnotnull("customer_id")
    )
    return (
        facts.deduplicate_for_lookup(warehouse.lines, "order_id", "menu_item_id")
        .join(
            facts.deduplicate_for_lookup(orders, "order_id", "customer_id"), "order_id"
        )
        .select("customer_id", "menu_item_id")
        .distinct()
        .join(warehouse.menu_items.select("menu_item_id", "truck_id"), "menu_item_id")
    )


def _assign_cohorts(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each known customer's cohort (``circle``, null if no truck) and ``items_tried``."""
    home_trucks = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", "truck_id", *named(home=1)
    )
    weight = col("items") + HOME_TRUCK_WEIGHT * col("home")
    top_truck = F.max(when(isnotnull("truck_id"), struct(weight, "truck_id")))[
        "truck_id"
    ]
    return (
        union_all(
            [purchases.select("customer_id", "truck_id", *named(items=1)), home_trucks]
        )
        .groupBy("customer_id", "truck_id")
        .agg(*named(items=total("items"), home=total("home")))
        .groupBy("customer_id")
        .agg(
            *named(
                circle=top_truck, items_tried=F.sum("items"), is_known=F.sum("home") > 0
            )
        )
        .filter(col("is_known") & (col("items_tried") > 0))
        .drop("is_known")
    )


def _rank_items_by_popularity(
    purchases: DataFrame, cohorts: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Rank purchased items within each cohort, and all items globally, by buyers (``fans``)."""
    scopes = [
        make_struct(audience=_OWN_CIRCLE, circle=col("circle")),
        make_struct(audience=_EVERYONE, circle=0),
    ]
    buyers = purchases.join(cohorts, "customer_id").select(
        "menu_item_id", explode_structs(scopes)
    )
    all_items = menu_items.select(
        "menu_item_id", *named(audience=_EVERYONE, circle=0, fans=0)
    )
    popularity = (
        union_all([buyers.withColumn("fans", lit(1)), all_items])
        .groupBy(*_RANKING_KEY, "menu_item_id")
        .agg(F.sum("fans").alias("fans"))
    )
    return with_row_number(
        popularity, _RANKING_KEY, [desc("fans"), "menu_item_id"], "rank"
    )


def _get_candidate_ranks(
    cohorts: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Generate enough ranks per customer and required ranking to cover ``count`` new items."""
    cohort_rankings = rankings.filter(col("audience") == _OWN_CIRCLE)
    ranking_lengths = cohort_rankings.groupBy("circle").agg(
        F.count("*").alias("length")
    )
    required = col("items_tried") + count
    length = zeroifnull("length")
    lookups = [
        make_struct(
            audience=_OWN_CIRCLE, circle=col("circle"), depth=least(required, length)
        ),
        make_struct(
            audience=_EVERYONE, circle=0, depth=when(length < required, required)
        ),
    ]
    # The walk-in account has bought nearly every item, so repartition by rank block to avoid skew.
    start, depth = col("first"), col("depth")
    end = least(depth, start + _RANKS_PER_BLOCK - 1)
    return (
        join_summary(cohorts, ranking_lengths, "circle", "left")
        .select("customer_id", explode_structs(lookups))
        .filter(depth > 0)
        .withColumn("first", explode(sequence(lit(1), depth, lit(_RANKS_PER_BLOCK))))
        .repartition("customer_id", start)
        .select(
            "customer_id", *_RANKING_KEY, explode(sequence(start, end)).alias("rank")
        )
    )
