"""Breakdown of how revenue for the same orders changes when the warehouse is reloaded.

Order lines store no price and orders store no truck, so a reload restates historical revenue. The
new snapshot is applied in three cumulative steps: lines, menus, then customers and trucks. All four
scenarios are aggregated together to avoid repeating the large-table shuffles for each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.functions.money import from_cents, to_cents
from curbhouse.functions.numbers import total
from curbhouse.functions.records import named
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

_STATES = ("before", "with_new_lines", "with_new_menus")


def revenue_restatement(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Return the earlier orders' old and restated revenue per truck, with each step's effect."""
    per_customer = materialize(_sum_spend_by_customer(earlier, later))
    sum_exprs = {scenario: F.sum(scenario) for scenario in _STATES}
    truck_dfs = [
        earlier.trucks.select("truck_id"),
        later.trucks.select("truck_id"),
        facts.aggregate_by_home_truck(per_customer, earlier, [], **sum_exprs),
        facts.aggregate_by_home_truck(
            per_customer, later, [], after=sum_exprs["with_new_menus"]
        ),
    ]
    before, with_new_lines, with_new_menus, after = map(total, [*_STATES, "after"])
    amounts_in_cents = {
        "revenue_before": before,
        "line_effect": with_new_lines - before,
        "menu_effect": with_new_menus - with_new_lines,
        "home_effect": after - with_new_menus,
        "revenue_after": after,
    }
    agg_exprs = [
        from_cents(amount).alias(name) for name, amount in amounts_in_cents.items()
    ]
    return union_all(truck_dfs).groupBy("truck_id").agg(*agg_exprs)


def _sum_spend_by_customer(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Sum each customer's spend in the three scenarios that precede the home truck update."""
    lines = _join_snapshots(
        earlier.lines, later.lines, earlier.lines.columns, col("quantity")
    )
    prices = _join_snapshots(
        earlier.menu_items, later.menu_items, ["menu_item_id"], to_cents(col("price"))
    ).withColumnsRenamed({"old": "old_price", "new": "new_price"})
    agg_exprs = named(
        before=F.sum(col("old") * col("old_price")),
        with_new_lines=F.sum(col("new") * col("old_price")),
        with_new_menus=F.sum(col("new") * col("new_price")),
    )
    per_order = (
        join_summary(lines, prices, "menu_item_id").groupBy("order_id").agg(*agg_exprs)
    )
    return (
        per_order.join(
            facts.deduplicate_by_key(earlier.orders, "order_id", "customer_id"),
            "order_id",
        )
        .groupBy("customer_id")
        .agg(*(F.sum(scenario).alias(scenario) for scenario in _STATES))
    )


def _join_snapshots(
    old: DataFrame, new: DataFrame, keys: list[str], value: Column
) -> DataFrame:
    """Return one row per key with its ``old`` and ``new`` values, null where the key is missing."""
    snapshots = [
        old.select(*keys, value.alias("old")),
        new.select(*keys, value.alias("new")),
    ]
    return (
        union_all(snapshots)
        .groupBy(keys)
        .agg(*named(old=F.max("old"), new=F.max("new")))
    )
