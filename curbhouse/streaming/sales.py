"""Streaming sales metrics.

A DataFrame caches its file listing when it is created. Static tables joined to a stream are
therefore passed as loader functions and reloaded for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from curbhouse.frames.basics import semi_join_filter, id_range_filter, top_per_group
from curbhouse.functions.money import from_cents
from curbhouse.operators import facts
from curbhouse.operators.feed import (
    get_latest_per_order,
    compute_revenue_deltas,
    sum_revenue,
    with_revenue_attribution,
)
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Draft, Release, Store
from curbhouse.streaming.runner import (
    Pace,
    deduplicate_stream,
    start_publishing_stream,
    materialize_batch,
)
from curbhouse.warehouse import Warehouse

ORDER_ATTRIBUTIONS = KeyedTable(
    "order_credits",
    key=("order_id",),
    columns="order_id long, truck_id long, cents long",
)
TRUCK_REVENUE = KeyedTable(
    "truck_revenue",
    key=("truck_id",),
    columns="truck_id long, restaurant_name string, order_count long, cents long",
)
ITEM_TOTALS = KeyedTable(
    "item_totals", ("menu_item_id",), columns="menu_item_id long, qty long"
)
LEADERBOARD = KeyedTable(
    "leaderboard",
    key=("truck_id", "place"),
    columns="truck_id long, place int, menu_item_id long, qty long",
)


def start_truck_revenue_stream(
    messages: DataFrame,
    load_feed_lines: Callable[[], DataFrame],
    load_warehouse: Callable[[], Warehouse],
    store: Store,
    config: Pace,
) -> StreamingQuery:
    """Maintain revenue per home truck based on each order's latest message.

    Each order's revenue attribution is stored so that a correction can retract it exactly. A
    message's lines must arrive no later than the message itself.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        feed_lines = load_feed_lines()
        warehouse = load_warehouse()
        latest_orders = materialize_batch(draft, "changed_orders", batch_df)
        retractions = ORDER_ATTRIBUTIONS.read(
            draft, id_range_filter(latest_orders, "order_id")
        )
        additions = materialize_batch(
            draft,
            "changed_credits",
            with_revenue_attribution(latest_orders, feed_lines, warehouse),
        )
        deltas = compute_revenue_deltas(additions, retractions, ["truck_id"])
        existing = TRUCK_REVENUE.read(draft, semi_join_filter(deltas, "truck_id"))
        totals = facts.with_truck_name(
            sum_revenue(existing, deltas, ["truck_id"]), warehouse
        )
        TRUCK_REVENUE.upsert(draft, totals, removed=col("order_count") == 0)
        ORDER_ATTRIBUTIONS.upsert(draft, additions)

    return start_publishing_stream(
        get_latest_per_order(messages), store, process_batch, config
    )


def truck_revenue(release: Release) -> DataFrame:
    """Return revenue per truck, converted from cents to currency units."""
    revenue = TRUCK_REVENUE.read(release)
    return revenue.withColumn("total_revenue", from_cents(col("cents"))).drop("cents")


def start_leaderboard_stream(
    lines: DataFrame,
    load_warehouse: Callable[[], Warehouse],
    store: Store,
    config: Pace,
    top_n: int = 3,
) -> StreamingQuery:
    """Maintain each truck's ``top_n`` best-selling items.

    Refunds can change any item's rank, and an item may be added to a menu after its first sale.
    Totals are therefore stored for all items and ranked against the current menus in each batch.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = materialize_batch(
            draft,
            "new_totals",
            _sum_by_item(batch_df.withColumnRenamed("quantity", "qty")),
        )
        existing = ITEM_TOTALS.read(draft, id_range_filter(updates, "menu_item_id"))
        ITEM_TOTALS.upsert(draft, _sum_by_item(existing.unionByName(updates)))

        warehouse = load_warehouse()
        item_sales = ITEM_TOTALS.read(draft).join(warehouse.menu_items, "menu_item_id")
        top_items = top_per_group(
            item_sales, ["truck_id"], [desc("qty"), "menu_item_id"], top_n
        )
        LEADERBOARD.clear(draft)
        LEADERBOARD.upsert(draft, facts.filter_known_trucks(top_items, warehouse))

    distinct_lines = deduplicate_stream(
        lines.dropna(subset=["menu_item_id", "quantity"])
    )
    return start_publishing_stream(distinct_lines, store, process_batch, config)


def _sum_by_item(df: DataFrame) -> DataFrame:
    return df.groupBy("menu_item_id").agg(F.sum("qty").alias("qty"))
