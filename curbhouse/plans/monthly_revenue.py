"""Incrementally maintain monthly revenue per truck from the point-of-sale (POS) feed.

A refresh never recomputes a month. For each changed order it retracts the previous contribution
and adds the new one, then rewrites only the month partitions with a nonzero delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from curbhouse.frames.basics import id_range_filter
from curbhouse.functions.dates import month_start
from curbhouse.functions.money import from_cents
from curbhouse.functions.records import named
from curbhouse.operators import facts
from curbhouse.operators.feed import (
    Feed,
    get_latest_per_order,
    filter_unapplied_messages,
    compute_revenue_deltas,
    sum_revenue,
    with_revenue_attribution,
)
from curbhouse.operators.revenue import monthly_revenue
from curbhouse.schema import LINES, ORDERS
from curbhouse.scratch import materialize
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Release, Store, get_partition_names
from curbhouse.warehouse import Warehouse

MONTHLY_REVENUE = "monthly_revenue"

# Snapshot of monthly revenue at build time, before any feed is applied.
BASELINE_REVENUE = "built_revenue"

# The last applied message and current revenue contribution of each order seen in the feed.
FEED_ORDERS = KeyedTable(
    "fed_orders",
    key=("order_id",),
    columns="order_id long, sent_at timestamp_ntz, message_id long,"
    " truck_id long, order_month date, cents long",
)

_TRUCK_MONTH_KEY = ["truck_id", "order_month"]


def build_monthly_revenue(warehouse: Warehouse, store: Store) -> Release:
    """Rebuild all months from the warehouse, discarding any previously applied feed state."""
    draft = store.draft()
    draft.replace_parts(MONTHLY_REVENUE, monthly_revenue(warehouse), col("order_month"))
    draft.replace(BASELINE_REVENUE, draft.read(MONTHLY_REVENUE))
    FEED_ORDERS.clear(draft)
    return draft.publish()


def apply_feed(warehouse: Warehouse, feed: Feed, store: Store) -> Release:
    """Apply the feed to the revenue table, which must have been built from ``warehouse``."""
    draft = store.draft()
    latest_messages = materialize(get_latest_per_order(feed.messages))
    applied = FEED_ORDERS.read(draft, id_range_filter(latest_messages, "order_id"))
    changes = filter_unapplied_messages(latest_messages, applied)
    additions = materialize(
        _with_month(with_revenue_attribution(changes, feed.lines, warehouse))
    )
    retractions = applied.join(changes, "order_id", "left_semi").unionByName(
        _compute_baseline_attribution(
            warehouse, changes.join(applied, "order_id", "left_anti")
        ),
        allowMissingColumns=True,
    )
    deltas = materialize(
        compute_revenue_deltas(additions, retractions, _TRUCK_MONTH_KEY).filter(
            "order_count != 0 OR cents != 0"
        )
    )
    if months := get_partition_names(deltas, col("order_month")):
        updated = sum_revenue(
            draft.read(MONTHLY_REVENUE, months), deltas, _TRUCK_MONTH_KEY
        )
        remaining = updated.filter(col("order_count") > 0)
        draft.replace_parts(MONTHLY_REVENUE, remaining, col("order_month"), months)
    FEED_ORDERS.upsert(draft, additions)
    return draft.publish()


def compare_with_baseline(release: Release) -> DataFrame:
    """Compare baseline and current orders and revenue per truck and month, using 0 for no sales."""

    def read_metrics(table: str, suffix: str) -> DataFrame:
        metrics = {
            f"orders_{suffix}": col("order_count"),
            f"revenue_{suffix}": from_cents(col("cents")),
        }
        return release.read(table).select(*_TRUCK_MONTH_KEY, *named(**metrics))

    return (
        read_metrics(BASELINE_REVENUE, "before")
        .join(read_metrics(MONTHLY_REVENUE, "after"), _TRUCK_MONTH_KEY, "full")
        .fillna(0)
        .select(
            *_TRUCK_MONTH_KEY,
            "orders_before",
            "orders_after",
            "revenue_before",
            "revenue_after",
        )
    )


def _compute_baseline_attribution(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Compute the given orders' contributions to the baseline revenue."""
    deduplicated = warehouse.distinct()
    order_filter = id_range_filter(orders, "order_id")
    affected = warehouse.replacing(
        {table: order_filter(deduplicated[table]) for table in (ORDERS, LINES)}
    )
    sales = facts.compute_order_sales(
        affected, affected.orders, "customer_id", "order_date"
    )
    attributed = facts.filter_known_trucks(
        facts.with_home_truck(sales, warehouse), warehouse
    )
    return _with_month(attributed).withColumn("cents", zeroifnull("cents"))


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", month_start(col("order_date")))
