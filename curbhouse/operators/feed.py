"""Point-of-sale (POS) change feed. Messages are full order snapshots, applied last-write-wins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from curbhouse.frames.basics import id_range_filter
from curbhouse.functions.records import named, make_struct
from curbhouse.operators import facts
from curbhouse.schema import ORDERS
from curbhouse.warehouse import Warehouse

# Sort key for the messages of an order. Greater values are newer.
VERSION_COLUMNS = ["sent_at", "message_id"]
ORDER_STATE_COLUMNS = [name for name in ORDERS.columns if name != "order_id"]


@dataclass(frozen=True)
class Feed:
    """POS messages and their order lines."""

    messages: DataFrame
    lines: DataFrame


def is_voided() -> Column:
    """Return whether a message cancels its order, treating null as false."""
    return coalesce("voided", lit(False))


def get_latest_per_order(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest message for each order, with ``is_voided`` and any extra aggregates.

    Uses an aggregation instead of a window so that it also works on streams, and so that orders
    with many versions are partially aggregated before the shuffle.
    """
    state = {name: col(name) for name in [*VERSION_COLUMNS, *ORDER_STATE_COLUMNS]}
    return (
        messages.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max(make_struct(**state, is_voided=is_voided())).alias("winner"),
            *aggregates,
        )
        .select("*", "winner.*")
        .drop("winner")
    )


def filter_unapplied_messages(
    latest_messages: DataFrame, applied: DataFrame
) -> DataFrame:
    """Keep messages whose order is missing from ``applied`` or has an older version there."""
    applied_versions = applied.select(
        "order_id", struct(*VERSION_COLUMNS).alias("applied")
    )
    return (
        latest_messages.join(applied_versions, "order_id", "left")
        .filter(isnull("applied") | (struct(*VERSION_COLUMNS) > col("applied")))
        .drop("applied")
    )


def with_revenue_attribution(
    latest_messages: DataFrame, feed_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add each message's revenue in ``cents`` and the ``truck_id`` it is attributed to.

    Both are null unless the message is a sale: not voided, with a line for a known item, and from a
    known customer of a known truck.
    """
    active_orders = latest_messages.filter(~col("is_voided")).select(
        "order_id", "message_id", "customer_id"
    )
    lines = feed_lines.distinct().transform(
        id_range_filter(active_orders, "message_id")
    )
    order_totals = active_orders.join(
        facts.sum_line_amounts(lines, warehouse.menu_items, "message_id"), "message_id"
    )
    attributions = facts.filter_known_trucks(
        facts.with_home_truck(order_totals, warehouse), warehouse
    ).select("order_id", "truck_id", zeroifnull("cents").alias("cents"))
    return latest_messages.join(attributions, "order_id", "left")


def compute_revenue_deltas(
    added: DataFrame, retracted: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute the net change in ``order_count`` and ``cents`` from added and retracted orders."""

    def to_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(
            *group_cols, *named(order_count=sign, cents=sign * col("cents"))
        )

    return sum_revenue(
        to_deltas(added, 1), to_deltas(retracted, -1), group_cols
    ).dropna(subset=group_cols)


def sum_revenue(left: DataFrame, right: DataFrame, group_cols: list[str]) -> DataFrame:
    """Union two DataFrames and sum ``order_count`` and ``cents`` by ``group_cols``."""
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(group_cols)
        .agg(*named(order_count=F.sum("order_count"), cents=F.sum("cents")))
    )
