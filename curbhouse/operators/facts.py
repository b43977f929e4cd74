"""Shared joins and aggregations, designed to handle skewed keys.

One drink appears on a large share of all lines, and the walk-in account places a large share of all
orders. Where possible, rows are pre-aggregated by the skewed key before joining. Otherwise both
join inputs come directly from a shuffle, which lets adaptive query execution (AQE) split the skewed
partition. Deduplication always happens before a join: done afterwards, it would run in the join's
own tasks and prevent the skew join optimization.

No broadcast hints are used, since every table grows with the business.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from curbhouse.frames.basics import semi_join_filter
from curbhouse.functions.money import to_cents
from curbhouse.functions.records import named
from curbhouse.functions.text import equals_ignoring_case
from curbhouse.schema import CUSTOMERS, LINES, LOTS, ORDERS
from curbhouse.warehouse import Warehouse


def deduplicate_tables(warehouse: Warehouse) -> Warehouse:
    """Deduplicate tables for SQL queries, skipping those with unique ids to avoid a shuffle."""
    deduplicated = warehouse.distinct()
    return warehouse.replacing(
        {t: deduplicated[t] for t in (CUSTOMERS, ORDERS, LINES, LOTS)}
    )


def deduplicate_by_key(rows: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Return one row per ``key``, partitioned for a one-to-one join on that key."""
    return rows.select(key, *columns).dropDuplicates([key])


def deduplicate_for_lookup(
    rows: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Deduplicate the selected columns for a join whose other side may be skewed.

    Unlike :func:`deduplicate_by_key`, this does not leave the result partitioned by ``key``, which
    would prevent the skew join optimization.
    """
    return rows.select(key, *columns).distinct()


def filter_known_trucks(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep rows whose ``truck_id`` exists in the trucks table."""
    return rows.join(warehouse.trucks.select("truck_id"), "truck_id", "left_semi")


def with_truck_name(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Inner join to trucks, with ``truck_id`` and ``restaurant_name`` as the first columns."""
    return warehouse.trucks.select("truck_id", "restaurant_name").join(rows, "truck_id")


def find_trucks_by_name(warehouse: Warehouse, truck_name: str) -> DataFrame:
    """Return all trucks named ``truck_name``, matched case-insensitively (ASCII only)."""
    return warehouse.trucks.filter(
        equals_ignoring_case(col("restaurant_name"), truck_name)
    )


def get_truck_menu(warehouse: Warehouse, truck_name: str) -> DataFrame:
    """Return the menu items of all trucks named ``truck_name``."""
    return warehouse.menu_items.join(
        find_trucks_by_name(warehouse, truck_name), "truck_id", "left_semi"
    )


def is_enrolled() -> Column:
    """Return whether a customer is in the loyalty program. A blank number counts as enrolled."""
    return isnotnull("loyalty_number").alias("enrolled")


def get_dated_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders with a non-null ``order_date``."""
    return warehouse.orders.filter(isnotnull("order_date"))


def filter_lines_by_order_date(
    lines: DataFrame,
    warehouse: Warehouse,
    start_date: date | Column,
    end_date: date | Column,
) -> DataFrame:
    """Keep lines whose order date is between ``start_date`` and ``end_date``, inclusive.

    Order ids increase over time, so filtering on the id range lets the scan skip most other lines.
    """
    orders = warehouse.orders.filter(col("order_date").between(start_date, end_date))
    in_id_range = col("order_id").between(
        *orders.agg(F.min("order_id"), F.max("order_id")).first()
    )
    return lines.filter(in_id_range).transform(semi_join_filter(orders, "order_id"))


def with_line_amounts(
    lines: DataFrame, menu_items: DataFrame, *item_columns: str
) -> DataFrame:
    """Inner join lines to menu items and add ``cents``, the current price times quantity."""
    prices = menu_items.select(
        "menu_item_id", to_cents(col("price")).alias("cents"), *item_columns
    )
    amount = col("cents") * col("quantity")
    return lines.join(prices, "menu_item_id").withColumn("cents", amount)


def sum_line_amounts(
    lines: DataFrame, menu_items: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Sum ``cents`` for known items per order or message. The sum is null if all amounts are."""
    return (
        with_line_amounts(lines, menu_items)
        .groupBy(key)
        .agg(F.sum("cents").alias("cents"))
    )


def compute_order_sales(
    warehouse: Warehouse, orders: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``order_id``, ``columns`` and total ``cents`` for orders containing a known item."""
    totals = sum_line_amounts(warehouse.distinct_lines, warehouse.menu_items)
    return deduplicate_by_key(orders, "order_id", *columns).join(totals, "order_id")


def sum_units_by_item(lines: DataFrame) -> DataFrame:
    """Sum line quantities per menu item as ``units``."""
    return lines.groupBy("menu_item_id").agg(F.sum("quantity").alias("units"))


def with_home_truck(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Inner join to customers to add ``truck_id``, which may not exist in the trucks table."""
    return rows.join(
        deduplicate_for_lookup(warehouse.customers, "customer_id", "truck_id"),
        "customer_id",
    )


def aggregate_by_home_truck(
    rows: DataFrame,
    warehouse: Warehouse,
    group_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate rows by the customer's home truck and ``group_cols``, dropping unknown trucks."""
    summary = (
        with_home_truck(rows, warehouse)
        .groupBy("truck_id", *group_cols)
        .agg(*named(**aggregates))
    )
    return filter_known_trucks(summary, warehouse)
