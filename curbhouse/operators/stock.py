"""Inventory queries on ingredient lot expiration and stock on hand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.frames.running import with_row_number
from curbhouse.functions.numbers import total
from curbhouse.functions.records import explode_structs, named, make_struct
from curbhouse.operators import facts
from curbhouse.warehouse import Warehouse

EXPIRY_WARNING_DAYS = 30
RECENT_SALES_DAYS = 30


def count_expiring_within_days(
    warehouse: Warehouse, as_of: date, days: int = EXPIRY_WARNING_DAYS
) -> DataFrame:
    """Count lots per truck that expire from ``as_of`` to ``days`` days later, inclusive."""
    return _count_expiring_by_truck(warehouse, as_of, date_add(lit(as_of), days))


def count_expiring_within_month(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count lots per truck that expire from ``as_of`` to one calendar month later, inclusive."""
    return _count_expiring_by_truck(warehouse, as_of, add_months(lit(as_of), 1))


def expiring_stock_demand(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rank each truck's expiring lots by expiration date, with their menu item's recent sales."""
    expiry_cutoff = as_of + timedelta(EXPIRY_WARNING_DAYS)
    lots = facts.deduplicate_by_key(
        warehouse.lots.filter(col("expiration_date").between(as_of, expiry_cutoff)),
        "item_id",
        "truck_id",
        "menu_item_id",
        datediff("expiration_date", lit(as_of)).alias("days_left"),
    )
    lots = facts.filter_known_trucks(lots, warehouse)
    ranked_lots = with_row_number(
        lots, ["truck_id"], ["days_left", "item_id"], "use_order"
    )

    sales_start = as_of - timedelta(RECENT_SALES_DAYS - 1)
    recent_lines = facts.filter_lines_by_order_date(
        warehouse.distinct_lines, warehouse, sales_start, as_of
    )
    units_sold = facts.sum_units_by_item(recent_lines)
    demand = warehouse.menu_items.join(units_sold, "menu_item_id", "left").select(
        "menu_item_id", zeroifnull("units").alias("recent_units")
    )
    return join_summary(ranked_lots, demand, "menu_item_id", "left").select(
        "item_id", "truck_id", "menu_item_id", "days_left", "recent_units", "use_order"
    )


def daily_stock_on_hand(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Count lots on hand, and how many of them expire soon, for each truck and day with stock.

    To avoid exploding lots into daily rows, each lot emits three deltas (arrival, expiry warning,
    removal). These are summed per truck and day, and only the running totals are forward-filled.
    """
    start = lit(start_date)
    end = lit(end_date)
    expiry = col("expiration_date")
    lots = facts.deduplicate_by_key(
        _get_valid_lots(warehouse).filter(
            (col("date_purchased") <= end) & (expiry >= start)
        ),
        "item_id",
        "truck_id",
        "date_purchased",
        "expiration_date",
    )
    arrival_date = greatest("date_purchased", start)
    removal_date = date_add(least(expiry, end), 1)
    warning_date = least(
        greatest(arrival_date, date_sub(expiry, EXPIRY_WARNING_DAYS)), removal_date
    )
    deltas = [
        make_struct(day=arrival_date, held=1, expiring=0),
        make_struct(day=warning_date, held=0, expiring=1),
        make_struct(day=removal_date, held=-1, expiring=-1),
    ]
    daily_deltas = (
        lots.select("truck_id", explode_structs(deltas))
        .groupBy("truck_id", "day")
        .agg(*named(held=F.sum("held"), expiring=F.sum("expiring")))
    )
    window = Window.partitionBy("truck_id").orderBy("day")
    stock_levels = facts.filter_known_trucks(daily_deltas, warehouse).select(
        "truck_id",
        "day",
        *named(
            until=date_sub(lead("day").over(window), 1),
            lots_on_hand=F.sum("held").over(window),
            lots_expiring_30d=F.sum("expiring").over(window),
        ),
    )
    return stock_levels.filter(col("lots_on_hand") > 0).select(
        "truck_id",
        explode(sequence("day", "until")).alias("stock_day"),
        "lots_on_hand",
        "lots_expiring_30d",
    )


def sold_without_fresh_stock(warehouse: Warehouse) -> DataFrame:
    """Count each menu item's lines sold with no unexpired lot in stock, since its first lot.

    Instead of a range join, sales and lot deltas are unioned and aggregated to one row per item and
    day, which avoids data skew on best-selling items.
    """
    order_dates = facts.deduplicate_for_lookup(
        facts.get_dated_orders(warehouse), "order_id", "order_date"
    )
    sales = warehouse.distinct_lines.join(order_dates, "order_id").select(
        "menu_item_id", *named(day=col("order_date"), lines=1)
    )
    deltas = [
        make_struct(day=col("date_purchased"), bought=1, fresh=1),
        make_struct(day=date_add("expiration_date", 1), bought=0, fresh=-1),
    ]
    timeline = (
        union_all(
            [
                sales,
                _get_valid_lots(warehouse).select(
                    "menu_item_id", explode_structs(deltas)
                ),
            ]
        )
        .groupBy("menu_item_id", "day")
        .agg(*named(lines=total("lines"), bought=total("bought"), fresh=total("fresh")))
    )
    window = Window.partitionBy("menu_item_id").orderBy("day")
    no_fresh_stock = col("fresh") == 0
    return (
        timeline.withColumns(
            {name: F.sum(name).over(window) for name in ("bought", "fresh")}
        )
        .filter((col("lines") > 0) & (col("bought") > 0))
        .groupBy("menu_item_id")
        .agg(
            *named(
                audited_lines=F.sum("lines"),
                uncovered_lines=total(when(no_fresh_stock, col("lines"))),
                uncovered_days=count_if(no_fresh_stock),
                last_uncovered_day=F.max(when(no_fresh_stock, col("day"))),
            )
        )
        .join(warehouse.menu_items, "menu_item_id", "left_semi")
    )


def _get_valid_lots(warehouse: Warehouse) -> DataFrame:
    return warehouse.lots.filter(col("date_purchased") <= col("expiration_date"))


def _count_expiring_by_truck(
    warehouse: Warehouse, as_of: date, end_date: Column
) -> DataFrame:
    lots = warehouse.lots.filter(col("expiration_date").between(as_of, end_date))
    counts = lots.groupBy("truck_id").agg(
        count_distinct("item_id").alias("expiring_item_count")
    )
    return facts.with_truck_name(counts, warehouse)
