"""Menu analytics. Sales are attributed to the truck that lists the item, regardless of customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    last_day,
    lit,
    when,
    year,
    zeroifnull,
)

from curbhouse.frames.basics import join_summary, rows_at_maximum, top_per_group
from curbhouse.frames.running import with_preceding_aggregates
from curbhouse.functions.dates import month_start
from curbhouse.functions.money import from_cents, to_cents
from curbhouse.functions.records import named
from curbhouse.functions.text import format_id_list
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# An item gets the first class whose limit exceeds the revenue share (%) of higher-ranked items.
REVENUE_CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}

# HyperLogLog sketches with 2**14 buckets have a standard error below 1%.
_SKETCH_BITS = 14


def compute_menu_popularity(warehouse: Warehouse) -> DataFrame:
    """Return the total quantity and truck for every item ever ordered. The result is unsorted."""
    units_sold = facts.sum_units_by_item(warehouse.distinct_lines)
    items = warehouse.menu_items.join(units_sold, "menu_item_id").select(
        "truck_id",
        "menu_item_id",
        "menu_item_name",
        col("units").alias("total_quantity_ordered"),
    )
    return facts.with_truck_name(items, warehouse)


def top_items_per_truck(popularity: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top ``top_n`` rows of :func:`compute_menu_popularity` per truck name.

    Items are ranked by quantity, with ties broken by lowest id.
    """
    items = popularity.filter(isnotnull("restaurant_name")).withColumnsRenamed(
        {
            "restaurant_name": "truck",
            "menu_item_name": "item",
            "total_quantity_ordered": "qty",
        }
    )
    order_by = [desc_nulls_last("qty"), "menu_item_id"]
    return top_per_group(items, ["truck"], order_by, top_n).select(
        "truck", "place", "menu_item_id", "item", "qty"
    )


def unordered_items_in_month(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return items with no orders in the full calendar month containing ``as_of``."""
    as_of_col = lit(as_of)
    lines = facts.filter_lines_by_order_date(
        warehouse.lines, warehouse, month_start(as_of_col), last_day(as_of_col)
    )
    ordered_items = lines.select("menu_item_id").distinct()
    return warehouse.menu_items.join(ordered_items, "menu_item_id", "left_anti").select(
        "menu_item_id", "menu_item_name", "truck_id"
    )


def find_trucks_with_most_items(warehouse: Warehouse) -> DataFrame:
    """Return trucks tied for the most menu items. If every menu is empty, all trucks tie at 0."""
    return rows_at_maximum(_summarize_menus(warehouse), "menu_item_count")


def truck_menus(warehouse: Warehouse) -> DataFrame:
    """Return one row per truck with its menu item ids and price range.

    The ids are collected into a single value, so each menu's ids must fit in one row.
    """
    return _summarize_menus(
        warehouse,
        menu_item_ids=format_id_list(collect_list("menu_item_id")),
        lowest_price=F.min("price").cast("double"),
        highest_price=F.max("price").cast("double"),
    )


def menu_revenue_classes(warehouse: Warehouse) -> DataFrame:
    """Assign ABC classes by cumulative share of truck revenue, from A (highest) to C (lowest).

    Items without positive revenue are in class ``none``.
    """
    revenue = zeroifnull(to_cents(col("price")) * col("units"))
    items = materialize(
        facts.filter_known_trucks(warehouse.menu_items, warehouse)
        .join(facts.sum_units_by_item(warehouse.distinct_lines), "menu_item_id", "left")
        .select("menu_item_id", "truck_id", revenue.alias("cents"))
    )
    cents = col("cents")
    preceding_cents = col("ahead")
    total_cents = col("whole")
    positive_cents = when(cents > 0, cents)
    ranked = with_preceding_aggregates(
        items,
        ["truck_id"],
        [cents.desc(), "menu_item_id"],
        sums={"ahead": positive_cents},
    )
    truck_totals = items.groupBy("truck_id").agg(F.sum(positive_cents).alias("whole"))

    revenue_class = when(cents <= 0, "none")
    for name, limit in REVENUE_CLASS_LIMITS.items():
        is_below_limit = (
            preceding_cents.cast("decimal(20,0)") * 100
            < total_cents.cast("decimal(20,0)") * limit
        )
        revenue_class = revenue_class.when(is_below_limit, name)
    return join_summary(ranked, truck_totals, "truck_id").select(
        "menu_item_id",
        "truck_id",
        *named(
            revenue=from_cents(cents),
            share_before=when(cents > 0, preceding_cents / total_cents),
            revenue_class=revenue_class,
        ),
    )


def find_best_sellers(warehouse: Warehouse, share_denominator: int = 1000) -> DataFrame:
    """Return items, known or not, on at least ``1 / share_denominator`` of the distinct lines.

    After deduplication, an exact count per item costs no more than a sketch, so
    ``lines_estimate`` is exact.
    """
    line_counts = (
        warehouse.distinct_lines.filter(isnotnull("menu_item_id"))
        .groupBy("menu_item_id")
        .agg(count("*").alias("lines_estimate"))
    )
    return line_counts.withColumn(
        "total_lines", line_counts.agg(F.sum("lines_estimate")).scalar()
    ).filter(col("lines_estimate") * share_denominator >= col("total_lines"))


def estimate_customer_reach(warehouse: Warehouse) -> DataFrame:
    """Estimate how many distinct customers bought each truck's items, by year and overall.

    The overall row has a null ``order_year``. It merges the yearly sketches to avoid rescanning
    the lines.
    """
    order_customers = facts.deduplicate_for_lookup(
        facts.get_dated_orders(warehouse).filter(isnotnull("customer_id")),
        "order_id",
        "customer_id",
        year("order_date").alias("order_year"),
    )
    yearly_sketches = (
        warehouse.lines.join(warehouse.menu_items, "menu_item_id")
        .join(order_customers, "order_id")
        .groupBy("truck_id", "order_year")
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    return (
        facts.filter_known_trucks(yearly_sketches, warehouse)
        .groupingSets(
            [["truck_id", "order_year"], ["truck_id"]], "truck_id", "order_year"
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers_estimate"))
    )


def _summarize_menus(warehouse: Warehouse, **aggregates: Column) -> DataFrame:
    menu_stats = warehouse.menu_items.groupBy("truck_id").agg(
        *named(size=count("*"), **aggregates)
    )
    return warehouse.trucks.join(menu_stats, "truck_id", "left").select(
        "truck_id",
        "restaurant_name",
        zeroifnull("size").alias("menu_item_count"),
        *aggregates,
    )
