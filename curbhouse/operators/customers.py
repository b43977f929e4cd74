"""Customer analytics: order frequency, customer value and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, datediff, lit, zeroifnull

from curbhouse.frames.basics import rows_at_maximum
from curbhouse.frames.running import with_rank
from curbhouse.functions.dates import month_number, month_start
from curbhouse.functions.money import from_cents
from curbhouse.functions.numbers import total
from curbhouse.functions.records import named
from curbhouse.functions.text import matches_ignoring_case
from curbhouse.operators import facts
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

_NAME_COLUMNS = ("customer_fn", "customer_ln")


def find_most_frequent_customers(
    warehouse: Warehouse, start: date, as_of: date
) -> DataFrame:
    """Return customers tied for the most orders from ``start`` to ``as_of``, across all trucks."""
    return rows_at_maximum(
        _count_orders_by_customer(warehouse, start, as_of), "order_count"
    ).select("customer_id", "restaurant_name", *_NAME_COLUMNS, "order_count")


def most_regular_per_truck(warehouse: Warehouse, start: date, as_of: date) -> DataFrame:
    """Return customers tied for the most orders from ``start`` to ``as_of``, per home truck."""
    order_counts = _count_orders_by_customer(warehouse, start, as_of)
    max_counts = order_counts.groupBy("truck_id").agg(
        F.max("order_count").alias("order_count")
    )
    return order_counts.join(
        max_counts, ["truck_id", "order_count"], "left_semi"
    ).select(
        "truck_id", "restaurant_name", "customer_id", *_NAME_COLUMNS, "order_count"
    )


def pattern_only_customers(
    warehouse: Warehouse, truck_name: str, pattern: str
) -> DataFrame:
    """Return buyers from the named truck whose items from it all have names matching ``pattern``.

    The truck name and regular expression are both matched case-insensitively (ASCII only).
    """
    items = facts.get_truck_menu(warehouse, truck_name).select(
        "menu_item_id",
        matches_ignoring_case(col("menu_item_name"), pattern).alias("matches"),
    )
    all_match = bool_and("matches").alias("matches")
    matching_customers = (
        warehouse.lines.join(items, "menu_item_id")
        .groupBy("order_id")
        .agg(all_match)
        .join(
            facts.deduplicate_by_key(warehouse.orders, "order_id", "customer_id"),
            "order_id",
        )
        .groupBy("customer_id")
        .agg(all_match)
        .filter("matches")
    )
    name_cols = named(first_name=col("customer_fn"), last_name=col("customer_ln"))
    accounts = facts.deduplicate_by_key(warehouse.customers, "customer_id", *name_cols)
    return accounts.join(matching_customers, "customer_id", "left_semi")


def summarize_customer_activity(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each customer's order count, days since last order and cents spent up to ``as_of``."""
    past_orders = warehouse.orders.filter(col("order_date") <= as_of)
    activity = (
        facts.deduplicate_by_key(past_orders, "order_id", "customer_id", "order_date")
        .join(
            facts.sum_line_amounts(warehouse.distinct_lines, warehouse.menu_items),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            *named(orders=count("*"), latest=F.max("order_date"), cents=total("cents"))
        )
    )
    accounts = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", facts.is_enrolled()
    )
    return accounts.join(activity, "customer_id", "left").select(
        "customer_id",
        "enrolled",
        *named(
            order_count=zeroifnull("orders"),
            days_since_order=datediff(lit(as_of), "latest"),
            cents=zeroifnull("cents"),
        ),
    )


def customer_value(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each customer's recency, frequency, spend and spend rank. Ties share a rank."""
    activity = materialize(summarize_customer_activity(warehouse, as_of))
    return with_rank(activity, [], "cents", "spend_rank").select(
        "customer_id",
        "enrolled",
        "order_count",
        "days_since_order",
        from_cents(col("cents")).alias("spend"),
        "spend_rank",
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention by first-order month and loyalty enrollment.

    Both windows have one row per month in each partition, so the walk-in account causes no skew.
    """
    month = col("month")
    cohort_month = col("cohort_month")
    active_months = (
        facts.get_dated_orders(warehouse)
        .select("customer_id", month_start(col("order_date")).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
    )
    accounts = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", facts.is_enrolled()
    )
    months_later = month_number(month) - month_number(cohort_month)
    # Every customer is active in their cohort month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy(cohort_month, "enrolled")
    )
    return (
        active_months.join(accounts, "customer_id")
        .groupBy(cohort_month, "enrolled", months_later.alias("months_later"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _count_orders_by_customer(
    warehouse: Warehouse, start: date, as_of: date
) -> DataFrame:
    """Count orders in a date range per known customer with a known home truck."""
    orders = warehouse.orders.filter(col("order_date").between(start, as_of))
    order_counts = (
        facts.deduplicate_by_key(orders, "order_id", "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"))
    )
    accounts = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", *_NAME_COLUMNS, "truck_id"
    )
    return facts.with_truck_name(accounts.join(order_counts, "customer_id"), warehouse)
