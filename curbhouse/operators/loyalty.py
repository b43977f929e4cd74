"""Loyalty program analytics. Any customer with a non-null loyalty number is enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from curbhouse.frames.running import with_preceding_aggregates
from curbhouse.functions.numbers import percent
from curbhouse.functions.records import named
from curbhouse.functions.text import loyalty_number
from curbhouse.operators import facts
from curbhouse.warehouse import Warehouse


def non_loyalty_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders from unenrolled or unknown customers. Names are null for unknown customers."""
    accounts = facts.deduplicate_for_lookup(
        warehouse.customers,
        "customer_id",
        "customer_fn",
        "customer_ln",
        facts.is_enrolled(),
    )
    return (
        warehouse.orders.join(accounts, "customer_id", "left")
        .filter(~coalesce("enrolled", lit(False)))
        .select("order_id", "customer_fn", "customer_ln")
        .distinct()
    )


def summarize_loyalty_enrollment(warehouse: Warehouse) -> DataFrame:
    """Compute the percentage of unenrolled customers by home truck name."""
    truck_counts = (
        facts.deduplicate_by_key(
            warehouse.customers, "customer_id", "truck_id", facts.is_enrolled()
        )
        .groupBy("truck_id")
        .agg(*named(outside=count_if(~col("enrolled")), customers=count("*")))
    )
    return (
        facts.with_truck_name(truck_counts, warehouse)
        .groupBy(col("restaurant_name").alias("truck"))
        .agg(*named(not_enrolled=F.sum("outside"), total_customers=F.sum("customers")))
        .withColumn(
            "pct_not_enrolled", percent(col("not_enrolled"), col("total_customers"))
        )
    )


def propose_loyalty_numbers(warehouse: Warehouse) -> DataFrame:
    """Propose a loyalty number for each unenrolled customer and flag numbers already in use."""
    existing_numbers = (
        warehouse.customers.select(col("loyalty_number").alias("new_number"))
        .distinct()
        .withColumn("held", lit(True))
    )
    return (
        facts.deduplicate_by_key(
            warehouse.customers.filter(isnull("loyalty_number")), "customer_id"
        )
        .withColumn("new_number", loyalty_number(col("customer_id")))
        .join(existing_numbers, "new_number", "left")
        .select("customer_id", "new_number", isnotnull("held").alias("already_held"))
    )


def loyalty_points_ledger(warehouse: Warehouse) -> DataFrame:
    """Compute a running points balance for each known customer, by order date and then order id."""
    entries = facts.deduplicate_by_key(
        facts.get_dated_orders(warehouse),
        "order_id",
        "customer_id",
        "order_date",
        zeroifnull("points").alias("points"),
    ).join(warehouse.customers, "customer_id", "left_semi")
    running_totals = with_preceding_aggregates(
        entries,
        ["customer_id"],
        ["order_date", "order_id"],
        sums={"earlier_entries": lit(1), "earlier_points": col("points")},
        maxima={"previous_date": col("order_date")},
    )
    return running_totals.select(
        "order_id",
        "customer_id",
        "order_date",
        *named(
            entry_no=col("earlier_entries") + 1,
            points=col("points"),
            balance=col("earlier_points") + col("points"),
            days_since_previous=datediff("order_date", "previous_date"),
        ),
    )
