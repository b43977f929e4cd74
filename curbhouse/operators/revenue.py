"""Revenue queries: totals by truck, trends, subtotals and attribution.

Order lines store no price, so revenue is always the item's current price times the quantity,
including refunds. Orders store no truck; unless stated otherwise, each order is attributed to its
customer's home truck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, grouping_id, when, zeroifnull

from curbhouse.functions.dates import month_number, month_start, week_start
from curbhouse.functions.money import from_cents
from curbhouse.functions.numbers import total
from curbhouse.functions.records import explode_structs, named, make_struct
from curbhouse.operators import facts
from curbhouse.warehouse import Warehouse


def revenue_by_truck(warehouse: Warehouse) -> DataFrame:
    """Count orders and sum revenue per truck with sales. Revenue is null if all amounts are."""
    per_customer = (
        facts.compute_order_sales(warehouse, warehouse.orders, "customer_id")
        .groupBy("customer_id")
        .agg(*named(order_count=count("*"), cents=F.sum("cents")))
    )
    home_trucks = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", "truck_id"
    )
    per_truck = (
        per_customer.join(home_trucks, "customer_id")
        .groupBy("truck_id")
        .agg(
            *named(
                order_count=F.sum("order_count"),
                total_revenue=from_cents(F.sum("cents")),
            )
        )
    )
    return facts.with_truck_name(per_truck, warehouse)


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return ``order_count`` and ``cents`` for each truck and ``order_month`` with sales."""
    return _aggregate_revenue_by_period(
        warehouse, "order_month", month_start(col("order_date"))
    )


def monthly_revenue_trend(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue with prior calendar month, prior year and running totals."""
    cents = col("cents")
    month_window = Window.partitionBy("truck_id").orderBy("month_number")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return from_cents(
            F.sum(cents).over(month_window.rangeBetween(start_offset, end_offset))
        )

    return (
        monthly_revenue(warehouse)
        .withColumn("month_number", month_number(col("order_month")))
        .select(
            "truck_id",
            "order_month",
            "order_count",
            *named(
                revenue=from_cents(cents),
                prior_month_revenue=sum_revenue_between(-1, -1),
                prior_year_revenue=sum_revenue_between(-12, -12),
                running_revenue=sum_revenue_between(Window.unboundedPreceding, 0),
            ),
        )
    )


def unusual_revenue_weeks(
    warehouse: Warehouse, mad_threshold: int = 5, min_weeks: int = 8
) -> DataFrame:
    """Find weeks over ``mad_threshold`` median absolute deviations from the truck's median revenue.

    Medians are robust to the outliers being detected. They are computed exactly: each truck has one
    row per week, so its window partition is bounded by the number of weeks.
    """
    window = Window.partitionBy("truck_id")
    cents = col("cents")
    median = col("median")
    mad = col("deviation")
    abs_deviation = F.abs(cents - median)
    return (
        _aggregate_revenue_by_period(
            warehouse, "week_start", week_start(col("order_date"))
        )
        .withColumns(
            {"median": F.median(cents).over(window), "weeks": count("*").over(window)}
        )
        .withColumn("deviation", F.median(abs_deviation).over(window))
        .filter((col("weeks") >= min_weeks) & (mad > 0))
        .filter(abs_deviation > mad_threshold * mad)
        .select(
            "truck_id",
            "week_start",
            *named(
                revenue=from_cents(cents),
                median_revenue=from_cents(median),
                median_deviation=from_cents(mad),
            ),
        )
    )


def revenue_subtotals(warehouse: Warehouse) -> DataFrame:
    """Compute a cube of orders, customers and revenue over food type, order type and year.

    ``subtotal_level`` is a bitmask of the rolled-up dimensions: 4 for food type, 2 for order type
    and 1 for year. Each customer has one food type, so the other two are cubed per customer. Exact
    distinct counts then reduce to row counts, which are also additive across food types.
    """
    measures = named(order_count=F.sum("order_count"), cents=F.sum("cents"))
    year = F.year("order_date").alias("order_year")
    per_customer = (
        facts.compute_order_sales(
            warehouse, warehouse.orders, "customer_id", "order_type", year
        )
        .groupBy("customer_id", "order_type", "order_year")
        .agg(*named(order_count=count("*"), cents=total("cents")))
    )
    food_types = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", "truck_id"
    ).join(warehouse.trucks.select("truck_id", "food_type"), "truck_id")
    keys = ["customer_id", "food_type"]
    order_dims = ["order_type", "order_year"]
    grouping_sets = [
        [*keys, *order_dims],
        [*keys, "order_type"],
        [*keys, "order_year"],
        keys,
    ]
    per_food_type = (
        per_customer.join(food_types, "customer_id")
        .groupingSets(grouping_sets, *keys, *order_dims)
        .agg(grouping_id().alias("level"), *measures)
        .groupBy("food_type", *order_dims, "level")
        .agg(count("*").alias("customer_count"), *measures)
    )
    group_cols = [*order_dims, "level"]
    return (
        per_food_type.groupingSets(
            [["food_type", *group_cols], group_cols], "food_type", *group_cols
        )
        .agg(
            *named(
                all_food=grouping("food_type"), customer_count=F.sum("customer_count")
            ),
            *measures,
        )
        .select(
            (col("all_food") * 4 + col("level")).cast("int").alias("subtotal_level"),
            "food_type",
            *order_dims,
            "order_count",
            "customer_count",
            from_cents(col("cents")).alias("revenue"),
        )
    )


def revenue_attribution_gap(warehouse: Warehouse) -> DataFrame:
    """Compare each truck's revenue from its home customers with revenue from its menu items."""
    order_home_trucks = facts.with_home_truck(
        facts.deduplicate_by_key(warehouse.orders, "order_id", "customer_id"), warehouse
    ).select("order_id", col("truck_id").alias("home_truck_id"))
    cents = col("cents")
    item_truck = col("truck_id")
    home_truck = col("home_truck_id")
    shared_cents = when(item_truck == home_truck, cents)
    attributions = [
        make_struct(truck_id=home_truck, home=cents, menu=0, shared=0),
        make_struct(truck_id=item_truck, home=0, menu=cents, shared=shared_cents),
    ]
    per_truck = (
        facts.with_line_amounts(
            warehouse.distinct_lines, warehouse.menu_items, "truck_id"
        )
        .join(order_home_trucks, "order_id", "left")
        .select(explode_structs(attributions))
        .groupBy("truck_id")
        .agg(*named(home=F.sum("home"), menu=F.sum("menu"), shared=F.sum("shared")))
    )
    home_cents = zeroifnull("home")
    menu_cents = zeroifnull("menu")
    return warehouse.trucks.join(per_truck, "truck_id", "left").select(
        "truck_id",
        *named(
            home_revenue=from_cents(home_cents),
            menu_revenue=from_cents(menu_cents),
            shared_revenue=from_cents(zeroifnull("shared")),
            revenue_gap=from_cents(home_cents - menu_cents),
        ),
    )


def _aggregate_revenue_by_period(
    warehouse: Warehouse, alias: str, period: Column
) -> DataFrame:
    sales = facts.compute_order_sales(
        warehouse, facts.get_dated_orders(warehouse), "customer_id", period.alias(alias)
    )
    return facts.aggregate_by_home_truck(
        sales, warehouse, [alias], order_count=count("*"), cents=total("cents")
    )
