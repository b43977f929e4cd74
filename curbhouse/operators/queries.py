"""Entry points that run each business query against a source folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from curbhouse.defaults import (
    AS_OF,
    DONUT_PATTERN,
    DONUT_TRUCK,
    FLAGSHIP_TRUCK,
    REGULARS_SINCE,
)
from curbhouse.operators import (
    baskets,
    customers,
    hierarchy,
    identity,
    loyalty,
    menu,
    restatement,
    revenue,
    scorecard,
    staff,
    stock,
)
from curbhouse.sources.folders import read_next_snapshot, read_warehouse
from curbhouse.sources.sizing import read_sized_warehouse, get_sized_session


def revenue_by_truck(spark: SparkSession, source: str) -> DataFrame:
    """Return order count and revenue per truck, attributed to the customer's home truck."""
    return revenue.revenue_by_truck(read_sized_warehouse(spark, source))


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare each truck's monthly revenue month over month and year over year."""
    return revenue.monthly_revenue_trend(read_sized_warehouse(spark, source))


def unusual_revenue_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Find outliers in each truck's weekly revenue."""
    return revenue.unusual_revenue_weeks(read_sized_warehouse(spark, source))


def revenue_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue cube over food type, order type and year."""
    return revenue.revenue_subtotals(read_sized_warehouse(spark, source))


def revenue_attribution_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare each truck's revenue under customer-based and item-based attribution."""
    return revenue.revenue_attribution_gap(read_sized_warehouse(spark, source))


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Split each truck's revenue change after a reload into line, menu and home truck effects."""
    session = get_sized_session(spark, source)
    earlier = read_warehouse(session, source)
    later = read_next_snapshot(session, source)
    return restatement.revenue_restatement(earlier, later)


def truck_scorecard(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return one row of key metrics per truck."""
    return scorecard.truck_scorecard(read_sized_warehouse(spark, source), as_of)


def menu_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Return each truck's menu items in descending order of quantity sold."""
    popularity = menu.compute_menu_popularity(read_sized_warehouse(spark, source))
    return popularity.orderBy(
        "truck_id", desc("total_quantity_ordered"), "menu_item_id"
    )


def top_items_per_truck(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Return the best-selling items for each truck name."""
    return menu.top_items_per_truck(
        menu.compute_menu_popularity(read_sized_warehouse(spark, source)), count
    )


def unordered_items_in_month(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find menu items with no orders in the month of ``as_of``."""
    return menu.unordered_items_in_month(read_warehouse(spark, source), as_of)


def truck_with_most_items(spark: SparkSession, source: str) -> DataFrame:
    """Find the trucks with the most menu items."""
    return menu.find_trucks_with_most_items(read_warehouse(spark, source))


def truck_menus(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per truck with its menu item ids and price range."""
    return menu.truck_menus(read_warehouse(spark, source))


def menu_revenue_classes(spark: SparkSession, source: str) -> DataFrame:
    """Run an ABC revenue analysis on each menu."""
    return menu.menu_revenue_classes(read_sized_warehouse(spark, source))


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Find the items that appear on at least 0.1% of all order lines."""
    return menu.find_best_sellers(read_sized_warehouse(spark, source))


def approx_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct customers who order each truck's items."""
    return menu.estimate_customer_reach(read_warehouse(spark, source))


def item_pair_affinity(
    spark: SparkSession, source: str, min_orders: int = 5
) -> DataFrame:
    """Return pairs of items that are ordered together, with confidence and lift."""
    return baskets.item_pair_affinity(read_warehouse(spark, source), min_orders)


def frequent_item_sets(
    spark: SparkSession, source: str, min_orders: int = 20
) -> DataFrame:
    """Find frequent itemsets that are candidates for meal deals."""
    return baskets.frequent_item_sets(read_warehouse(spark, source), min_orders)


def most_regular_customers(
    spark: SparkSession, source: str, start: date = REGULARS_SINCE, as_of: date = AS_OF
) -> DataFrame:
    """Find the customers who order most often across all trucks."""
    return customers.find_most_frequent_customers(
        read_warehouse(spark, source), start, as_of
    )


def most_regular_per_truck(
    spark: SparkSession, source: str, start: date = REGULARS_SINCE, as_of: date = AS_OF
) -> DataFrame:
    """Find the customers who order most often at each truck."""
    return customers.most_regular_per_truck(read_warehouse(spark, source), start, as_of)


def pattern_only_customers(
    spark: SparkSession,
    source: str,
    truck_name: str = DONUT_TRUCK,
    pattern: str = DONUT_PATTERN,
) -> DataFrame:
    """Find customers whose purchases from a truck all match ``pattern``, such as donuts."""
    return customers.pattern_only_customers(
        read_warehouse(spark, source), truck_name, pattern
    )


def customer_value(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per customer, ranked by spend."""
    return customers.customer_value(read_sized_warehouse(spark, source), as_of)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare retention of loyalty members and non-members by month of first order."""
    return customers.cohort_retention(read_warehouse(spark, source))


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve customer identities by matching accounts on loyalty number, or on name and truck."""
    return identity.customer_identity_groups(read_warehouse(spark, source))


def non_loyalty_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders that were not placed by a loyalty member."""
    return loyalty.non_loyalty_orders(read_warehouse(spark, source))


def loyalty_enrollment(spark: SparkSession, source: str) -> DataFrame:
    """Count each truck's customers who are not enrolled in the loyalty program."""
    return loyalty.summarize_loyalty_enrollment(read_warehouse(spark, source))


def loyalty_number_issue(spark: SparkSession, source: str) -> DataFrame:
    """Propose loyalty numbers for customers without one, flagging collisions."""
    return loyalty.propose_loyalty_numbers(read_warehouse(spark, source))


def loyalty_points_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's running points balance after each order."""
    return loyalty.loyalty_points_ledger(read_warehouse(spark, source))


def head_boss(
    spark: SparkSession, source: str, truck_name: str = FLAGSHIP_TRUCK
) -> DataFrame:
    """Find the top-level bosses of the trucks named ``truck_name``."""
    return staff.find_top_level_bosses(read_warehouse(spark, source), truck_name)


def paid_more_than_boss(spark: SparkSession, source: str) -> DataFrame:
    """Count employees who earn more than their direct boss, by truck name."""
    return staff.paid_more_than_boss(read_warehouse(spark, source))


def assign_owners(spark: SparkSession, source: str) -> DataFrame:
    """Return trucks with ``owner_id`` derived from the employees table."""
    warehouse = read_warehouse(spark, source)
    return staff.assign_owners(warehouse.trucks, warehouse.employees)


def payroll_by_role(spark: SparkSession, source: str) -> DataFrame:
    """Return payroll per truck and role, with the role's fleet-wide median salary."""
    return staff.payroll_by_role(read_warehouse(spark, source))


def reporting_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's top-level boss and hierarchy level, or why they are unresolved."""
    return hierarchy.reporting_chains(read_warehouse(spark, source))


def team_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return the headcount and payroll of each boss's team, including indirect reports."""
    return hierarchy.compute_team_rollup(read_warehouse(spark, source))


def inventory_expiring_30d(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    days: int = stock.EXPIRY_WARNING_DAYS,
) -> DataFrame:
    """Count lots per truck that expire within ``days`` days (30 by default)."""
    return stock.count_expiring_within_days(read_warehouse(spark, source), as_of, days)


def inventory_expiring_next_month(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Count lots per truck that expire within one calendar month, highest count first."""
    counts = stock.count_expiring_within_month(read_warehouse(spark, source), as_of)
    return counts.orderBy(desc("expiring_item_count"), "truck_id")


def expiring_stock_demand(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank each truck's expiring lots by expiration date, with their menu item's recent sales."""
    return stock.expiring_stock_demand(read_sized_warehouse(spark, source), as_of)


def daily_stock_on_hand(
    spark: SparkSession, source: str, year: int = AS_OF.year
) -> DataFrame:
    """Return each truck's daily stock levels for the given year."""
    warehouse = read_warehouse(spark, source)
    return stock.daily_stock_on_hand(warehouse, date(year, 1, 1), date(year, 12, 31))


def sold_without_fresh_stock(spark: SparkSession, source: str) -> DataFrame:
    """Run a food-safety audit for menu items sold with no unexpired lot in stock."""
    return stock.sold_without_fresh_stock(read_sized_warehouse(spark, source))
