"""Business rule edge cases, tested on tables small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from curbhouse.errors import JobError
from curbhouse.operators import customers, loyalty, menu, queries, revenue, staff, stock
from curbhouse.plans import queries as jobs
from curbhouse.warehouse import Warehouse
from tests.support import assert_rows_equal, create_warehouse

TRUCKS = [(1, "North", "Pies", None), (2, "South", "Bakery", None)]
START = date(2025, 1, 1)
AS_OF = date(2025, 12, 15)


def customer(customer_id, truck_id=1, name="Bo", card=None):
    return customer_id, name, "Ray", card, truck_id


def item(item_id, truck_id=1, name="Pie", price="2.25"):
    return item_id, name, price, None, truck_id


def order(order_id, customer_id, day="2025-06-01", points=0):
    return order_id, day, "12:00:00", "Window", points, customer_id


def employee(employee_id, boss_id, salary=None, role="Cook", truck_id=1):
    return employee_id, "Ana", "Lee", None, None, salary, role, truck_id, boss_id


def make_lot(lot_id, expiry_date, bought="2025-01-01"):
    return lot_id, "Flour", bought, expiry_date, 1, 1


def test_revenue_uses_customer_truck_and_popularity_uses_item_truck(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        truck_customers=[customer(1, truck_id=1)],
        menu_items=[item(5, truck_id=2)],
        truck_orders=[order(1, 1), order(2, 1)],
        order_lines=[(1, 5, 2)],
    )
    assert_rows_equal(revenue.revenue_by_truck(warehouse), [(1, "North", 1, 4.5)])
    assert_rows_equal(
        menu.compute_menu_popularity(warehouse), [(2, "South", 5, "Pie", 2)]
    )
    assert_rows_equal(
        revenue.revenue_attribution_gap(warehouse),
        [(1, 4.5, 0, 0, 4.5), (2, 0, 4.5, 0, -4.5)],
    )


def test_revenue_deduplicates_rows_but_keeps_lines_with_different_quantities(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        truck_customers=[customer(1)] * 2,
        menu_items=[item(5, price="1.00")],
        truck_orders=[order(1, 1)] * 3,
        order_lines=[(1, 5, 2), (1, 5, 2), (1, 5, 3), (1, 5, -1)],
    )
    assert_rows_equal(revenue.revenue_by_truck(warehouse), [(1, "North", 1, 4.0)])


def test_order_with_null_price_is_counted_with_null_revenue(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        truck_customers=[customer(1)],
        menu_items=[item(5, price=None)],
        truck_orders=[order(1, 1)],
        order_lines=[(1, 5, 2)],
    )
    assert_rows_equal(revenue.revenue_by_truck(warehouse), [(1, "North", 1, None)])


def test_most_frequent_customers_overall_and_per_truck(spark):
    order_customer_ids = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3), (7, 3)]
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        truck_customers=[customer(1), customer(2, truck_id=2), customer(3, truck_id=2)],
        truck_orders=[
            *(order(*pair) for pair in order_customer_ids),
            order(8, 2, day="2025-12-16"),
        ],
    )
    overall_df = customers.find_most_frequent_customers(warehouse, START, AS_OF)
    per_truck_df = customers.most_regular_per_truck(warehouse, START, AS_OF)
    assert_rows_equal(overall_df.select("customer_id", "order_count"), [(1, 3)])
    assert_rows_equal(
        per_truck_df.select("customer_id", "order_count"), [(1, 3), (2, 2), (3, 2)]
    )


def test_pattern_only_customers_ignores_purchases_at_other_trucks(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        truck_customers=[customer(n) for n in (1, 2, 3, 4)],
        menu_items=[
            item(1),
            item(2, 2, "Jam DONUT"),
            item(3, 2, "Tea"),
            item(4, 2, None),
        ],
        truck_orders=[order(1, 1), order(2, 2), order(3, 3), order(4, 3), order(5, 4)],
        order_lines=[
            (1, 2, 1),
            (1, 1, 1),
            (2, 2, 1),
            (3, 2, 1),
            (4, 3, 1),
            (5, 2, 1),
            (5, 4, 1),
        ],
    )
    matched_df = customers.pattern_only_customers(warehouse, "sOUTH", "donut|doughnut")
    assert_rows_equal(matched_df, [(1, "Bo", "Ray"), (2, "Bo", "Ray")])


def test_calendar_month_and_30_day_expiry_windows_differ(spark):
    expiry_dates = [
        "2025-01-30",
        "2025-01-31",
        "2025-02-28",
        "2025-03-02",
        "2025-03-03",
    ]
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        inventory_lots=[make_lot(*entry) for entry in enumerate(expiry_dates)],
    )
    assert_rows_equal(
        stock.count_expiring_within_month(warehouse, date(2025, 1, 31)),
        [(1, "North", 2)],
    )
    assert_rows_equal(
        stock.count_expiring_within_days(warehouse, date(2025, 1, 31)),
        [(1, "North", 3)],
    )


def test_stock_audit_flags_sales_between_lots_and_ignores_sales_before_first_lot(spark):
    order_dates = ["2025-01-04", "2025-01-10", "2025-01-11", "2025-01-11", "2025-01-12"]
    warehouse = create_warehouse(
        spark,
        menu_items=[item(1)],
        inventory_lots=[
            make_lot(1, "2025-01-10", "2025-01-05"),
            make_lot(2, "2025-01-12", "2025-01-12"),
        ],
        truck_orders=[order(n, None, day) for n, day in enumerate(order_dates)],
        order_lines=[(n, 1, 1) for n in range(len(order_dates))],
    )
    assert_rows_equal(
        stock.sold_without_fresh_stock(warehouse), [(1, 4, 2, 1, date(2025, 1, 11))]
    )


def test_unordered_items_uses_full_calendar_month_of_same_year(spark):
    warehouse = create_warehouse(
        spark,
        menu_items=[item(1), item(2)],
        truck_orders=[order(1, None, "2025-12-31"), order(2, None, "2024-12-15")],
        order_lines=[(1, 1, 0), (1, None, 1), (2, 2, 1)],
    )
    assert_rows_equal(menu.unordered_items_in_month(warehouse, AS_OF), [(2, "Pie", 1)])


def test_loyalty_summary_percentage_rounds_half_to_even(spark):
    members = [customer(n, card=f"LP{n}") for n in range(15)]
    warehouse = create_warehouse(
        spark, trucks=TRUCKS, truck_customers=[*members, customer(99)]
    )
    assert_rows_equal(
        loyalty.summarize_loyalty_enrollment(warehouse), [("North", 1, 16, 6.2)]
    )


def test_loyalty_numbers_are_zero_padded_without_truncation(spark):
    customer_rows = [
        customer(42),
        customer(-42),
        customer(1234567),
        customer(7, card="LP00042"),
    ]
    assert_rows_equal(
        loyalty.propose_loyalty_numbers(
            create_warehouse(spark, truck_customers=customer_rows)
        ),
        [(42, "LP00042", True), (-42, "LP-0042", False), (1234567, "LP1234567", False)],
    )


def test_paid_more_than_boss_requires_strictly_higher_salary_and_groups_by_truck_name(
    spark,
):
    warehouse = create_warehouse(
        spark,
        trucks=[(1, "Twin", "Pies", None), (2, "Twin", "Pies", None)],
        employees=[
            employee(1, None, 100),
            *(
                employee(n, 1, salary)
                for n, salary in [(2, 101), (3, 100), (4, 99), (5, None)]
            ),
            employee(6, 1, 500, truck_id=2),
        ],
    )
    assert_rows_equal(staff.paid_more_than_boss(warehouse), [("Twin", 2)])


def test_top_level_bosses_can_have_any_role_but_ownership_requires_owner_role(spark):
    warehouse = create_warehouse(
        spark,
        trucks=[(1, "North", "Pies", 9), (2, "South", "Bakery", 9)],
        employees=[
            employee(1, None, role="Owner"),
            employee(2, None),
            employee(3, 3, role="Owner"),
        ],
    )
    assert_rows_equal(
        staff.find_top_level_bosses(warehouse, "NORTH").select("employee_id"),
        [(1,), (2,)],
    )
    with_owners_df = staff.assign_owners(warehouse.trucks, warehouse.employees)
    assert_rows_equal(
        with_owners_df.select("truck_id", "owner_id"), [(1, 1), (2, None)]
    )
    assert_rows_equal(
        staff.assign_owners(with_owners_df, warehouse.employees), with_owners_df
    )


def test_top_items_breaks_ties_by_lowest_id(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        menu_items=[item(n) for n in (4, 3, 2, 1)],
        order_lines=[(None, n, 5) for n in (4, 3, 2, 1)],
    )
    top_items_df = menu.top_items_per_truck(menu.compute_menu_popularity(warehouse))
    assert_rows_equal(
        top_items_df.select("place", "menu_item_id"), [(1, 1), (2, 2), (3, 3)]
    )


def test_all_trucks_tie_for_most_items_when_menu_is_empty(spark):
    assert_rows_equal(
        menu.find_trucks_with_most_items(create_warehouse(spark, trucks=TRUCKS)),
        [(1, "North", 0), (2, "South", 0)],
    )


def test_revenue_class_boundaries_are_exact(spark):
    warehouse = create_warehouse(
        spark,
        trucks=TRUCKS,
        menu_items=[item(n, price="0.07") for n in range(4)],
        order_lines=[(1, 0, 80), (1, 1, 15), (1, 2, 5), (1, 3, -1)],
    )
    assert_rows_equal(
        menu.menu_revenue_classes(warehouse).select("share_before", "revenue_class"),
        [(0, "A"), (0.8, "B"), (0.95, "C"), (None, "none")],
    )


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (
            queries.menu_popularity,
            lambda row: (row.truck_id, -(row.total_quantity_ordered or 0)),
        ),
        (queries.inventory_expiring_next_month, lambda row: -row.expiring_item_count),
        (jobs.expiring_ranking, lambda row: -row.expiring_item_count),
        (jobs.revenue_ranking, lambda row: -row.total_revenue),
    ],
)
def test_rankings_are_sorted(spark, data_root, query, sort_key):
    rows = query(spark, str(data_root / "sf0.001")).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=sort_key)


def test_operators_reject_warehouse_scoped_by_drop_id(spark):
    scoped_warehouse = Warehouse(create_warehouse(spark).__getitem__, scope=["drop_id"])
    with pytest.raises(JobError, match="drop_id"):
        revenue.revenue_by_truck(scoped_warehouse)
