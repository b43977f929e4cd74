"""Test reports and quality checks against hand-computed results. The malformed CSV data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from curbhouse.catalog import get_all_queries
from tests.support import assert_rows_equal, write_source_tables
from tests.test_business_rules import TRUCKS, customer, employee, item, make_lot, order

# Customer 1's home truck is truck 1, which sells item 1 for 1.00.
DIMENSION_TABLES = {
    "trucks": TRUCKS,
    "truck_customers": [customer(1)] * 2,
    "menu_items": [item(1, price="1")],
}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, **tables):
        return get_all_queries()[name](
            spark, write_source_tables(tmp_path, **DIMENSION_TABLES | tables)
        )

    return run_query


def build_sales_tables(*dates_and_amounts):
    indexed_sales = list(enumerate(dates_and_amounts))
    return {
        "truck_orders": [
            order(n, 1, order_date) for n, (order_date, _) in indexed_sales
        ]
        * 2,
        "order_lines": [(n, 1, amount) for n, (_, amount) in indexed_sales] * 2,
    }


def files(table_name, *contents):
    """Build `csv_records` rows for a table, with one file per drop and drop IDs starting at 1."""
    return [
        (drop_id, table_name, line_no, line)
        for drop_id, lines in enumerate(contents, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_revenue_trend_compares_calendar_months_not_adjacent_rows(ask):
    january_sales = [("2025-01-01", 7), ("2025-01-31", -3)]
    tables = build_sales_tables(
        ("2024-03-31", 5),
        *january_sales,
        ("2025-02-10", None),
        ("2025-03-01", 2),
        (None, 9),
    )
    assert_rows_equal(
        ask("monthly_revenue_trend", **tables),
        [
            (1, date(2024, 3, 1), 1, 5, None, None, 5),
            (1, date(2025, 1, 1), 2, 4, None, None, 9),
            (1, date(2025, 2, 1), 1, 0, 4, None, 9),
            (1, date(2025, 3, 1), 1, 2, 0, 5, 11),
        ],
    )


def test_week_at_exactly_five_deviations_is_not_an_outlier(ask):
    amounts = [95, 99, 99, 100, 100, 101, 101, 106]
    sundays = [date(2025, 1, 5) + timedelta(weeks=n) for n in range(8)]
    outliers_df = ask(
        "unusual_revenue_weeks", **build_sales_tables(*zip(sundays, amounts))
    )
    assert_rows_equal(outliers_df, [(1, date(2025, 2, 17), 106, 100, 1)])


def test_subtotals_distinguish_null_year_from_all_years(ask):
    cube_df = ask(
        "revenue_subtotals", **build_sales_tables(("2025-01-01", 2), (None, 3))
    )
    groupings = {
        0: ("Pies", "Window"),
        2: ("Pies", None),
        4: (None, "Window"),
        6: (None, None),
    }
    year_rows = [(0, 2025, 1, 1, 2), (0, None, 1, 1, 3), (1, None, 2, 1, 5)]
    assert_rows_equal(
        cube_df,
        [
            (n + m, *keys, *row)
            for n, keys in groupings.items()
            for m, *row in year_rows
        ],
    )


def test_scorecard_avoids_double_counting_and_defaults_to_zero(ask):
    scorecard_df = ask(
        "truck_scorecard",
        employees=[
            employee(1, None, 100),
            employee(2, 1),
            employee(3, 1, 50, truck_id=9),
        ],
        truck_customers=[customer(1), customer(1), customer(2, card="")],
        inventory_lots=[
            make_lot(1, "2026-01-14"),
            make_lot(1, "2026-01-14"),
            make_lot(2, "2026-01-15"),
        ],
        **build_sales_tables((None, 2), ("2025-01-01", None)),
    )
    assert_rows_equal(
        scorecard_df, [(1, "North", 2, 100, 2, 1, 1, 2, 2, 1), (2, "South", *[0] * 8)]
    )


def test_menu_lists_item_ids_in_numeric_order(ask):
    items = [
        item(10, price=None),
        item(9, price="3"),
        item(100),
        item(5, truck_id=None),
    ]
    assert_rows_equal(
        ask("truck_menus", menu_items=items),
        [(1, "North", 3, "9,10,100", 2.25, 3), (2, "South", 0, None, None, None)],
    )


def test_best_seller_threshold_is_one_per_thousand_order_lines(ask):
    lines = [(n, 77, 1) for n in range(2996)] + [(1, 5, n) for n in range(3)]
    best_sellers_df = ask(
        "approx_best_sellers", order_lines=lines + [(1, 6, 1), (1, None, 1)] * 9
    )
    assert_rows_equal(best_sellers_df, [(77, 2996, 3000), (5, 3, 3000)])


def test_retention_counts_calendar_months_within_each_cohort(ask):
    visits = [
        (1, "2024-12-31"),
        (1, "2025-01-01"),
        (1, "2025-01-02"),
        (2, "2024-12-01"),
    ]
    visits += [(3, "2024-12-05"), (3, None), (9, "2024-12-05")]
    retention_df = ask(
        "cohort_retention",
        truck_customers=[customer(1), customer(2), customer(3, card="LP3")],
        truck_orders=[order(n, *visit) for n, visit in enumerate(visits)],
    )
    cohorts = [(False, 0, 2, 2, 1), (False, 1, 1, 2, 0.5), (True, 0, 1, 1, 1)]
    assert_rows_equal(retention_df, [(date(2024, 12, 1), *row) for row in cohorts])


def test_points_ledger_accumulates_by_date_then_order_id(ask):
    first_date = date(2025, 1, 1)
    later_date = date(2025, 1, 11)
    orders = [
        order(9, 1, first_date, 10),
        order(2, 1, later_date, -4),
        order(1, 1, later_date, None),
    ] * 2
    assert_rows_equal(
        ask(
            "loyalty_points_ledger",
            truck_orders=[*orders, order(3, 1, None), order(4, 8)],
        ),
        [
            (9, 1, first_date, 1, 10, 10, None),
            (1, 1, later_date, 2, 0, 10, 10),
            (2, 1, later_date, 3, -4, 6, 0),
        ],
    )


def test_fleet_median_salary_includes_employees_without_truck(ask):
    employees = [employee(n, None, salary) for n, salary in enumerate([10, 21, None])]
    employees += [employee(3, None, 90, truck_id=None), employee(4, None, role=None)]
    assert_rows_equal(
        ask(
            "payroll_by_role", employees=[*employees, employee(5, None, 7, role="cook")]
        ),
        [
            (1, "Cook", 3, 31, 15.5, 21),
            (1, "cook", 1, 7, 7, 7),
            (1, None, 1, None, None, None),
        ],
    )


def test_lots_are_ranked_by_expiry_with_trailing_30_day_sales(ask):
    lots = [
        make_lot(5, "2025-12-15"),
        make_lot(4, "2026-01-14"),
        make_lot(3, "2025-12-14"),
    ]
    demand_df = ask(
        "expiring_stock_demand",
        inventory_lots=[*lots, (6, "Salt", None, "2025-12-15", 1, 99)],
        **build_sales_tables(
            ("2025-11-15", 100),
            ("2025-11-16", 5),
            ("2025-12-15", -1),
            ("2025-12-16", 100),
        ),
    )
    assert_rows_equal(
        demand_df, [(5, 1, 1, 0, 4, 1), (6, 1, 99, 0, None, 2), (4, 1, 1, 30, 4, 3)]
    )


def test_stock_is_on_hand_from_purchase_to_expiry_within_the_year(ask):
    lots = [
        make_lot(1, "2025-01-01", bought="2024-06-01"),
        make_lot(2, "2026-01-30", bought="2025-12-30"),
        make_lot(3, "2099-12-31", bought="2025-12-31"),
        make_lot(4, "2025-05-01", bought="2025-05-02"),
    ]
    assert_rows_equal(
        ask("daily_stock_on_hand", inventory_lots=lots * 2),
        [
            (1, date(2025, 1, 1), 1, 1),
            (1, date(2025, 12, 30), 1, 0),
            (1, date(2025, 12, 31), 2, 1),
        ],
    )


def test_default_quantity_applies_only_when_column_is_missing(ask):
    with_quantity = [
        "quantity,order_id,menu_item_id",
        "-2,1,x",
        ",1,2",
        "two,1,2",
        '3,"1,2',
    ]
    records = files(
        "order_lines",
        ["order_id,menu_item_id", "1,2"],
        with_quantity,
        ["order_id", "1"],
    )
    assert_rows_equal(
        ask("column_default", csv_records=records),
        [
            (1, 2, 1, 2, 1, "default"),
            (2, 2, 1, None, -2, "given"),
            (2, 3, 1, 2, None, "missing"),
            (2, 4, 1, 2, None, "unreadable"),
        ],
    )


def test_header_check_reports_first_matching_status(ask):
    expected_by_header = {
        '"order_id",menu_item_id,quantity': ("as_declared", None, 0),
        "quantity,order_id,menu_item_id": ("reordered", None, 0),
        "quantity,order_id,menu_item_id,quantity": ("extra_columns", None, 1),
        "Order_id,menu_item_id": ("missing_columns", "order_id,quantity", 1),
        'order_id,"menu_item_id': (
            "missing_columns",
            "order_id,menu_item_id,quantity",
            0,
        ),
    }
    report_df = ask(
        "csv_header_check", csv_records=files("order_lines", *zip(expected_by_header))
    )
    assert report_df.filter("status = 'no_file'").count() == 5 * 6
    assert_rows_equal(
        report_df.filter("status != 'no_file'"),
        [
            (n, "order_lines", *expected)
            for n, expected in enumerate(expected_by_header.values(), start=1)
        ],
    )


def test_foreign_key_check_reports_child_and_parent_metrics(ask):
    orders = [
        order(n, customer_id) for n, customer_id in enumerate([1, 1, None, 8, 8, 9])
    ]
    customers = [customer(1), customer(1), customer(2), customer(2)]
    report_df = ask("dq_foreign_keys", truck_customers=customers, truck_orders=orders)
    selected_keys_df = report_df.filter("column_name IN ('customer_id', 'boss_id')")
    assert_rows_equal(
        selected_keys_df.drop("table_name", "parent_table"),
        [("customer_id", 6, 1, 3, 2, 1, "fail"), ("boss_id", 0, 0, 0, 0, 0, "pass")],
    )


def test_consistency_violations_are_counted_over_comparable_rows(ask):
    report_df = ask(
        "dq_consistency_rules",
        trucks=[
            (1, "Right", None, 1),
            (2, "Stale", None, 1),
            (3, "Unrecorded", None, None),
        ],
        employees=[
            employee(1, None, role="Owner"),
            employee(2, 1, truck_id=2),
            employee(3, 99),
        ],
        inventory_lots=[make_lot(1, None), make_lot(1, None)],
        truck_orders=[order(1, 1), order(2, 1), order(2, 1), order(3, 1)],
        order_lines=[(1, None, None)],
    )
    assert_rows_equal(
        report_df.select("check_name", "total_rows", "violations", "status"),
        [
            ("owner_as_on_staff", 2, 1, "fail"),
            ("boss_on_same_truck", 1, 1, "fail"),
            ("kept_where_sold", 1, 0, "pass"),
            ("has_lines", 3, 2, "fail"),
        ],
    )


def test_row_counts_include_malformed_and_duplicate_records_but_not_empty_ones(ask):
    contents = [
        ["head", *records]
        for records in (["1", "1", "", '"', "2"], [""], "123", "12345")
    ]
    report_df = ask("dq_row_counts", csv_records=files("trucks", *contents))
    assert_rows_equal(
        report_df.filter("table_name = 'trucks'").drop("table_name"),
        [
            (1, 4, "pass", None),
            (2, 0, "fail", "empty"),
            (3, 3, "fail", "too_few"),
            (4, 5, "fail", "too_many"),
        ],
    )


def test_null_rates_round_half_to_even_and_skip_empty_files(ask):
    csv_lines = ["order_id,note", '"",x', " ,x", '"broken', *["1,x"] * 14]
    report_df = ask("dq_null_rates", csv_records=files("order_lines", csv_lines))
    assert_rows_equal(
        report_df.filter("total_rows > 0 OR column_name = 'price'").drop(
            "drop_id", "table_name"
        ),
        [
            ("order_id", 16, 1, 1 / 16, "6.2%", "fail"),
            ("menu_item_id", 16, 16, 1, "100.0%", "fail"),
            ("quantity", 16, 0, 0, "0.0%", "pass"),
            ("price", 0, 0, None, None, "skipped"),
        ],
    )


def test_keys_compare_as_integers_and_null_is_a_value_only_in_composite_keys(ask):
    records = files("trucks", ["truck_id", "7", "007", "x", "8"], ["truck_id", "7"])
    records += files("order_lines", ["order_id,menu_item_id", "1,", "1,x", ",1", ","])
    assert_rows_equal(
        ask("dq_key_uniqueness", csv_records=records).filter("total_rows > 0"),
        [
            (1, "trucks", 4, 2, 2, "fail"),
            (2, "trucks", 1, 1, 0, "pass"),
            (1, "order_lines", 4, 3, 1, "fail"),
        ],
    )
