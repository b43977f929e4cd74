"""Generated data is consistent, follows its specified distributions, and is deterministic."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from curbhouse.defaults import AS_OF
from curbhouse.quality.checks import (
    ANY_SIZE_SUITE,
    OPERATOR_SUITE,
    get_failed_checks,
    run_checks,
)
from curbhouse.quality.keys import KeyProfile
from curbhouse.schema import TABLES
from curbhouse.sources.folders import read_warehouse
from curbhouse.synthetic import queries
from curbhouse.synthetic.fleet import generate_starter_menus, generate_starter_trucks
from curbhouse.synthetic.generator import Generator, Volumes
from curbhouse.synthetic.vocabulary import DEFAULT_MENU, MENUS
from tests.support import assert_rows_equal, write_source_tables


def create_generator(spark, truck_count, **options):
    trucks_df = generate_starter_trucks(spark, truck_count, seed=1)
    return Generator(trucks_df, generate_starter_menus(trucks_df), AS_OF, **options)


@pytest.fixture(scope="module")
def generated(spark, awkward):
    """Return a function that runs SQL on a large dataset generated from edge-case trucks and menus."""
    base_tables = read_warehouse(spark, awkward)
    volumes = Volumes(employees=300, customers=500, orders=2000, lots=500)
    warehouse = Generator(
        base_tables.trucks, base_tables.menu_items, AS_OF, volumes
    ).warehouse()
    connection = duckdb.connect()
    for table in TABLES:
        connection.register(table.name, warehouse[table].toArrow())
    return lambda statement: connection.sql(statement).fetchall()


def test_four_truck_dataset_passes_operator_quality_suite(spark):
    warehouse = create_generator(spark, 4).warehouse()
    report = run_checks(warehouse, OPERATOR_SUITE).collect()
    assert Counter(check.status for check in report) == {"pass": 37}
    assert_rows_equal(
        warehouse.menu_items.select("menu_item_id"), [(n,) for n in range(1, 31)]
    )


def test_dataset_from_dirty_trucks_and_menus_is_consistent_after_round_trip(
    spark, store, awkward
):
    counts = dict(queries.synthetic_dataset_build(spark, awkward, store.root).collect())
    assert (counts["trucks"], counts["employees"], counts["truck_orders"]) == (
        9,
        225,
        225,
    )
    warehouse = read_warehouse(spark, store.root)
    assert_rows_equal(get_failed_checks(run_checks(warehouse, ANY_SIZE_SUITE)), [])
    assert_rows_equal(KeyProfile(warehouse).violations(), [])
    for query, stored_df in [
        (queries.gen_trucks, warehouse.trucks),
        (queries.gen_menu_items, warehouse.menu_items),
        (queries.gen_employees, warehouse.employees),
        (queries.gen_customers, warehouse.customers),
        (queries.gen_orders, warehouse.orders),
        (queries.gen_order_lines, warehouse.lines),
        (queries.gen_inventory, warehouse.lots),
    ]:
        assert_rows_equal(query(spark, awkward), stored_df)


def test_truck_without_items_gets_starter_menu_for_its_food_type(spark, tmp_path):
    trucks = [
        (1, "A", "Noodles", None),
        (2, "B", " fried dough", None),
        (3, "C", None, None),
    ]
    items = [(7, "Own Dish", "1.00", None, 1), (9, "Unpriced", None, None, 2)]
    source = write_source_tables(tmp_path, trucks=trucks, menu_items=items)
    menus = queries.gen_menu_items(spark, source).orderBy("menu_item_id").collect()
    assert [row.menu_item_id for row in menus] == [7, *range(10, 24)]
    assert [(row.truck_id, row.menu_item_name) for row in menus] == [
        (1, "Own Dish"),
        *((2, name) for name, *_ in MENUS["Fried Dough"]),
        *((3, name) for name, *_ in DEFAULT_MENU),
    ]


def test_generated_data_run_publishes_all_rows_with_dirty_trucks_and_menus(
    spark, store, awkward
):
    summary = queries.generated_data_run(spark, awkward, store.root).collect()
    assert len(summary) == 25 and all(
        row.published and row.status == "ok" for row in summary
    )
    warehouse = read_warehouse(spark, f"{store.root}/warehouse")
    row_counts = {table.name: warehouse[table].count() for table in TABLES}
    for stage in ("export", "load"):
        assert {
            row.object_name: row.amount for row in summary if row.stage == stage
        } == row_counts
    assert_rows_equal(warehouse.orders, queries.gen_orders(spark, awkward))


def test_rows_depend_on_seed_but_not_on_partitioning(spark, request):
    lines = create_generator(spark, 30).lines.collect()
    assert set(create_generator(spark, 30, seed=7).lines.collect()) != set(lines)
    request.getfixturevalue("without_broadcast")
    assert_rows_equal(create_generator(spark, 30).lines, lines)


def test_employee_hierarchy_has_three_levels_with_expected_salary_and_age_ranges(
    generated,
):
    levels = generated("""
        SELECT boss.role, count(*), min(e.emp_salary), max(e.emp_salary),
               min(date_sub('year', e.emp_dob, DATE '2025-12-15')),
               max(date_sub('year', e.emp_dob, DATE '2025-12-15')),
               bool_and(boss.truck_id IS NULL OR boss.truck_id = e.truck_id)
        FROM employees e LEFT JOIN employees boss ON boss.employee_id = e.boss_id
        GROUP BY ALL
    """)
    expected = {
        None: (9, 65_000, 95_000, 30, 65),
        "Owner": (18, 45_000, 60_000, 25, 55),
        "Manager": (2673, 28_000, 42_000, 18, 45),
    }
    assert len(levels) == 3
    for (
        boss_role,
        count,
        min_salary,
        max_salary,
        min_age,
        max_age,
        same_truck,
    ) in levels:
        expected_count, salary_lower, salary_upper, age_lower, age_upper = expected[
            boss_role
        ]
        assert count == expected_count and same_truck
        assert (
            salary_lower <= min_salary < max_salary <= salary_upper
            and age_lower <= min_age < max_age <= age_upper
        )


def test_remainder_employees_have_no_boss_and_are_not_owners(spark):
    generator = create_generator(spark, 4, volumes=Volumes(employees=5.5))
    root_employees = generator.employees.filter("boss_id IS NULL").collect()
    assert sorted(row.employee_id for row in root_employees if row.role != "Owner") == [
        21,
        22,
    ]
    assert_rows_equal(generator.trucks.select("owner_id"), [(1,), (6,), (11,), (16,)])


def test_orders_have_distinct_home_truck_items_and_correct_points(generated):
    assert generated("""
        SELECT count(*), min(size), max(size), bool_and(is_sound)
        FROM (
            SELECT count(*) AS size,
                   count(DISTINCT menu_item_id) = size AND bool_and(c.truck_id = m.truck_id)
                   AND bool_and(quantity BETWEEN 1 AND 3)
                   AND points = trunc(sum(price * quantity) * 10)
                   AND year(order_date) BETWEEN 2023 AND 2025
                   AND order_time::TIME::TEXT = order_time AS is_sound
            FROM truck_orders JOIN truck_customers c USING (customer_id)
            JOIN order_lines USING (order_id) JOIN menu_items m USING (menu_item_id)
            GROUP BY order_id, points, order_date, order_time
        )
    """) == [(18_000, 1, 4, True)]
    assert (
        generated("SELECT * FROM menu_items ANTI JOIN order_lines USING (menu_item_id)")
        == []
    )


def test_75_percent_of_customers_have_loyalty_number_derived_from_id(generated):
    ((loyalty_rate, matches_customer_id),) = generated("""
        SELECT count(loyalty_number) / count(*),
               bool_and(loyalty_number = printf('LP%05d', customer_id))
        FROM truck_customers
    """)
    assert matches_customer_id and loyalty_rate == pytest.approx(0.75, abs=0.03)


def test_lots_match_menu_item_truck_and_have_3_to_60_day_shelf_life(generated):
    assert generated("""
        SELECT count(*), min(expiration_date - date_purchased),
               max(expiration_date - date_purchased)
        FROM inventory_lots JOIN menu_items USING (menu_item_id, truck_id)
    """) == [(4500, 3, 60)]
