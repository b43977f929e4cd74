"""Non-blocking quality checks for column constraints and business rules.

Rows that violate these rules still load and join, so they do not block publishing. However, they
distort reports, and a rising violation rate is the first sign that a point-of-sale (POS) system or
an export has changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from curbhouse.frames.basics import union_all
from curbhouse.functions.dates import TIME_OF_DAY_PATTERN
from curbhouse.functions.records import explode_structs, named, make_struct
from curbhouse.functions.text import LOYALTY_NUMBER_FORMAT
from curbhouse.operators import facts
from curbhouse.operators.staff import assign_owners
from curbhouse.quality.checks import status
from curbhouse.schema import (
    CUSTOMERS,
    EMPLOYEES,
    LINES,
    LOTS,
    MENU_ITEMS,
    ORDERS,
    TABLES,
    TRUCKS,
    Table,
)
from curbhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that each row of ``table`` must meet. As in SQL's CHECK, null passes."""

    name: str
    table: Table
    column: str
    condition: str


LENGTH_RULES = tuple(
    Rule("max_length", table, field.name, f"length({field.name}) <= {field.max_length}")
    for table in TABLES
    for field in table.fields
    if field.max_length
)
VALUE_RULES = (
    *LENGTH_RULES,
    Rule(
        "time_of_day",
        ORDERS,
        "order_time",
        f"order_time RLIKE r'{TIME_OF_DAY_PATTERN}'",
    ),
    Rule("positive", EMPLOYEES, "emp_salary", "emp_salary > 0"),
    Rule("positive", MENU_ITEMS, "price", "price > 0"),
    Rule("not_zero", LINES, "quantity", "quantity != 0"),
    Rule("hired_after_birth", EMPLOYEES, "emp_start_date", "emp_start_date > emp_dob"),
    Rule("not_own_boss", EMPLOYEES, "boss_id", "boss_id != employee_id"),
    Rule(
        "fresh_when_bought",
        LOTS,
        "expiration_date",
        "expiration_date >= date_purchased",
    ),
    Rule(
        "issued_to_holder",
        CUSTOMERS,
        "loyalty_number",
        f"loyalty_number = format_string('{LOYALTY_NUMBER_FORMAT}', customer_id)",
    ),
)


def check_values(
    warehouse: Warehouse, rules: Sequence[Rule] = VALUE_RULES
) -> DataFrame:
    """Return one row per rule in the quality gate's report schema, scanning each table once."""

    def evaluate_rules(table: Table) -> DataFrame:
        results = [
            _build_check_result(rule.name, table, rule.column, ~expr(rule.condition))
            for rule in rules
            if rule.table == table
        ]
        return warehouse[table].groupBy(*warehouse.scope).agg(explode_structs(results))

    return _with_check_status(
        union_all(map(evaluate_rules, dict.fromkeys(rule.table for rule in rules)))
    )


def check_consistency(warehouse: Warehouse) -> DataFrame:
    """Count cross-table inconsistencies, using the quality gate's report schema.

    ``total_rows`` counts the distinct rows that could be compared. The quality gate covers orphans.
    """
    trucks = warehouse.trucks
    employees = warehouse.employees
    trucks_with_owner = trucks.filter(isnotnull("owner_id")).withColumn(
        "recorded", col("owner_id")
    )
    bosses = employees.select(
        *named(boss_id=col("employee_id"), other_truck=col("truck_id"))
    )
    menu_items = warehouse.menu_items.select(
        "menu_item_id", col("truck_id").alias("other_truck")
    )
    lots = facts.deduplicate_by_key(
        warehouse.lots, "item_id", "menu_item_id", "truck_id"
    )
    orders_with_lines = (
        warehouse.lines.select("order_id").distinct().withColumn("has_lines", lit(True))
    )
    orders = facts.deduplicate_by_key(warehouse.orders, "order_id").join(
        orders_with_lines, "order_id", "left"
    )

    is_owner_stale = ~col("recorded").eqNullSafe(col("owner_id"))
    is_truck_mismatch = col("truck_id") != col("other_truck")
    comparisons = [
        (
            assign_owners(trucks_with_owner, employees),
            "owner_as_on_staff",
            TRUCKS,
            "owner_id",
            is_owner_stale,
        ),
        (
            employees.join(bosses, "boss_id"),
            "boss_on_same_truck",
            EMPLOYEES,
            "boss_id",
            is_truck_mismatch,
        ),
        (
            lots.join(menu_items, "menu_item_id"),
            "kept_where_sold",
            LOTS,
            "truck_id",
            is_truck_mismatch,
        ),
        (orders, "has_lines", ORDERS, "order_id", isnull("has_lines")),
    ]
    return _with_check_status(
        union_all(
            df.agg(explode_structs([_build_check_result(*rule)]))
            for df, *rule in comparisons
        )
    )


def _build_check_result(
    name: str, table: Table, column: str, is_violation: Column
) -> Column:
    return make_struct(
        check_name=name,
        table_name=table.name,
        column_name=column,
        total_rows=count("*"),
        violations=count_if(is_violation),
    )


def _with_check_status(results: DataFrame) -> DataFrame:
    rate = try_divide("violations", "total_rows")
    return results.withColumns(
        {"violation_rate": rate, "status": status(col("violations") > 0)}
    )
