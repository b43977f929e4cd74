"""Tests for custom data quality suites and rules, and for snapshot diffs."""

from __future__ import annotations

from curbhouse import Warehouse
from curbhouse.quality.checks import Suite, run_checks
from curbhouse.quality.differences import diff_snapshots
from curbhouse.quality.rules import Rule, check_values
from curbhouse.schema import LINES, Field, ForeignKey, FieldKind, Table
from tests.support import assert_rows_equal, create_dataframe, create_warehouse


def test_check_suite_validates_custom_tables(spark):
    fields = (
        Field("id", FieldKind.ID),
        Field("town", FieldKind.TEXT, required=True),
        Field("hub", FieldKind.ID),
    )
    depots = Table("depots", "depot", ("id",), fields)
    visits = Table("visits", "visit", ("id",), (Field("id", FieldKind.ID),))
    rows = [(1, "Ayr", None), (1, None, 1), (None, "", 9), (2, "Rye", 9)]
    warehouse = Warehouse.of(
        {
            depots: create_dataframe(spark, "id long, town string, hub long", rows),
            visits: spark.range(0),
        }
    )
    suite = Suite(
        {"depots": (1, 3)}, [depots, visits], [ForeignKey(depots, "hub", depots)]
    )
    assert_rows_equal(
        run_checks(warehouse, suite),
        [
            ("row_count", "depots", "*", 4, 1, None, "fail"),
            ("primary_key", "depots", "id", 4, 2, 0.5, "fail"),
            ("not_null", "depots", "town", 4, 1, 0.25, "fail"),
            ("foreign_key", "depots", "hub", 4, 2, 0.5, "fail"),
            ("row_count", "visits", "*", 0, 1, None, "fail"),
            ("primary_key", "visits", "id", 0, 0, None, "pass"),
        ],
    )


def test_custom_rule_treats_null_as_valid(spark):
    warehouse = create_warehouse(
        spark, order_lines=[(1, 1, 50), (1, 2, 51), (1, 3, None), (1, 4, 1)]
    )
    report_df = check_values(
        warehouse, [Rule("fits_a_bag", LINES, "quantity", "quantity <= 50")]
    )
    assert_rows_equal(
        report_df, [("fits_a_bag", "order_lines", "quantity", 4, 1, 0.25, "fail")]
    )


def test_diff_snapshots_reports_added_changed_and_removed_keys(spark):
    unchanged_row = (1, "North", "Pies", None)
    changed_row = (2, "South", None, 7)
    old = create_warehouse(
        spark,
        trucks=[unchanged_row, unchanged_row, changed_row, (3, "Gone", "Pies", 1)],
        order_lines=[(None, 1, 1)],
    )
    new = create_warehouse(
        spark,
        trucks=[unchanged_row, (2, None, "South", 7)],
        order_lines=[(None, 1, 2), (1, 1, None)],
    )
    assert_rows_equal(
        diff_snapshots(old, new),
        [
            ("trucks", "2", "changed", "restaurant_name,food_type"),
            ("trucks", "3", "removed", None),
            ("order_lines", "null,1", "changed", "quantity"),
            ("order_lines", "1,1", "added", None),
        ],
    )
