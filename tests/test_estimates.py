"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import pytest

from curbhouse.operators.queries import approx_customer_reach
from curbhouse.quality.queries import column_profile
from curbhouse.schema import TABLES, FieldKind
from tests.support import connect_duckdb


@pytest.fixture(params=["awkward", "sf0.01"])
def source(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / request.param)


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_customer_reach_is_within_tolerance(spark, source):
    exact_counts = connect_duckdb(source).sql("""
        SELECT truck_id, year(order_date), count(DISTINCT customer_id)
        FROM order_lines JOIN truck_orders USING (order_id)
        JOIN menu_items USING (menu_item_id) JOIN trucks USING (truck_id)
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY truck_id, ROLLUP (year(order_date))
    """)
    expected = {
        (truck_id, year): count for truck_id, year, count in exact_counts.fetchall()
    }
    actual = {row[:2]: row[2] for row in approx_customer_reach(spark, source).collect()}
    assert actual.keys() == expected.keys()
    assert all(is_close_count(actual[key], count) for key, count in expected.items())


def test_column_profile_matches_duckdb_within_tolerance(spark, source):
    profiles = {row[:2]: row[2:] for row in column_profile(spark, source).collect()}
    connection = connect_duckdb(source)
    assert len(profiles) == 38
    for table in TABLES:
        for field in table.fields:
            if field.kind in (FieldKind.TEXT, FieldKind.TIME):
                min_max_sql = "NULL, NULL, max(length(x))"
            else:
                min_max_sql = "min(x)::TEXT, max(x)::TEXT, NULL"
            ((exact_distinct, *expected_stats),) = connection.sql(f"""
                SELECT count(DISTINCT x), count(*), count(*) - count(x), {min_max_sql}
                FROM (SELECT {field.name} AS x FROM {table.name})
            """).fetchall()
            row_count, null_count, approx_distinct, *min_max_stats = profiles[
                table.name, field.name
            ]
            assert [row_count, null_count, *min_max_stats] == expected_stats
            assert is_close_count(approx_distinct, exact_distinct)
