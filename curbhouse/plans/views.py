"""SQL access to the warehouse: seven tables and four analytic views.

The views are stored as SQL text, which Spark resolves on every read, so they reflect the most
recently registered tables without being redefined. :func:`register_tables_and_views` creates
session-scoped views, and :func:`register_in_catalog` creates persistent views in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from curbhouse.frames.basics import union_all
from curbhouse.functions.numbers import total
from curbhouse.functions.records import named
from curbhouse.operators.stock import EXPIRY_WARNING_DAYS
from curbhouse.paths import SharedPath
from curbhouse.schema import TABLES
from curbhouse.sources.store import Release
from curbhouse.warehouse import Warehouse

POPULARITY = "vw_top_menu_items_by_truck"
EXPIRING = "vw_inventory_expiring_30d"
REVENUE = "vw_revenue_by_truck"
PAY_ANOMALIES = "vw_employees_paid_more_than_boss"

# The views expect deduplicated tables. {scope} lists the warehouse's scope columns, each followed
# by a comma. Facts are pre-aggregated on the join key.
VIEWS = {
    POPULARITY: """
        WITH per_item AS (
            SELECT {scope} menu_item_id, sum(quantity) AS total_quantity_ordered
            FROM {prefix}order_lines
            GROUP BY ALL
        )
        SELECT {scope} truck_id, restaurant_name, menu_item_id, menu_item_name,
               total_quantity_ordered
        FROM per_item
        JOIN {prefix}menu_items USING ({scope} menu_item_id)
        JOIN {prefix}trucks USING ({scope} truck_id)
    """,
    EXPIRING: """
        WITH per_truck AS (
            SELECT {scope} truck_id, count(item_id) AS expiring_item_count
            FROM {prefix}inventory_lots
            WHERE expiration_date BETWEEN {as_of} AND date_add({as_of}, {warning_days})
            GROUP BY ALL
        )
        SELECT {scope} truck_id, restaurant_name, expiring_item_count
        FROM per_truck
        JOIN {prefix}trucks USING ({scope} truck_id)
    """,
    REVENUE: """
        WITH per_order AS (
            SELECT {scope} order_id, sum(CAST(price * 100 AS BIGINT) * quantity) AS cents
            FROM {prefix}order_lines
            JOIN {prefix}menu_items USING ({scope} menu_item_id)
            GROUP BY ALL
        ), per_customer AS (
            SELECT {scope} customer_id, count(*) AS order_count, sum(cents) AS cents
            FROM per_order
            JOIN {prefix}truck_orders USING ({scope} order_id)
            GROUP BY ALL
        ), per_truck AS (
            SELECT {scope} truck_id, sum(order_count) AS order_count, sum(cents) AS cents
            FROM per_customer
            JOIN {prefix}truck_customers USING ({scope} customer_id)
            GROUP BY ALL
        )
        SELECT {scope} truck_id, restaurant_name, order_count, cents / 100 AS total_revenue
        FROM per_truck
        JOIN {prefix}trucks USING ({scope} truck_id)
    """,
    PAY_ANOMALIES: """
        WITH bosses AS (
            SELECT {scope} employee_id AS boss_id, emp_salary AS boss_salary
            FROM {prefix}employees
        ), per_truck AS (
            SELECT {scope} truck_id, count(*) AS better_paid
            FROM {prefix}employees
            JOIN bosses USING ({scope} boss_id)
            WHERE emp_salary > boss_salary
            GROUP BY ALL
        )
        SELECT {scope} restaurant_name AS truck_name,
               sum(better_paid) AS employees_paid_more_than_boss
        FROM per_truck
        JOIN {prefix}trucks USING ({scope} truck_id)
        GROUP BY ALL
    """,
}


def register_tables(warehouse: Warehouse, prefix: str = "") -> None:
    """Register temp views for each table's name and alias. Quote ``order`` with backticks."""
    for table in TABLES:
        for name in (table.name, table.alias):
            warehouse[table].createOrReplaceTempView(_quote_identifier(prefix + name))


def define_views(
    spark: SparkSession,
    as_of: date | None = None,
    scope: Sequence[str] = (),
    prefix: str = "",
) -> None:
    """Create or replace the analytic views on registered tables. ``as_of`` defaults to query time."""
    for name, query in _build_view_queries(as_of, scope, prefix).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS {query}")


def register_tables_and_views(
    warehouse: Warehouse, as_of: date | None = None, prefix: str = ""
) -> None:
    """Register the tables and views. Use ``prefix`` to avoid name collisions between warehouses."""
    register_tables(warehouse, prefix)
    define_views(warehouse.spark, as_of, warehouse.scope, prefix)


def register_in_catalog(
    release: Release, database: str, as_of: date | None = None
) -> None:
    """Register a release's tables and the analytic views as persistent views in ``database``.

    No data is copied. Views are replaced one at a time because the catalog has no transactions.
    """
    spark = release.store.spark
    prefix = f"{_quote_identifier(database)}."
    queries = {table.name: _build_table_query(release, table.name) for table in TABLES}
    queries |= {table.alias: f"TABLE {prefix}{table.name}" for table in TABLES}
    queries |= _build_view_queries(as_of, release.warehouse().scope, prefix)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}{_quote_identifier(name)} AS {query}"
        )


def describe_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each view's column names, current ``row_count`` and the sum of its last column."""

    def describe_view(name: str) -> DataFrame:
        view = spark.table(f"{prefix}{name}")
        exact_sum = total(col(view.columns[-1]).cast("decimal(28,2)"))
        return view.agg(
            *named(
                view_name=name,
                column_names=",".join(view.columns),
                row_count=count("*"),
                measure_total=exact_sum.cast("double"),
            )
        )

    return union_all(map(describe_view, VIEWS))


def _build_view_queries(
    as_of: date | None, scope: Sequence[str], prefix: str
) -> dict[str, str]:
    template_params = {
        "prefix": prefix,
        "scope": "".join(f"{column}," for column in scope),
        "as_of": f"DATE '{as_of.isoformat()}'" if as_of else "current_date()",
        "warning_days": EXPIRY_WARNING_DAYS,
    }
    return {
        name: template.format(**template_params) for name, template in VIEWS.items()
    }


def _build_table_query(release: Release, table_name: str) -> str:
    """Build a query over a published table's paths. With no paths, the query returns no rows."""
    if paths := release.paths(table_name):
        folders = (SharedPath(release.store.spark, path) for path in paths)
        return " UNION ALL ".join(
            f"SELECT * FROM parquet.{_quote_identifier(str(f))}" for f in folders
        )
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {column}"
        for column, dtype in release.read(table_name).dtypes
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
