"""Rerun the warehouse quality checks, then write the five standard reports from the views."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, rank

from curbhouse.frames.basics import union_all
from curbhouse.frames.running import with_rank
from curbhouse.functions.records import named
from curbhouse.operators.facts import deduplicate_tables
from curbhouse.operators.loyalty import summarize_loyalty_enrollment
from curbhouse.operators.menu import top_items_per_truck
from curbhouse.plans import views
from curbhouse.quality.checks import (
    ANY_SIZE_SUITE,
    Suite,
    get_failed_checks,
    run_checks,
)
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHECKS = "checks"


def revenue_ranking(revenue: DataFrame) -> DataFrame:
    """Return the revenue view labeled by truck name, sorted by revenue descending."""
    return _rank_trucks(revenue, "total_revenue")


def rank_expiring_stock(expiring_stock: DataFrame) -> DataFrame:
    """Return the expiring-stock view labeled by truck name, sorted by lot count descending."""
    return _rank_trucks(expiring_stock, "expiring_item_count")


def write_reports(
    warehouse: Warehouse, store: Store, as_of: date, suite: Suite = ANY_SIZE_SUITE
) -> Release:
    """Publish the check results and the five reports. Failed checks are logged but non-blocking."""
    spark, draft = store.spark, store.draft()
    draft.replace(CHECKS, run_checks(warehouse, suite))
    if failed_checks := get_failed_checks(draft.read(CHECKS)).count():
        logger.warning(
            "%d quality checks failed; read the reports with care", failed_checks
        )
    else:
        logger.info("All quality checks passed")

    views.register_tables_and_views(deduplicate_tables(warehouse), as_of)
    draft.replace_all(
        {
            "revenue": revenue_ranking(spark.table(views.REVENUE)),
            "top_items": top_items_per_truck(spark.table(views.POPULARITY)),
            "expiring": rank_expiring_stock(spark.table(views.EXPIRING)),
            "pay_anomalies": spark.table(views.PAY_ANOMALIES),
            "loyalty": summarize_loyalty_enrollment(warehouse),
        }
    )
    has_pay_anomalies = not draft.read("pay_anomalies").isEmpty()
    if not has_pay_anomalies:
        logger.info("No pay anomalies: nobody earns more than their boss")
    return draft.publish(
        failed_checks=failed_checks, has_pay_anomalies=has_pay_anomalies
    )


def build_ranked_overview(release: Release) -> DataFrame:
    """Union the five reports into a common schema, with ``place`` as the rank by ``amount``.

    Top items are ranked within their truck, and all other rows within their report.
    """

    def read_report(report: str, amount_col: str, **column_mapping: str) -> DataFrame:
        columns = {
            name: col(column)
            for name, column in ({"truck": "truck"} | column_mapping).items()
        }
        return release.read(report).select(
            *named(report=report, amount=col(amount_col).cast("double"), **columns)
        )

    fleet_reports = [
        read_report("revenue", "total_revenue", tally="order_count"),
        read_report("expiring", "expiring_item_count"),
        read_report(
            "pay_anomalies", "employees_paid_more_than_boss", truck="truck_name"
        ),
        read_report("loyalty", "pct_not_enrolled", tally="total_customers"),
    ]
    truck_window = Window.partitionBy("truck").orderBy(desc_nulls_last("amount"))
    ranked = [
        with_rank(union_all(fleet_reports), ["report"], "amount", "place"),
        read_report("top_items", "qty", item="item").withColumn(
            "place", rank().over(truck_window)
        ),
    ]
    return union_all(ranked).select(
        "report", "truck", "item", "amount", "tally", "place"
    )


def _rank_trucks(view: DataFrame, metric_col: str) -> DataFrame:
    return (
        view.orderBy(desc(metric_col), "truck_id")
        .drop("truck_id")
        .withColumnRenamed("restaurant_name", "truck")
    )
