"""Scorecard of key metrics, with one row per truck."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from curbhouse.functions.records import named
from curbhouse.operators import facts
from curbhouse.operators.revenue import revenue_by_truck
from curbhouse.operators.stock import count_expiring_within_days
from curbhouse.warehouse import Warehouse


def truck_scorecard(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return staff, customer, menu, revenue and expiring stock metrics for every truck.

    Each input is aggregated to one row per truck before joining. Missing metrics default to 0.
    """
    accounts = facts.deduplicate_by_key(
        warehouse.customers, "customer_id", "truck_id", facts.is_enrolled()
    )
    metric_dfs = [
        warehouse.employees.groupBy("truck_id").agg(
            *named(staff_count=count("*"), payroll=F.sum("emp_salary"))
        ),
        accounts.groupBy("truck_id").agg(
            *named(customer_count=count("*"), not_enrolled=count_if(~col("enrolled")))
        ),
        warehouse.menu_items.groupBy("truck_id").agg(
            count("*").alias("menu_item_count")
        ),
        revenue_by_truck(warehouse).drop("restaurant_name"),
        count_expiring_within_days(warehouse, as_of).drop("restaurant_name"),
    ]
    scorecard = warehouse.trucks.select("truck_id", "restaurant_name")
    for metric_df in metric_dfs:
        scorecard = scorecard.join(metric_df, "truck_id", "left")
    return scorecard.fillna(0)
