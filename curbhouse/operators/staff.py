"""Staff and payroll queries that traverse at most one level of the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from curbhouse.frames.basics import median_per_group
from curbhouse.functions.records import named
from curbhouse.operators import facts
from curbhouse.warehouse import Warehouse

OWNER_ROLE = "Owner"


def find_top_level_bosses(warehouse: Warehouse, truck_name: str) -> DataFrame:
    """Find employees with no boss on all trucks named ``truck_name`` (ASCII case-insensitive)."""
    return (
        warehouse.employees.filter(isnull("boss_id"))
        .join(facts.find_trucks_by_name(warehouse, truck_name), "truck_id", "left_semi")
        .select(
            "employee_id", *named(first_name=col("emp_fn"), last_name=col("emp_ln"))
        )
    )


def paid_more_than_boss(warehouse: Warehouse) -> DataFrame:
    """Count employees who earn more than their direct boss, by the employee's truck name."""
    bosses = warehouse.employees.select(
        *named(boss_id=col("employee_id"), boss_salary=col("emp_salary"))
    )
    per_truck = (
        warehouse.employees.join(bosses, "boss_id")
        .filter(col("emp_salary") > col("boss_salary"))
        .groupBy("truck_id")
        .count()
    )
    return (
        facts.with_truck_name(per_truck, warehouse)
        .groupBy(col("restaurant_name").alias("truck_name"))
        .agg(F.sum("count").alias("employees_paid_more_than_boss"))
    )


def assign_owners(trucks: DataFrame, employees: DataFrame) -> DataFrame:
    """Set each truck's ``owner_id`` to the highest (newest) id among its owners with no boss."""
    owners = (
        employees.filter(isnull("boss_id") & (col("role") == OWNER_ROLE))
        .groupBy("truck_id")
        .agg(F.max("employee_id").alias("owner_id"))
    )
    return trucks.drop("owner_id").join(owners, "truck_id", "left")


def payroll_by_role(warehouse: Warehouse) -> DataFrame:
    """Return headcount, payroll and median pay per truck and role, with the role's fleet median."""
    truck_role_stats = median_per_group(
        warehouse.employees, ["truck_id", "role"], "emp_salary"
    )
    fleet_medians = median_per_group(
        warehouse.employees, ["role"], "emp_salary"
    ).select(*named(fleet_role=col("role"), fleet_median_salary=col("median")))
    return (
        facts.filter_known_trucks(truck_role_stats, warehouse)
        .join(fleet_medians, col("role").eqNullSafe(col("fleet_role")))
        .select(
            "truck_id",
            "role",
            *named(
                headcount=col("rows"), payroll=col("total"), median_salary=col("median")
            ),
            "fleet_median_salary",
        )
    )
