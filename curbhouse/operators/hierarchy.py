"""Employee hierarchy traversal at any depth, handling dangling references and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.frames.chains import Chains
from curbhouse.frames.trees import subtree_ranges, range_sums_above
from curbhouse.functions.numbers import total
from curbhouse.functions.records import explode_structs, named, make_struct
from curbhouse.scratch import materialize
from curbhouse.warehouse import Warehouse

# Salaries are 32-bit integers, so these sentinels are below any valid value.
_NULL_SALARY_SENTINEL = -(2**40)
_MIN_SALARY_SENTINEL = _NULL_SALARY_SENTINEL - 1


def reporting_chains(warehouse: Warehouse) -> DataFrame:
    """Return the status, top employee and depth of each employee's reporting chain.

    A chain is ``rooted`` if it ends at an employee with no boss and ``broken`` if it ends at one
    whose boss is unknown. Otherwise the employee is in a cycle (``in_loop``) or reports into one
    (``below_loop``), and the top employee is null.
    """
    chains = build_reporting_chains(warehouse.employees)
    status = (
        when(col("end_label.rooted"), "rooted")
        .when(isnotnull("end_label"), "broken")
        .when(isnotnull("loop_label"), "in_loop")
        .otherwise("below_loop")
    )
    return union_all([chains.ends(), chains.endless()]).select(
        *named(
            employee_id=col("node"),
            chain_status=status,
            top_employee_id=col("end_label.employee_id"),
            levels_below_top=col("steps").cast("int"),
        )
    )


def build_reporting_chains(employees: DataFrame) -> Chains:
    """Build employee-to-boss chains, labelled with their top employee and a ``rooted`` flag."""
    label = make_struct(employee_id=col("employee_id"), rooted=isnull("boss_id"))
    edge_cols = named(node=col("employee_id"), next=col("known_boss_id"), label=label)
    return Chains.follow(_with_known_boss(employees).select(*edge_cols))


def compute_team_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up headcount, payroll and higher-paid report count over all levels below each boss.

    Each employee is a point at their boss's position in the boss tree, so team totals are range
    queries over a subtree. In a cycle, each member's team is everyone else in or below the cycle.
    """
    bosses = materialize(_get_boss_subtree_ranges(warehouse.employees))
    salary = col("emp_salary")
    boss_positions = bosses.select(
        col("employee_id").alias("boss_id"), "tree", "position", "length"
    )
    points = (
        warehouse.employees.groupBy(
            "boss_id", coalesce(salary, lit(_NULL_SALARY_SENTINEL)).alias("value")
        )
        .agg(*named(heads=count("*"), pay=total(salary)))
        .join(boss_positions, "boss_id")
    )
    thresholds = [
        make_struct(whole_team=True, value=_MIN_SALARY_SENTINEL),
        make_struct(whole_team=False, value=salary),
    ]
    range_queries = bosses.select(
        "employee_id", "tree", "start", "stop", explode_structs(thresholds)
    ).dropna()
    is_whole_team = col("whole_team")
    team_totals = (
        range_sums_above(
            points, range_queries, ["employee_id", "whole_team"], ["heads", "pay"]
        )
        .groupBy("employee_id")
        .agg(
            *named(
                heads=total(when(is_whole_team, col("heads"))),
                pay=total(when(is_whole_team, col("pay"))),
                paid_more_count=total(when(~is_whole_team, col("heads"))),
            )
        )
    )
    self_count = col("on_loop").cast("int")
    return (
        bosses.join(team_totals, "employee_id")
        .withColumn("team_size", col("heads") - self_count)
        .withColumn("team_payroll", col("pay") - self_count * zeroifnull(salary))
        .filter(col("team_size") > 0)
        .select(
            "employee_id",
            "direct_reports",
            "team_size",
            "team_payroll",
            "paid_more_count",
        )
    )


def _with_known_boss(employees: DataFrame) -> DataFrame:
    """Add ``known_boss_id``: the ``boss_id`` if that employee exists, otherwise null."""
    boss_lookup = employees.select(
        *named(boss_id=col("employee_id"), known_boss_id=col("employee_id"))
    )
    return employees.join(boss_lookup, "boss_id", "left")


def _get_boss_subtree_ranges(employees: DataFrame) -> DataFrame:
    """Return the tree position and subtree range of each employee referenced as a boss."""
    employee_id = col("employee_id")
    report_counts = employees.groupBy(col("boss_id").alias("named")).agg(
        count_if(employee_id != col("boss_id")).alias("direct_reports")
    )
    bosses = materialize(
        _with_known_boss(
            employees.join(report_counts, employee_id == col("named"))
        ).select("employee_id", "emp_salary", "direct_reports", "known_boss_id")
    )
    edges = bosses.select(
        *named(node=employee_id, next=col("known_boss_id"), label=employee_id)
    )
    cyclic_chains = Chains.follow(edges).endless()

    # Break each cycle by removing the parent edge of its lowest id, making that node the root.
    is_cycle_root = col("node").eqNullSafe(col("loop_label"))
    forest = edges.join(cyclic_chains, "node", "left").select(
        "node",
        *named(
            parent=when(~is_cycle_root, col("next")), on_loop=isnotnull("loop_label")
        ),
    )
    ranges = subtree_ranges(forest.select("node", "parent"))
    tree_lengths = ranges.groupBy("tree").agg(F.max("stop").alias("length"))
    in_cycle = col("on_loop")
    return (
        join_summary(ranges, tree_lengths, "tree")
        .join(forest, "node")
        .join(bosses, col("node") == employee_id)
        .select(
            *bosses.drop("known_boss_id").columns,
            "on_loop",
            "tree",
            "length",
            *named(
                position=col("start"),
                start=when(in_cycle, 0).otherwise(col("start")),
                stop=when(in_cycle, col("length")).otherwise(col("stop")),
            ),
        )
    )
