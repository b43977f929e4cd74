"""The quality gate: row counts, required columns, foreign keys and primary keys.

All checks run even if some fail. Row counts and key metrics come from a single key profile. Null
counts not collected at write time are computed with a filter, so Parquet statistics let Spark skip
reading columns that have no nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from curbhouse.frames.basics import union_all
from curbhouse.functions.records import any_null, typed_literal, look_up, named
from curbhouse.quality.keys import KeyProfile, is_primary_key
from curbhouse.schema import GATED_FOREIGN_KEYS, TABLES, ForeignKey, Table
from curbhouse.warehouse import Warehouse

RowRanges = Mapping[str, tuple[int, int | None]]

# Expected (min, max) row counts, inclusive, for one operator with four trucks.
OPERATOR_ROW_RANGES: RowRanges = {
    "trucks": (4, 4),
    "employees": (90, 110),
    "truck_customers": (55, 65),
    "menu_items": (25, 40),
    "truck_orders": (90, 110),
    "order_lines": (90, 400),
    "inventory_lots": (85, 105),
}


@dataclass(frozen=True)
class Suite:
    """Quality gate configuration. A table without a row range only has to be non-empty."""

    row_ranges: RowRanges = field(default_factory=dict)
    tables: Sequence[Table] = TABLES
    foreign_keys: Sequence[ForeignKey] = GATED_FOREIGN_KEYS


OPERATOR_SUITE = Suite(OPERATOR_ROW_RANGES)
ANY_SIZE_SUITE = Suite()


def run_checks(
    warehouse: Warehouse, suite: Suite, scopes: DataFrame | None = None
) -> DataFrame:
    """Run the suite and return one row per check, with its ``violations`` and ``status``.

    A scoped warehouse is reported per scope. Pass the expected ``scopes`` so that their empty
    tables are reported too.
    """
    key_summary = KeyProfile(warehouse, suite.tables, suite.foreign_keys).summary(
        scopes
    )
    return run_checks_with_key_summary(warehouse, suite, key_summary)


def run_checks_with_key_summary(
    warehouse: Warehouse, suite: Suite, key_summary: DataFrame
) -> DataFrame:
    """Run the same checks as :func:`run_checks` using a precomputed key summary."""
    check_name = col("check_name")
    total_rows = col("total_rows")
    violations = col("violations")
    is_out_of_range = row_count_failure_reason(total_rows, suite.row_ranges).isNotNull()
    violation_count = (
        when(check_name == "row_count", is_out_of_range.cast("long"))
        .when(check_name == "not_null", zeroifnull("nulls"))
        .when(check_name == "primary_key", total_rows - col("distinct_keys"))
        .otherwise(col("orphan_rows"))
    )
    scope = warehouse.scope
    join_keys = ["table_name", "column_name"]
    return (
        _build_check_rows(key_summary, suite)
        .join(_count_nulls(warehouse, suite.tables), [*scope, *join_keys], "left")
        .select(
            *scope,
            check_name,
            *join_keys,
            total_rows,
            violation_count.alias("violations"),
        )
        .withColumns(
            {
                "violation_rate": when(
                    check_name != "row_count", try_divide(violations, total_rows)
                ),
                "status": status(
                    violations > 0,
                    skipped=(check_name == "not_null") & (total_rows == 0),
                ),
            }
        )
    )


def get_failed_checks(report: DataFrame) -> DataFrame:
    """Return a report's failed checks. The quality gate passes if there are none."""
    return report.filter(col("status") == "fail")


def with_failure_messages(failed_checks: DataFrame, suite: Suite) -> DataFrame:
    """Add a human-readable ``message`` describing each failed check."""
    check_name = col("check_name")
    total_rows = col("total_rows")
    violations = col("violations")
    range_labels = {
        name: (
            f"at least {min_rows}" if max_rows is None else f"{min_rows} to {max_rows}"
        )
        for name, (min_rows, max_rows) in suite.row_ranges.items()
    }
    violation_labels = {
        "not_null": "are null",
        "foreign_key": "name no known parent",
        "primary_key": "lack a key of their own",
    }
    expected = coalesce(
        look_up("table_name", range_labels, "string"), lit("at least 1")
    )
    violation_label = look_up(check_name, violation_labels, "string")
    row_count_message = format_string("%d rows, expected %s", total_rows, expected)
    violation_message = format_string(
        "%d of %d rows %s", violations, total_rows, violation_label
    )
    return failed_checks.withColumn(
        "message",
        when(check_name == "row_count", row_count_message).otherwise(violation_message),
    )


def status(failed: Column, skipped: Column | bool = False) -> Column:
    """Return a check's status: ``skipped``, ``fail`` or ``pass``."""
    return when(lit(skipped), "skipped").when(failed, "fail").otherwise("pass")


def row_count_failure_reason(row_count: Column, row_ranges: RowRanges) -> Column:
    """Return why the row count is invalid for ``table_name``, or null. Empty tables always fail."""
    bounds = look_up("table_name", row_ranges, "array<long>")
    return (
        when(row_count == 0, "empty")
        .when(row_count < bounds[0], "too_few")
        .when(row_count > bounds[1], "too_many")
    )


def _build_check_rows(key_summary: DataFrame, suite: Suite) -> DataFrame:
    """Expand the key summary into one row per check.

    Each foreign key row yields one check. All other checks derive from the primary key row,
    because they need its table row count.
    """

    def make_check(name: str, column: str) -> dict[str, str]:
        return {"check_name": name, "column_name": column}

    checks_by_key = {
        table.name: [
            make_check("row_count", "*"),
            make_check("primary_key", table.key_label),
            *(make_check("not_null", name) for name in table.required_columns),
        ]
        for table in suite.tables
    }
    for key in suite.foreign_keys:
        checks_by_key[f"{key.child.name}.{key.column}"] = [
            make_check("foreign_key", key.column)
        ]

    lookup_key = concat_ws(
        ".", "table_name", when(~is_primary_key(), col("key_columns"))
    )
    checks = look_up(
        lookup_key,
        checks_by_key,
        "array<struct<check_name: string, column_name: string>>",
    )
    return key_summary.withColumnRenamed("column_name", "key_columns").select(
        "*", inline(checks)
    )


def _count_nulls(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count ``nulls`` per required column, omitting columns that have none."""
    if warehouse.counts and not warehouse.scope:
        null_counts = [
            {"table_name": table.name, "column_name": name, "nulls": null_count}
            for table in tables
            for name, null_count in warehouse.counts[table].nulls.items()
            if null_count
        ]
        data_type = (
            "array<struct<table_name: string, column_name: string, nulls: long>>"
        )
        return warehouse.spark.range(1, numPartitions=1).select(
            inline(typed_literal(null_counts, data_type))
        )

    def find_null_columns(table: Table) -> DataFrame:
        null_columns = array(
            *(when(isnull(name), name) for name in table.required_columns)
        )
        rows_with_nulls = warehouse[table].filter(any_null(table.required_columns))
        return rows_with_nulls.select(
            *warehouse.scope, *named(table_name=table.name, names=null_columns)
        )

    return (
        union_all(map(find_null_columns, tables))
        .withColumn("column_name", explode("names"))
        .groupBy(*warehouse.scope, "table_name", "column_name")
        .agg(count("*").alias("nulls"))
    )
