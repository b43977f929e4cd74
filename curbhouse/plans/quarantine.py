"""Clean a warehouse by quarantining invalid rows and cascading to their dependents.

A row is quarantined for the first matching reason: ``repeated`` (exact duplicate), ``null`` (in a
required or key column), ``key_conflict`` (shares a key with another remaining row) or ``orphan``
(parent is missing or quarantined). The remaining rows pass the null, key and foreign-key checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from curbhouse.functions.numbers import total
from curbhouse.functions.records import any_null, explode_structs, make_struct
from curbhouse.operators.hierarchy import build_reporting_chains
from curbhouse.quality.profile import count_rows, measure_tables
from curbhouse.schema import (
    BOSS_KEY,
    CUSTOMERS,
    EMPLOYEES,
    GATED_FOREIGN_KEYS,
    LINES,
    LOTS,
    MENU_ITEMS,
    ORDERS,
    TABLES,
    TRUCKS,
    ForeignKey,
    Table,
)
from curbhouse.scratch import materialize
from curbhouse.session import run_concurrently
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

REASONS = ("repeated", "null", "key_conflict", "orphan")

# Parent tables precede their children, so one pass suffices. Only reporting chains need iteration.
_DEPENDENCY_LEVELS = (
    [TRUCKS],
    [CUSTOMERS, MENU_ITEMS],
    [ORDERS, LOTS],
    [LINES, EMPLOYEES],
)


def quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table (source columns plus ``reason`` and ``copies``)."""
    return f"quarantined_{table.name}"


def quarantine(warehouse: Warehouse, store: Store) -> Release:
    """Publish the seven cleaned tables together with their quarantine tables."""
    flagged_tables: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> None:
        df = _flag_invalid_rows(warehouse[table], table)
        for foreign_key in GATED_FOREIGN_KEYS:
            if foreign_key.child == table and foreign_key != BOSS_KEY:
                df = _flag_orphans(
                    df,
                    foreign_key,
                    _filter_valid_rows(flagged_tables[foreign_key.parent]),
                )
        if table == EMPLOYEES:
            df = _flag_broken_reporting_chains(materialize(df))
        flagged_tables[table] = materialize(df)

    for tables in _DEPENDENCY_LEVELS:
        run_concurrently(store.spark, validate_table, tables)

    draft = store.draft()
    draft.replace_all(
        {
            table.name: _filter_valid_rows(flagged_tables[table]).select(table.columns)
            for table in TABLES
        }
        | {
            quarantine_table_name(table): _removed(flagged_tables[table], table)
            for table in TABLES
        }
    )
    return draft.publish(is_distinct=True)


def build_quarantine_report(warehouse: Warehouse, release: Release) -> DataFrame:
    """Count each table's source rows, quarantined rows by reason, and retained rows."""
    counts_by_reason = {
        f"{reason}_rows": total(when(col("reason") == reason, col("copies")))
        for reason in REASONS
    }
    quarantined = Warehouse(lambda table: release.read(quarantine_table_name(table)))
    return (
        count_rows(warehouse, "source_rows")
        .join(measure_tables(quarantined, lambda _: counts_by_reason), "table_name")
        .join(count_rows(release.warehouse(), "kept_rows"), "table_name")
    )


def _flag_invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows, count their ``copies``, and set ``reason`` for nulls and key conflicts."""
    is_incomplete = any_null([*table.key, *table.required_columns])
    deduplicated = (
        df.groupBy(table.columns)
        .agg(count("*").alias("copies"))
        .withColumn("reason", when(is_incomplete, "null"))
    )
    # Key conflicts are rare. Materializing them gives Spark the size stats for a broadcast join.
    non_key_values = struct(*(name for name in table.columns if name not in table.key))
    conflicting_keys = materialize(
        df.filter(~is_incomplete)
        .groupBy(*table.key)
        .agg((F.min(non_key_values) != F.max(non_key_values)).alias("contested"))
        .filter("contested")
    )
    flagged = deduplicated.join(conflicting_keys, list(table.key), "left")
    return _flag_rows(flagged, "key_conflict", col("contested")).drop("contested")


def _flag_orphans(
    df: DataFrame, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    (parent_id,) = foreign_key.parent.key
    parent_keys = parents.select(
        col(parent_id).alias(foreign_key.column), lit(True).alias("found")
    )
    is_orphan = isnotnull(foreign_key.column) & isnull("found")
    return _flag_rows(
        df.join(parent_keys, foreign_key.column, "left"), "orphan", is_orphan
    ).drop("found")


def _flag_broken_reporting_chains(employees: DataFrame) -> DataFrame:
    """Flag employees whose chain ends at a missing or quarantined boss. Cycles are not flagged."""
    chain_ends = build_reporting_chains(_filter_valid_rows(employees)).ends()
    chain_status = chain_ends.select(
        col("node").alias("employee_id"), "end_label.rooted"
    )
    flagged = employees.join(chain_status, "employee_id", "left")
    return _flag_rows(flagged, "orphan", ~col("rooted")).drop("rooted")


def _flag_rows(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def _filter_valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(isnull("reason"))


def _removed(flagged: DataFrame, table: Table) -> DataFrame:
    quarantine_entries = [
        make_struct(reason="repeated", copies=col("copies") - 1),
        make_struct(reason=col("reason"), copies=1),
    ]
    return flagged.select(*table.columns, explode_structs(quarantine_entries)).filter(
        isnotnull("reason") & (col("copies") > 0)
    )
