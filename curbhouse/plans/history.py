"""Maintain SCD Type 2 history for trucks, employees, customers and menu items across full reloads.

A version is valid from the load that inserted it (inclusive) to the load that changed or removed
its row (exclusive). Versions are partitioned by end date, so a load rewrites only the open versions
and adds one partition, and a point-in-time read prunes versions already closed by that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from curbhouse.errors import JobError
from curbhouse.frames.basics import union_all
from curbhouse.functions.records import named
from curbhouse.schema import CUSTOMERS, EMPLOYEES, MENU_ITEMS, TRUCKS, Table
from curbhouse.session import run_concurrently
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

# Maps each tracked table to its label column and optional monetary amount column.
TRACKED_TABLES = {
    TRUCKS: ("restaurant_name", None),
    EMPLOYEES: ("emp_ln", "emp_salary"),
    CUSTOMERS: ("customer_ln", None),
    MENU_ITEMS: ("menu_item_name", "price"),
}

_VALIDITY_SCHEMA = "valid_from date, valid_to date, end_reason string"
_OPEN_END_DATE = date.max.isoformat()


def history_table_name(table: Table) -> str:
    return f"{table.name}_history"


def apply_snapshot(snapshot: Warehouse, load_date: date, store: Store) -> Release:
    """Apply a full snapshot. Loads must arrive in date order; replaying a load is a no-op."""
    latest = store.latest()
    iso_date = load_date.isoformat()
    applied_dates = latest.notes.get("load_dates", [])
    if iso_date in applied_dates:
        return latest
    if applied_dates and iso_date < applied_dates[-1]:
        raise JobError(
            f"The load of {iso_date} comes after that of {applied_dates[-1]}"
        )
    draft = latest.next_draft()
    incoming = snapshot.distinct()

    def update_history(table: Table) -> None:
        name = history_table_name(table)
        if not applied_dates:
            draft.clear(
                name, StructType([*table.schema, *StructType.fromDDL(_VALIDITY_SCHEMA)])
            )
        versions = _compute_next_versions(
            draft.read(name, [_OPEN_END_DATE]), incoming[table], table, load_date
        )
        draft.replace_parts(
            name, versions, coalesce("valid_to", lit(date.max)), [_OPEN_END_DATE]
        )

    run_concurrently(store.spark, update_history, TRACKED_TABLES)
    return draft.publish(load_dates=[*applied_dates, iso_date])


def read_as_of(release: Release, table: Table, as_of: date) -> DataFrame:
    """Read a table as of the last load on or before ``as_of``; empty before the first load."""
    name = history_table_name(table)
    partitions = [
        end_date
        for end_date in release.folders[name]
        if end_date > as_of.isoformat() or end_date == _OPEN_END_DATE
    ]
    return (
        release.read(name, partitions)
        .filter(col("valid_from") <= as_of)
        .select(table.columns)
    )


def read_all_versions(release: Release) -> DataFrame:
    """Union all four history tables into a common schema with ``label`` and ``amount`` columns."""
    return union_all(
        release.read(history_table_name(table)).select(
            *named(table_name=table.name, entity_id=col(table.key[0])),
            *StructType.fromDDL(_VALIDITY_SCHEMA).names,
            "truck_id",
            col(label_col).alias("label"),
            (col(amount_col) if amount_col else lit(None))
            .cast("double")
            .alias("amount"),
        )
        for table, (label_col, amount_col) in TRACKED_TABLES.items()
    )


def _compute_next_versions(
    current: DataFrame, incoming: DataFrame, table: Table, load_date: date
) -> DataFrame:
    """Return the unchanged, closed and newly opened versions that result from a load."""
    old, new = col("old"), col("new")
    joined = current.select(
        *table.key, struct(table.columns).alias("old"), "valid_from"
    ).join(
        incoming.select(*table.key, struct(table.columns).alias("new")),
        list(table.key),
        "full",
    )

    def build_version(record: Column, valid_from: Column, is_closed: Column) -> Column:
        reason = when(new.isNull(), "removed").otherwise("changed")
        return (
            record.withField("valid_from", valid_from)
            .withField("valid_to", when(is_closed, lit(load_date)))
            .withField("end_reason", when(is_closed, reason))
        )

    has_changed = ~old.eqNullSafe(new)
    old_version = build_version(old, col("valid_from"), is_closed=has_changed)
    new_version = when(
        has_changed, build_version(new, lit(load_date), is_closed=lit(False))
    )
    versions = joined.select(explode(array(old_version, new_version)).alias("version"))
    return versions.filter(isnotnull("version")).select("version.*")
