"""Fully refresh the seven stored tables from a new snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from curbhouse.plans import views
from curbhouse.quality.keys import KeyProfile
from curbhouse.quality.profile import count_rows, measure_tables
from curbhouse.schema import TABLES, Table
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A key-enforced load records its latest attempt's violations in an audit store under its target.
AUDIT = "audit"
KEY_VIOLATIONS = "key_violations"


def register_empty_tables(store: Store) -> None:
    """Register empty versions of the seven tables without changing published data."""
    draft = store.draft()
    for table in TABLES:
        draft.clear(table.name, table.schema)
    views.register_tables(draft.warehouse())


def full_refresh(snapshot: Warehouse, store: Store) -> Release:
    """Overwrite and register all seven tables, dropping only exact duplicate rows."""
    draft = store.draft()
    draft.replace_warehouse(snapshot.distinct())
    release = draft.publish()
    views.register_tables(release.warehouse())
    return release


def refresh_with_key_enforcement(snapshot: Warehouse, store: Store) -> DataFrame:
    """Refresh only if all primary and foreign keys are valid. Store and return any violations."""
    audit = (store / AUDIT).draft()
    audit.replace(KEY_VIOLATIONS, KeyProfile(snapshot).violations())
    violations = audit.publish().read(KEY_VIOLATIONS)
    if violations.isEmpty():
        full_refresh(snapshot, store)
    else:
        logger.warning(
            "Load refused; all key violations are in %s", *audit.paths(KEY_VIOLATIONS)
        )
    return violations


def build_refresh_report(snapshot: Warehouse, release: Release) -> DataFrame:
    """Count each table's source rows, stored rows and stored null values."""

    def build_metrics(table: Table) -> dict[str, Column]:
        non_null_count = sum(count(column) for column in table.columns)
        row_count = count("*")
        return {
            "row_count": row_count,
            "null_values": row_count * len(table.columns) - non_null_count,
        }

    stored_metrics = measure_tables(release.warehouse(), build_metrics)
    return count_rows(snapshot, "source_rows").join(stored_metrics, "table_name")
