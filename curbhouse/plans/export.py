"""Export the seven warehouse tables as CSV directories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, length

from curbhouse.functions.numbers import total
from curbhouse.functions.records import typed_literal
from curbhouse.quality.profile import measure_columns
from curbhouse.schema import TABLES, Field, Table
from curbhouse.session import run_concurrently
from curbhouse.sources.csv_files import WRITTEN, read_exported_text, write_csv
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse


def export_csv(warehouse: Warehouse, store: Store) -> Release:
    """Export all seven tables in full, atomically replacing any previous export."""
    draft, write_stats = store.draft(), {}

    def write_table(table: Table, path: str) -> None:
        write_stats[table.name] = write_csv(warehouse[table], table, path)

    def export_table(table: Table) -> None:
        draft.replace_with(table.name, table.schema, partial(write_table, table))

    run_concurrently(store.spark, export_table, TABLES)
    draft.notes[WRITTEN] = write_stats
    return draft.publish(format="csv")


def get_export_row_counts(release: Release) -> DataFrame:
    """Return each ``table_name`` with the ``row_count`` recorded at write time."""
    counts = {name: stats["records"] for name, stats in release.notes[WRITTEN].items()}
    entries = explode(typed_literal(counts, "map<string, long>")).alias(
        "table_name", "row_count"
    )
    return release.store.spark.range(1).select(entries)


def read_export_text(release: Release) -> Warehouse:
    """Read the exported tables with every column as a string."""
    return Warehouse(partial(read_exported_text, release))


def profile_export(store: Store) -> DataFrame:
    """Read the current export and count rows, empty fields and characters per column."""

    def build_metrics(table: Table, field: Field) -> dict[str, object]:
        return {
            "column_position": table.fields.index(field) + 1,
            "row_count": count("*"),
            "empty_fields": count("*") - count(field.name),
            "total_chars": total(length(field.name)),
        }

    return measure_columns(read_export_text(store.current()), build_metrics)
