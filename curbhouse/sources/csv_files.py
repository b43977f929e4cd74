"""Lossless reading and writing of model tables as CSV files with headers."""

from __future__ import annotations

from typing import TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    when,
)

from curbhouse.errors import InvalidSourceError
from curbhouse.functions.csv_text import has_line_break, parse_value
from curbhouse.functions.records import any_of, named
from curbhouse.paths import SharedPath
from curbhouse.schema import TABLES, Field, FieldKind, Table
from curbhouse.scratch import materialize
from curbhouse.session import run_concurrently
from curbhouse.sources import deliveries
from curbhouse.sources.record_files import read_table_files
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

# RFC 4180: quotes are doubled, backslash and NUL are ordinary characters, and nothing is trimmed.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep exported files small, because Spark's CSV reader cannot split files with multiline values.
MAX_RECORDS_PER_FILE = 2_000_000

# Key in an export release's notes that holds the write statistics for each table.
WRITTEN = "written"


class WriteStats(TypedDict):
    """Total and multiline record counts for a CSV write."""

    records: int
    multiline_records: int


def write_csv(df: DataFrame, table: Table, path: str) -> WriteStats:
    """Write CSV files to a new folder in schema order, with ISO dates and nulls as empty fields."""
    text_cols = [
        col(field.name)
        for field in table.fields
        if field.kind in (FieldKind.TEXT, FieldKind.TIME)
    ]
    multiline_count = count_if(any_of(map(has_line_break, text_cols)))
    observation = Observation()
    df.select(table.columns).observe(
        observation, *named(records=count("*"), multiline_records=multiline_count)
    ).write.options(
        **_DIALECT, lineSep="\n", emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(
        path
    )
    return WriteStats(**observation.get)


def read_exported_text(export: Release, table: Table) -> DataFrame:
    """Read a table from a published export as string columns, with empty fields as null.

    Exported files are known to be well-formed with the expected header, so one pass is enough.
    """
    is_multiline = export.notes[WRITTEN][table.name]["multiline_records"] > 0
    reader = export.store.spark.read.schema(
        ", ".join(f"{name} string" for name in table.columns)
    )
    return reader.options(**_DIALECT, multiLine=is_multiline).csv(
        export.paths(table.name)
    )


def read_csv_text(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the table's columns as strings from a CSV file or folder of any origin and size.

    Columns are matched by exact header name per file, and extra ones are ignored. A missing column
    uses its default if it has one. Empty fields become null. A malformed record fails the job.
    """
    records = read_table_files(spark, table, path)
    headers = materialize(deliveries.get_header_records(records))
    rejected_file = (
        deliveries.refused_files(headers)
        .filter(col("table_name") == table.name)
        .first()
    )
    if rejected_file or headers.isEmpty():
        missing = rejected_file.missing_columns if rejected_file else table.columns
        raise InvalidSourceError(f"{path} lacks the columns {', '.join(missing)}")

    error_message = concat(lit(f"Malformed CSV in {path}, record "), "line_no")
    well_formed_check = assert_true("well_formed", error_message).isNull()
    parsed = deliveries.parse_records(records, [table], headers)
    return parsed.filter(well_formed_check).select(deliveries.table_columns(table))


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Cast :func:`read_csv_text` to the table's types. An invalid number or date fails the job."""
    return _cast_columns(read_csv_text(spark, table, path), table)


def read_csv_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the seven model tables from a published export or a folder of other CSV data.

    For other CSV data, tables are located by name or alias and all headers are validated eagerly.
    """
    export = Store(spark, folder).latest()
    if WRITTEN in export.notes:
        return Warehouse(
            lambda table: _cast_columns(read_exported_text(export, table), table)
        )
    dfs = run_concurrently(
        spark,
        lambda table: read_csv(spark, table, _find_table_path(export, table)),
        TABLES,
    )
    return Warehouse.of(dict(zip(TABLES, dfs, strict=True)))


def _find_table_path(export: Release, table: Table) -> str:
    if export.number:
        return export.paths(table.name)[0]
    spark = export.store.spark
    folder = export.store.root
    for name in (table.name, f"{table.name}.csv", table.alias, f"{table.alias}.csv"):
        if SharedPath(spark, f"{folder}/{name}").exists():
            return f"{folder}/{name}"
    raise InvalidSourceError(f"{folder} holds no table {table.name}")


def _cast_columns(raw_df: DataFrame, table: Table) -> DataFrame:
    return raw_df.select(
        *(_cast_or_raise(table, field).alias(field.name) for field in table.fields)
    )


def _cast_or_raise(table: Table, field: Field) -> Column:
    text = col(field.name)
    if field.kind in (FieldKind.TEXT, FieldKind.TIME):
        return text
    error_message = concat(
        lit(f"Unreadable value in {table.name}.{field.name}: "), text
    )
    raise_if_not_null = when(text.isNotNull(), raise_error(error_message))
    return coalesce(parse_value(text, field.kind), raise_if_not_null)
