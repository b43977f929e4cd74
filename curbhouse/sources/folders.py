"""Read a source folder that stores each table as a Parquet file or folder ``<table>.parquet``.

The seven model tables can also be read from a folder of CSV data or from a published store, so
one job's target can be the next job's source. Delivered records can also be read from a landing
folder of raw drop files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbhouse.errors import InvalidSourceError
from curbhouse.paths import SharedPath
from curbhouse.schema import NEXT_SNAPSHOT_NAMES, SOURCE_SCHEMAS, TABLES
from curbhouse.sources.csv_files import read_csv_warehouse
from curbhouse.sources.record_files import read_drop_files
from curbhouse.sources.store import Store
from curbhouse.warehouse import Warehouse


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table in a source folder."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists as Parquet in the source folder."""
    return SharedPath(spark, table_path(folder, name)).exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema to avoid schema inference."""
    if not has_table(spark, folder, name):
        raise InvalidSourceError(f"{folder} holds no table {name}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_records(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read delivered CSV records from their Parquet table, falling back to the raw drop files.

    Drops whose ``drop_id`` is in ``skip`` are excluded.
    """
    if not has_table(spark, folder, "csv_records"):
        return read_drop_files(spark, folder, skip)
    records = read_table(spark, folder, "csv_records")
    return records if skip is None else records.join(skip, "drop_id", "left_anti")


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the seven model tables as is from Parquet, a published store or CSV data."""
    if any(has_table(spark, folder, table.name) for table in TABLES):
        return Warehouse(lambda table: read_table(spark, folder, table.name))
    release = Store(spark, folder).latest()
    if release.number and release.notes.get("format") != "csv":
        return release.warehouse()
    return read_csv_warehouse(spark, folder)


def read_next_snapshot(spark: SparkSession, folder: str) -> Warehouse:
    """Read the next snapshot of the model tables, stored in the same folder as ``next_<table>``."""
    return Warehouse(
        lambda table: read_table(
            spark, folder, NEXT_SNAPSHOT_NAMES.get(table, table.name)
        )
    )
