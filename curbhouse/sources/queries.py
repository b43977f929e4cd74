"""Query entry points for reading delivered CSV files from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbhouse.schema import CUSTOMERS, ORDERS
from curbhouse.sources import deliveries
from curbhouse.sources.folders import read_records
from curbhouse.sources.store import Store

REJECTED_FILES = "refused_files"


def csv_typed_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load delivered order files as typed rows and report files missing columns in ``target``."""
    records = read_records(spark, source)
    is_order_file = col("table_name") == ORDERS.name
    rejected_files = deliveries.refused_files(records.filter(is_order_file)).filter(
        is_order_file
    )
    report = Store.at(spark, target).draft()
    report.replace(REJECTED_FILES, rejected_files.drop("delivered"))
    report.publish()
    return deliveries.parse_typed_rows(records, ORDERS)


def csv_empty_as_null(spark: SparkSession, source: str) -> DataFrame:
    """Read delivered customer files as unmodified strings, with empty fields as null."""
    return deliveries.parse_text_rows(read_records(spark, source), CUSTOMERS)


def column_default(spark: SparkSession, source: str) -> DataFrame:
    """Read delivered order lines, defaulting quantity to 1 for files that omit the column."""
    return deliveries.parse_lines_with_quantity_source(read_records(spark, source))
