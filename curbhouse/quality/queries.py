"""Entry points for running data quality checks on a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbhouse.quality import checks, deliveries, keys, profile, rules
from curbhouse.quality.checks import OPERATOR_ROW_RANGES, RowRanges, Suite
from curbhouse.schema import TABLES
from curbhouse.sources.folders import read_records, read_warehouse
from curbhouse.sources.sizing import read_sized_warehouse


def dq_report(
    spark: SparkSession, source: str, row_ranges: RowRanges = OPERATOR_ROW_RANGES
) -> DataFrame:
    """Run all 37 quality gate checks on the unmodified source tables."""
    return checks.run_checks(read_sized_warehouse(spark, source), Suite(row_ranges))


def dq_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Run only the single-column primary key checks. A null id counts as a duplicate."""
    return _run_primary_key_checks(spark, source, key_columns=1)


def dq_composite_key(spark: SparkSession, source: str) -> DataFrame:
    """Run only the composite key check: a menu item may appear at most once per order."""
    return _run_primary_key_checks(spark, source, key_columns=2)


def dq_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report referential integrity per foreign key, from both the child and parent sides."""
    return keys.build_foreign_key_report(read_sized_warehouse(spark, source))


def dq_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Check length limits, time formats and business rules, such as positive prices."""
    return rules.check_values(read_warehouse(spark, source))


def dq_consistency_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report cross-table inconsistencies: stale owners, misplaced lots, orders without lines."""
    return rules.check_consistency(read_warehouse(spark, source))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column as a basis for quality rules."""
    return profile.profile_columns(read_warehouse(spark, source))


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Check deliveries for missing files and header drift."""
    return deliveries.check_headers(read_records(spark, source))


def dq_row_counts(
    spark: SparkSession, source: str, row_ranges: RowRanges = OPERATOR_ROW_RANGES
) -> DataFrame:
    """Check for delivered files that are empty, truncated or larger than expected."""
    return deliveries.check_row_counts(read_records(spark, source), row_ranges)


def dq_null_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report null rates for the required columns of each delivered file."""
    return deliveries.compute_null_rates(read_records(spark, source))


def dq_key_uniqueness(spark: SparkSession, source: str) -> DataFrame:
    """Check delivered files for duplicate primary keys."""
    return deliveries.check_key_uniqueness(read_records(spark, source))


def _run_primary_key_checks(
    spark: SparkSession, source: str, key_columns: int
) -> DataFrame:
    tables = [table for table in TABLES if len(table.key) == key_columns]
    report = checks.run_checks(
        read_sized_warehouse(spark, source), Suite(tables=tables, foreign_keys=())
    )
    return report.filter(col("check_name") == "primary_key")
