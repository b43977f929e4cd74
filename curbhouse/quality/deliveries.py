"""Pre-load validation of delivered CSV files, to tell each operator what to fix.

Reports cover all seven tables for every drop, even when files are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from curbhouse.frames.basics import union_all
from curbhouse.functions.csv_text import parse_value
from curbhouse.functions.numbers import format_percent, total
from curbhouse.functions.records import look_up, named
from curbhouse.functions.text import empty_as_null
from curbhouse.quality.checks import RowRanges, row_count_failure_reason, status
from curbhouse.schema import LINES, TABLES, FieldKind
from curbhouse.sources import deliveries
from curbhouse.sources.deliveries import FILE_KEY, get_column_slots


def check_headers(records: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns and report the most severe mismatch."""
    header = col("header")
    missing = col("absent")
    declared = deliveries.declared_columns()
    header_status = (
        when(~col("delivered"), "no_file")
        .when(size(missing) > 0, "missing_columns")
        .when(size(header) > size(declared), "extra_columns")
        .when(header != declared, "reordered")
        .otherwise("as_declared")
    )
    return deliveries.list_files_with_headers(records).select(
        *FILE_KEY,
        *named(
            status=header_status,
            missing_columns=empty_as_null(array_join(missing, ",")),
            extra_count=size(header) - (size(declared) - size(missing)),
        ),
    )


def check_row_counts(records: DataFrame, row_ranges: RowRanges) -> DataFrame:
    """Check each file's data row count, including malformed rows, against the expected range."""
    counters = deliveries.get_data_records(records).select(
        *FILE_KEY, lit(1).alias("total_rows")
    )
    reason = row_count_failure_reason(col("total_rows"), row_ranges)
    return _sum_per_file(counters, records).select(
        "*", *named(status=status(reason.isNotNull()), reason=reason)
    )


def compute_null_rates(records: DataFrame) -> DataFrame:
    """Compute the null rate of each required column over each file's well-formed records."""
    slots_by_table = {
        t.name: {name: get_column_slots(t)[name] for name in t.required_columns}
        for t in TABLES
    }
    slots = sorted(
        {slot for columns in slots_by_table.values() for slot in columns.values()}
    )
    counters = deliveries.parse_well_formed_records(records).select(
        *FILE_KEY,
        *named(total_rows=1, **{slot: isnull(slot).cast("int") for slot in slots}),
    )
    required_columns = look_up("table_name", slots_by_table, "map<string, string>")
    total_rows = col("total_rows")
    violations = try_element_at(map_from_arrays(lit(slots), array(*slots)), "slot")
    return (
        _sum_per_file(counters, records)
        .select("*", explode(required_columns).alias("column_name", "slot"))
        .select(*FILE_KEY, "column_name", total_rows, violations.alias("violations"))
        .withColumns(
            {
                "violation_rate": try_divide("violations", total_rows),
                "rate_text": format_percent(col("violations"), total_rows),
                "status": status(col("violations") > 0, skipped=total_rows == 0),
            }
        )
    )


def check_key_uniqueness(records: DataFrame) -> DataFrame:
    """Count primary key duplicates in each file, comparing key values as integers.

    An unparseable id becomes null. A null counts as a duplicate in a single-column key, but as a
    regular value in a composite key.
    """
    # Every table declares its key first, so the order lines' composite key slots cover all keys.
    first_id, second_id = (
        parse_value(col(get_column_slots(LINES)[name]), FieldKind.ID)
        for name in LINES.key
    )
    is_composite = col("table_name") == LINES.name
    # Grouping directly on the join keys would leave all of a file's records in a single task.
    key_counts = (
        deliveries.parse_well_formed_records(records)
        .groupBy(
            *named(
                file=struct(*FILE_KEY),
                first=first_id,
                second=when(is_composite, second_id),
            )
        )
        .agg(count("*").alias("total_rows"))
        .select("file.*", "first", "total_rows")
        .withColumn("distinct_keys", (is_composite | isnotnull("first")).cast("int"))
        .drop("first")
    )
    violations = col("total_rows") - col("distinct_keys")
    return _sum_per_file(key_counts, records).select(
        "*", *named(violations=violations, status=status(violations > 0))
    )


def _sum_per_file(counters: DataFrame, records: DataFrame) -> DataFrame:
    """Sum all counters by file, with zeros for the expected files that have no rows."""
    sums = [
        total(name).alias(name) for name in counters.columns if name not in FILE_KEY
    ]
    return (
        union_all([counters, deliveries.list_expected_files(records)])
        .groupBy(FILE_KEY)
        .agg(*sums)
    )
