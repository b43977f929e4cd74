"""Table and column profiling, with a single scan per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    when,
    xxhash64,
)

from curbhouse.frames.basics import union_all
from curbhouse.functions.records import (
    explode_structs,
    typed_literal,
    named,
    make_struct,
)
from curbhouse.schema import TABLES, Field, FieldKind, Table
from curbhouse.warehouse import Warehouse

# HyperLogLog sketches with 2**16 buckets have a standard error of about 0.4%.
_SKETCH_BITS = 16


def measure_tables(
    warehouse: Warehouse, build_metrics: Callable[[Table], dict[str, Column]]
) -> DataFrame:
    """Return one row per table, with ``table_name`` and the aggregates from ``build_metrics``."""
    return union_all(
        warehouse[table].agg(*named(table_name=table.name, **build_metrics(table)))
        for table in TABLES
    )


def measure_columns(
    warehouse: Warehouse, build_metrics: Callable[[Table, Field], dict[str, object]]
) -> DataFrame:
    """Return one row per column, with its table, name and the aggregates from ``build_metrics``."""
    return union_all(
        warehouse[table].agg(
            explode_structs(
                make_struct(
                    table_name=table.name,
                    column_name=field.name,
                    **build_metrics(table, field),
                )
                for field in table.fields
            )
        )
        for table in TABLES
    )


def count_rows(warehouse: Warehouse, output_column: str = "row_count") -> DataFrame:
    """Return the number of rows in each table."""
    if warehouse.counts:
        row_counts = {table.name: warehouse.counts[table].rows for table in TABLES}
        entries = explode(typed_literal(row_counts, "map<string, long>")).alias(
            "table_name", output_column
        )
        return warehouse.spark.range(1, numPartitions=1).select(entries)
    return measure_tables(warehouse, lambda _: {output_column: count("*")})


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Return each column's null count, approximate cardinality, and exact min/max or max length."""
    return measure_columns(warehouse, _build_profile_aggregates)


def _build_profile_aggregates(_: Table, field: Field) -> dict[str, object]:
    value = col(field.name)
    is_text = field.kind in (FieldKind.TEXT, FieldKind.TIME)
    null_string = lit(None).cast("string")
    null_int = lit(None).cast("int")
    # Hash the values first, because HLL sketches reject dates and decimals and skip empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    return {
        "total_rows": count("*"),
        "null_rows": count("*") - count(value),
        "distinct_estimate": hll_sketch_estimate(sketch),
        "min_value": null_string if is_text else F.min(value).cast("string"),
        "max_value": null_string if is_text else F.max(value).cast("string"),
        "max_length": F.max(length(value)) if is_text else null_int,
    }
