"""Partition and bucket the three large tables to speed up common reads.

All three are partitioned by month, so date range reads benefit from partition pruning; lines use
the date of their order. Orders and lines are bucketed identically by order id, so joining them
needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from curbhouse.frames.basics import join_summary, union_all
from curbhouse.functions.dates import month_start
from curbhouse.functions.numbers import total
from curbhouse.functions.records import named
from curbhouse.schema import LINES, LOTS, ORDERS, Table
from curbhouse.scratch import passing_table_name
from curbhouse.session import overridden_settings, run_concurrently
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse

MONTH = "month"

MIN_LINES_PER_BUCKET = 250_000
MAX_LINES_PER_BUCKET = 50_000_000
MAX_BUCKETS = 100_000

# Discover partitions by listing directories instead of querying the catalog later.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: a date column for monthly partitions and an optional bucket key."""

    month_of: str
    bucket_by: str | None = None


LAYOUTS = {
    ORDERS: Layout(month_of="order_date", bucket_by="order_id"),
    LINES: Layout(month_of="order_date", bucket_by="order_id"),
    LOTS: Layout(month_of="expiration_date"),
}


def write_partitioned_tables(
    warehouse: Warehouse, store: Store, buckets: int | None = None
) -> Release:
    """Deduplicate orders, lines and lots, and write them in their configured layouts."""
    buckets = buckets or _choose_bucket_count(warehouse.lines)
    draft = store.draft()

    def write_table(table: Table) -> None:
        layout = LAYOUTS[table]
        rows = warehouse[table].distinct()
        if table == LINES:
            order_dates = warehouse.orders.groupBy("order_id").agg(
                F.min("order_date").alias("order_date")
            )
            rows = join_summary(rows, order_dates, "order_id", "left")
        rows = rows.withColumn(MONTH, month_start(col(layout.month_of)))
        if layout.bucket_by:
            write = partial(_write_bucketed, rows, layout, buckets)
            draft.replace_with(table.name, rows.schema, write)
        else:
            draft.replace(table.name, rows, partition_by=MONTH)

    run_concurrently(store.spark, write_table, LAYOUTS)
    return draft.publish(buckets=buckets)


def open_table(release: Release, table: Table) -> DataFrame:
    """Read a table, via the catalog if bucketed, since Spark only gets bucket metadata there."""
    spark = release.store.spark
    layout = LAYOUTS[table]
    if not layout.bucket_by:
        return release.read(table.name)
    (path,) = release.paths(table.name)
    schema_ddl = StructType.fromJson(release.schemas[table.name]).toDDL()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with overridden_settings(spark, _PARTITION_DISCOVERY_SETTINGS), passing_table_name(
        spark
    ) as name:
        spark.sql(f"""
            CREATE TABLE {name} ({schema_ddl}) USING parquet PARTITIONED BY ({MONTH})
            CLUSTERED BY ({layout.bucket_by}) SORTED BY ({layout.bucket_by})
            INTO {release.notes["buckets"]} BUCKETS
            LOCATION '{escaped_path}'
        """)
        return spark.table(name)


def with_partitioned_tables(warehouse: Warehouse, release: Release) -> Warehouse:
    """Return the warehouse backed by the partitioned large tables, for use with any operator."""
    return warehouse.replacing(
        {t: open_table(release, t).select(t.columns) for t in LAYOUTS}
    )


def read_date_range(
    release: Release, table: Table, start_date: date, end_date: date
) -> DataFrame:
    """Read the rows in an inclusive date range, scanning only the matching month partitions."""
    return open_table(release, table).filter(
        col(MONTH).between(start_date.replace(day=1), end_date)
        & col(LAYOUTS[table].month_of).between(start_date, end_date)
    )


def summarize_daily_activity(
    release: Release, start_date: date, end_date: date
) -> DataFrame:
    """Count orders, lines and expiring lots per day in a range, omitting days with no activity."""
    tables_by_metric = {
        "order_count": ORDERS,
        "line_count": LINES,
        "lots_expiring": LOTS,
    }
    rows = union_all(
        read_date_range(release, table, start_date, end_date).select(
            *named(calendar_day=col(LAYOUTS[table].month_of), **{name: 1})
        )
        for name, table in tables_by_metric.items()
    )
    return rows.groupBy("calendar_day").agg(
        *(total(name).alias(name) for name in tables_by_metric)
    )


def _choose_bucket_count(lines: DataFrame) -> int:
    """Choose one bucket per core, unless that would make the buckets too small or too large."""
    row_count = lines.count()
    cores = lines.sparkSession.sparkContext.defaultParallelism
    target_buckets = max(
        min(cores, ceil(row_count / MIN_LINES_PER_BUCKET)),
        ceil(row_count / MAX_LINES_PER_BUCKET),
    )
    return min(max(target_buckets, 1), MAX_BUCKETS)


def _write_bucketed(rows: DataFrame, layout: Layout, buckets: int, path: str) -> None:
    """Write one file per month and bucket; rebalancing still splits skewed buckets across tasks."""
    bucket = pmod(F.hash(layout.bucket_by), lit(buckets))
    rebalanced = (
        rows.withColumn("bucket", bucket)
        .hint("rebalance", MONTH, "bucket")
        .drop("bucket")
    )
    writer = rebalanced.write.bucketBy(buckets, layout.bucket_by).sortBy(
        layout.bucket_by
    )
    with passing_table_name(rows.sparkSession) as name:
        writer.saveAsTable(name, "parquet", partitionBy=MONTH, path=path)
