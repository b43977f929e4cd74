"""Incremental sessionization of each customer's orders into visits.

Spark's session windows close at the watermark and drop late data, and they send all orders for the
walk-in account to a single task. Instead, each batch is pre-aggregated to one partial visit per
customer and 30-minute bucket, so rows per customer are bounded by the time span. These are then
merged with the customer's stored visits, so a late order can still extend a visit or merge two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    timestamp_add,
    unix_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from curbhouse.frames.basics import semi_join_filter, union_all
from curbhouse.functions.dates import clock_seconds, clock_timestamp
from curbhouse.functions.numbers import total
from curbhouse.functions.records import any_of, named
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Draft, Release, Store
from curbhouse.streaming.orders import deduplicate_timed_orders
from curbhouse.streaming.runner import Pace, start_publishing_stream, materialize_batch

# Maximum gap between consecutive orders in the same visit (inclusive).
SESSION_GAP_SECONDS = 30 * 60

_MAX_DAY_RANGES = 8

# Dates are stored too because Parquet predicate pushdown works on dates but not these timestamps.
VISITS = KeyedTable(
    "visits",
    key=("customer_id", "first_order_at"),
    columns="customer_id long, first_order_at timestamp_ntz, last_order_at timestamp_ntz,"
    " order_count long, total_points long, first_day date, last_day date",
    sorted_by="first_day",
)


def start_visits_stream(
    orders: DataFrame, store: Store, config: Pace
) -> StreamingQuery:
    """Maintain one row per visit, including visits still in progress."""
    distinct_orders = deduplicate_timed_orders(orders.filter(isnotnull("customer_id")))
    return start_publishing_stream(distinct_orders, store, _upsert_visits, config)


def read_customer_visits(release: Release) -> DataFrame:
    """Return the stored visits."""
    return VISITS.read(release).drop("first_day", "last_day")


def _upsert_visits(draft: Draft, orders: DataFrame) -> None:
    partial_visits = materialize_batch(
        draft, "new_fragments", _with_days(_build_partial_visits(orders))
    )

    def filter_affected(visits: DataFrame) -> DataFrame:
        return visits.filter(_is_near_partial_visits(partial_visits)).transform(
            semi_join_filter(partial_visits, "customer_id")
        )

    combined = union_all(
        [
            VISITS.read(draft, filter_affected),
            partial_visits.withColumn("is_new", lit(True)),
        ]
    )
    VISITS.upsert(
        draft, _with_days(_merge_visits(combined)), removed=col("is_absorbed")
    )


def _with_days(visits: DataFrame) -> DataFrame:
    date_cols = {
        f"{prefix}_day": col(f"{prefix}_order_at").cast("date")
        for prefix in ("first", "last")
    }
    return visits.withColumns(date_cols)


def _is_near_partial_visits(partial_visits: DataFrame) -> Column:
    """Build a predicate for visits within one day of the partial visits' date ranges.

    Visits only grow, so once a visit matches, its later versions match too.

    Each year gets its own date range, so that a POS terminal with a reset clock cannot stretch one
    range over the entire history. If there are too many years, the oldest ranges are merged.
    """
    day_bounds = [F.min(unix_date("first_day")) - 1, F.max(unix_date("last_day")) + 1]
    ranges = sorted(
        row[1:]
        for row in partial_visits.groupBy(year("first_day")).agg(*day_bounds).collect()
    )
    if oldest := ranges[: 1 - _MAX_DAY_RANGES]:
        ranges = [(oldest[0][0], oldest[-1][1]), *ranges[len(oldest) :]]
    return any_of(
        (col("last_day") >= date_from_unix_date(lit(start_day)))
        & (col("first_day") <= date_from_unix_date(lit(end_day)))
        for start_day, end_day in ranges
    )


def _build_partial_visits(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer and time bucket.

    Buckets are as wide as the session gap, so all orders in a group belong to the same visit.
    """
    seconds = clock_seconds(col("order_date"), col("order_time"))
    return (
        orders.withColumn("seconds", seconds)
        .groupBy(
            "customer_id", floor(col("seconds") / SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            *named(
                first_order_at=clock_timestamp(F.min("seconds")),
                last_order_at=clock_timestamp(F.max("seconds")),
                order_count=count("*"),
                total_points=total("points"),
            )
        )
        .drop("slot")
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Merge stored and partial visits that are within the session gap of each other.

    Return the visits that gained orders, plus the stored visits merged into them, which are
    flagged ``is_absorbed`` for deletion.
    """
    start = col("first_order_at")
    is_new = isnotnull("is_new")
    customer_window = Window.partitionBy("customer_id").orderBy(start)
    previous_end = F.max("last_order_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = start <= timestamp_add(
        "SECOND", lit(SESSION_GAP_SECONDS), previous_end
    )
    visit_window = Window.partitionBy("customer_id", "visit_start")
    return (
        visits.withColumn("opens", ~coalesce(is_within_gap, lit(False)))
        .withColumn(
            "visit_start", F.max(when(col("opens"), start)).over(customer_window)
        )
        .withColumns(
            {
                "last_order_at": F.max("last_order_at").over(visit_window),
                "order_count": F.sum("order_count").over(visit_window),
                "total_points": F.sum("total_points").over(visit_window),
                "is_changed": F.max(is_new).over(visit_window),
                "is_absorbed": ~is_new & (start > col("visit_start")),
            }
        )
        .filter((col("opens") & col("is_changed")) | col("is_absorbed"))
    )
