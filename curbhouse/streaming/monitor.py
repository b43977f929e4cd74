"""Null, uniqueness and foreign-key checks on the POS feed, aggregated by arrival hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from curbhouse.frames.basics import semi_join_filter, union_all
from curbhouse.functions.dates import hour_start
from curbhouse.functions.numbers import total
from curbhouse.functions.records import any_null, any_of, named
from curbhouse.quality.checks import status
from curbhouse.schema import ORDERS
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Draft, Store
from curbhouse.streaming.runner import (
    Pace,
    deduplicate_stream,
    start_publishing_stream,
    materialize_batch,
)
from curbhouse.warehouse import Warehouse

VIOLATION_COLUMNS = ("duplicate_rows", "null_rows", "orphan_rows")

FEED_QUALITY = KeyedTable(
    "feed_quality",
    key=("received_hour",),
    columns="received_hour timestamp_ntz, total_rows long, duplicate_rows long, null_rows long,"
    " orphan_rows long, status string",
)


def start_feed_quality_stream(
    messages: DataFrame,
    load_warehouse: Callable[[], Warehouse],
    store: Store,
    config: Pace,
) -> StreamingQuery:
    """Count data quality violations per hour. Failures are reported but never stop the stream.

    A message is an orphan if its customer is unknown at processing time.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = materialize_batch(
            draft, "new_counts", _sum_by(batch_df, "received_hour", "customer_id")
        )
        orphans = (
            counts.filter(isnotnull("customer_id"))
            .join(load_warehouse().customers, "customer_id", "left_anti")
            .select("received_hour", col("total_rows").alias("orphan_rows"))
        )
        existing = FEED_QUALITY.read(
            draft, semi_join_filter(counts, "received_hour")
        ).drop("status")
        hourly_counts = _sum_by(
            union_all([existing, counts.drop("customer_id"), orphans]), "received_hour"
        )
        check_status = status(any_of(col(name) > 0 for name in VIOLATION_COLUMNS))
        FEED_QUALITY.upsert(draft, hourly_counts.withColumn("status", check_status))

    # Count every row as a duplicate, then subtract one for each message's first occurrence.
    received = messages.withColumn("received_hour", hour_start(col("received_at")))
    is_incomplete = any_null([*ORDERS.key, *ORDERS.required_columns])
    row_counts = received.select(
        "received_hour",
        "customer_id",
        *named(total_rows=1, duplicate_rows=1, null_rows=is_incomplete.cast("int")),
    )
    first_occurrences = deduplicate_stream(
        received.select("received_hour", "message_id")
    ).select("received_hour", *named(duplicate_rows=-1))
    return start_publishing_stream(
        union_all([row_counts, first_occurrences]), store, process_batch, config
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    sums = [total(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
