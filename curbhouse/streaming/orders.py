"""Streaming order tables. Each micro-batch is aggregated and merged into the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from curbhouse.frames.basics import semi_join_filter, id_range_filter, union_all
from curbhouse.functions.dates import hour_of_day, is_time_of_day
from curbhouse.functions.numbers import total
from curbhouse.functions.records import named
from curbhouse.operators.feed import get_latest_per_order
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Draft, Release, Store
from curbhouse.streaming.runner import (
    Pace,
    deduplicate_stream,
    start_publishing_stream,
    materialize_batch,
)

CURRENT_ORDERS = KeyedTable(
    "current_orders",
    key=("order_id",),
    columns="order_id long, message_id long, order_date date, order_time string, order_type string,"
    " points int, customer_id long, is_voided boolean, versions long, sent_at timestamp_ntz",
)
HOURLY_ORDERS = KeyedTable(
    "hourly_orders",
    key=("order_date", "order_hour", "order_type"),
    columns="order_date date, order_hour int, order_type string,"
    " order_count long, total_points long",
)
ORDER_MATCHES = KeyedTable(
    "order_matches",
    key=("order_id",),
    columns="order_id long, match_status string, order_date date, customer_id long,"
    " line_count long, units long",
)


def deduplicate_timed_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a date and a valid time of day, then deduplicate them."""
    has_valid_time = isnotnull("order_date") & is_time_of_day(col("order_time"))
    return deduplicate_stream(orders.filter(has_valid_time))


def start_current_orders_stream(
    messages: DataFrame, store: Store, config: Pace
) -> StreamingQuery:
    """Upsert the latest version of each order.

    Cancelled orders are kept as tombstones so that an older message cannot restore them.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = materialize_batch(
            draft,
            "new_versions",
            get_latest_per_order(batch_df, count("*").alias("versions")),
        )
        combined = CURRENT_ORDERS.read(
            draft, id_range_filter(updates, "order_id")
        ).unionByName(updates)
        combined_messages = combined.withColumnRenamed("is_voided", "voided")
        latest_orders = get_latest_per_order(
            combined_messages, F.sum("versions").alias("versions")
        )
        CURRENT_ORDERS.upsert(draft, latest_orders)

    return start_publishing_stream(
        deduplicate_stream(messages), store, process_batch, config
    )


def current_orders(release: Release) -> DataFrame:
    """Return the stored state of every order."""
    return CURRENT_ORDERS.read(release).drop("sent_at")


def start_hourly_orders_stream(
    orders: DataFrame, store: Store, config: Pace
) -> StreamingQuery:
    """Aggregate order counts and points by order type and the hour the order was placed."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        sums = named(
            order_count=total("order_count"), total_points=total("total_points")
        )
        return df.groupBy(*HOURLY_ORDERS.key).agg(*sums)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        hour = hour_of_day(col("order_time"))
        derived_cols = named(order_hour=hour, order_count=1, total_points=col("points"))
        updates = materialize_batch(
            draft, "new_hours", aggregate_hourly(batch_df.select("*", *derived_cols))
        )
        existing = HOURLY_ORDERS.read(draft, semi_join_filter(updates, "order_date"))
        HOURLY_ORDERS.upsert(draft, aggregate_hourly(existing.unionByName(updates)))

    return start_publishing_stream(
        deduplicate_timed_orders(orders), store, process_batch, config
    )


def start_order_matches_stream(
    orders: DataFrame, lines: DataFrame, store: Store, config: Pace
) -> StreamingQuery:
    """Track whether each order's header, lines, or both have arrived.

    A stream-stream outer join requires a watermark and emits unmatched rows only after it passes.
    Aggregating the union reports them immediately and updates them when the other side arrives.

    Only lines need deduplication state, because merging a header is idempotent.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates = materialize_batch(draft, "new_halves", _merge_match_state(batch_df))
        existing = ORDER_MATCHES.read(draft, id_range_filter(updates, "order_id"))
        ORDER_MATCHES.upsert(draft, _merge_match_state(existing.unionByName(updates)))

    header_cols = named(match_status="no_lines")
    line_cols = named(match_status="no_header", line_count=1, units=col("quantity"))
    has_id = isnotnull("order_id")
    distinct_lines = deduplicate_stream(
        lines.select("order_id", "menu_item_id", "quantity").filter(has_id)
    )
    streams = [
        orders.filter(has_id).select(
            "order_id", "order_date", "customer_id", *header_cols
        ),
        distinct_lines.select("order_id", *line_cols),
    ]
    return start_publishing_stream(union_all(streams), store, process_batch, config)


def _merge_match_state(df: DataFrame) -> DataFrame:
    """Merge match state per order. A side is missing only if all of the order's rows lack it."""
    unmatched_statuses = [
        when(every(col("match_status") == s), s) for s in ("no_header", "no_lines")
    ]
    return df.groupBy("order_id").agg(
        *named(
            match_status=coalesce(*unmatched_statuses, lit("matched")),
            order_date=F.max("order_date"),
            customer_id=F.max("customer_id"),
            line_count=total("line_count"),
            units=total("units"),
        )
    )
