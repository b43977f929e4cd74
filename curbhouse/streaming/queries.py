"""Entry points for running the streaming jobs against a source folder.

Each job processes the files that have arrived since its last run on ``target``, stops, and returns
its output table. Without a target, it starts fresh in the scratch folder. With an ``interval``,
such as ``"1 minute"``, it polls for new files until stopped. ``state_partitions`` sets the number
of state store partitions on the first run; 0 uses the session's setting.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbhouse.sources.folders import read_table, read_warehouse
from curbhouse.sources.store import Store
from curbhouse.streaming import ingest, monitor, orders, sales, visits
from curbhouse.streaming.runner import Pace, read_stream, stream_sizing_context


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Ingest new POS messages and return the destination of each message."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "order_feed")
    ingest.ingest_feed(
        read_stream(spark, source, "order_feed"), store, config
    ).awaitTermination()
    return ingest.read_ingested_messages(store.latest()).select(
        "message_id", "order_id", "destination", "reject_reason", "is_late"
    )


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Upsert orders from the POS feed and return the current state of each."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "order_feed")
    messages = read_stream(spark, source, "order_feed")
    orders.start_current_orders_stream(messages, store, config).awaitTermination()
    return orders.current_orders(store.latest())


def stream_hourly_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Aggregate order counts and points by hour and order type, including late-arriving orders."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "truck_orders")
    headers = read_stream(spark, source, "truck_orders")
    orders.start_hourly_orders_stream(headers, store, config).awaitTermination()
    return orders.HOURLY_ORDERS.read(store.latest())


def stream_order_line_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Report which orders are complete and which are still missing their header or lines."""
    store = Store.at(spark, target)
    headers, lines = (
        read_stream(spark, source, name) for name in ("truck_orders", "order_lines")
    )
    with stream_sizing_context(spark, source, "truck_orders", "order_lines"):
        config = Pace(interval, state_partitions).for_backlog(
            spark, source, "order_lines"
        )
        orders.start_order_matches_stream(
            headers, lines, store, config
        ).awaitTermination()
    return orders.ORDER_MATCHES.read(store.latest())


def stream_revenue_by_truck(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Compute each truck's revenue from the POS feed, net of corrections and cancellations."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "order_feed")
    messages = read_stream(spark, source, "order_feed")
    load_feed_lines = partial(read_table, spark, source, "order_feed_lines")
    load_warehouse = partial(read_warehouse, spark, source)
    sales.start_truck_revenue_stream(
        messages, load_feed_lines, load_warehouse, store, config
    ).awaitTermination()
    return sales.truck_revenue(store.latest())


def stream_top_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Return each truck's three best-selling items to date."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "order_lines")
    lines = read_stream(spark, source, "order_lines")
    load_warehouse = partial(read_warehouse, spark, source)
    sales.start_leaderboard_stream(
        lines, load_warehouse, store, config
    ).awaitTermination()
    return sales.LEADERBOARD.read(store.latest())


def stream_customer_visits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Sessionize each customer's orders into visits, with at most 30 minutes between orders."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "truck_orders")
    visits.start_visits_stream(
        read_stream(spark, source, "truck_orders"), store, config
    ).awaitTermination()
    return visits.read_customer_visits(store.latest())


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Compute hourly data quality metrics for the POS feed."""
    store = Store.at(spark, target)
    config = Pace(interval, state_partitions).for_backlog(spark, source, "order_feed")
    messages = read_stream(spark, source, "order_feed")
    load_warehouse = partial(read_warehouse, spark, source)
    monitor.start_feed_quality_stream(
        messages, load_warehouse, store, config
    ).awaitTermination()
    return monitor.FEED_QUALITY.read(store.latest())
