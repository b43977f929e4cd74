"""Build a sampled test extract of the warehouse that preserves referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curbhouse.functions.draws import RandomDraws
from curbhouse.functions.records import named
from curbhouse.schema import CUSTOMERS, LINES, ORDERS
from curbhouse.sources.store import Release, Store
from curbhouse.warehouse import Warehouse


def sample_customers(warehouse: Warehouse, fraction: float, seed: int) -> Warehouse:
    """Sample customers with all their orders and lines, leaving the other tables unsampled.

    Sampling is keyed on customer id alone, so orders are filtered before any shuffle.
    """
    is_sampled = RandomDraws(seed, "extract", "customer_id").chance("drawn", fraction)
    deduplicated = warehouse.distinct()
    customers = deduplicated.customers.filter(is_sampled)
    orders = deduplicated.orders.filter(is_sampled).join(
        customers, "customer_id", "left_semi"
    )
    lines = deduplicated.lines.join(orders, "order_id", "left_semi")
    return deduplicated.replacing({CUSTOMERS: customers, ORDERS: orders, LINES: lines})


def write_extract(
    warehouse: Warehouse, store: Store, fraction: float, seed: int = 0
) -> Release:
    """Publish the seven tables returned by :func:`sample_customers`."""
    draft = store.draft()
    draft.replace_warehouse(sample_customers(warehouse, fraction, seed))
    return draft.publish(fraction=fraction, seed=seed)


def compute_customer_volumes(extract: Warehouse) -> DataFrame:
    """Count the orders and lines for each customer in an extract."""
    line_counts = extract.lines.groupBy("order_id").count()
    volumes = (
        extract.orders.join(line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(*named(order_count=count("*"), line_count=F.sum("count")))
    )
    return (
        extract.customers.select("customer_id", "truck_id")
        .join(volumes, "customer_id", "left")
        .fillna(0, ["order_count", "line_count"])
    )
