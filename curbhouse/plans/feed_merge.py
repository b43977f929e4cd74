"""Incrementally merge the point-of-sale (POS) feed into the stored orders and lines.

Both tables are partitioned by order id range. Ids increase over time and the feed mostly updates
recent orders, so a merge rewrites few partitions. The store tracks the last message applied to
each order, so replayed or stale messages are no-ops.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, pmod
from pyspark.sql.types import StructType

from curbhouse.functions.numbers import integer_divide
from curbhouse.functions.records import named
from curbhouse.operators.feed import (
    VERSION_COLUMNS,
    Feed,
    get_latest_per_order,
    filter_unapplied_messages,
)
from curbhouse.schema import FEED_SCHEMA, LINES, ORDERS
from curbhouse.scratch import materialize
from curbhouse.session import run_concurrently
from curbhouse.sources.store import Draft, Release, Store, get_partition_names
from curbhouse.warehouse import Warehouse

APPLIED = "applied_messages"
QUARANTINED = "quarantined_messages"

_PARTITIONED_TABLES = (ORDERS.name, LINES.name, APPLIED)
_APPLIED_SCHEMA = "order_id long, sent_at timestamp_ntz, message_id long, origin string"

# A range spans at most MAX_IDS_PER_PARTITION ids; small loads narrow it to reach TARGET_PARTITIONS.
# Range numbers wrap around so that sparse ids do not each get a partition. The modulus is a
# multiple of the required partition count, and all data is repartitioned when it is exceeded.
TARGET_PARTITIONS = 128
MIN_IDS_PER_PARTITION = 100_000
MAX_IDS_PER_PARTITION = 10_000_000
GROWTH_FACTOR = 8


def initialize_order_store(
    warehouse: Warehouse, store: Store, ids_per_part: int | None = None
) -> Release:
    """Reset the store to the warehouse's deduplicated orders and lines."""
    draft = store.draft()
    order_count = warehouse.orders.count()
    default_range_size = min(
        max(order_count // TARGET_PARTITIONS, MIN_IDS_PER_PARTITION),
        MAX_IDS_PER_PARTITION,
    )
    draft.notes.update(
        ids_per_part=ids_per_part or default_range_size, orders=0, wrap_at=0
    )
    _reserve_capacity(draft, order_count)
    _rewrite_partitions(
        draft, {table.name: warehouse[table].distinct() for table in (ORDERS, LINES)}
    )
    draft.clear(APPLIED, StructType.fromDDL(_APPLIED_SCHEMA))
    draft.clear(QUARANTINED, FEED_SCHEMA)
    return draft.publish()


def merge_feed(feed: Feed, store: Store) -> Release:
    """Apply the latest message for each order, and quarantine messages with a null order id."""
    draft = store.draft()
    latest_messages = materialize(get_latest_per_order(feed.messages))
    changes = filter_unapplied_messages(
        latest_messages,
        draft.read(
            APPLIED, get_partition_names(latest_messages, _partition_expr(draft))
        ),
    )
    affected_partitions = set(get_partition_names(changes, _partition_expr(draft)))
    if affected_partitions:
        stored_orders = draft.read(ORDERS.name, affected_partitions)
        if _reserve_capacity(
            draft, changes.join(stored_orders, "order_id", "left_anti").count()
        ):
            affected_partitions = {
                partition
                for name in _PARTITIONED_TABLES
                for partition in draft.folders[name]
            }
        _rewrite_partitions(
            draft,
            _merge_partitions(draft, affected_partitions, changes, feed.lines),
            affected_partitions,
        )

    invalid_messages = feed.messages.filter(isnull("order_id")).distinct()
    invalid_messages = invalid_messages.join(
        draft.read(QUARANTINED), "message_id", "left_anti"
    )
    if not invalid_messages.isEmpty():
        draft.append(QUARANTINED, invalid_messages)
    return draft.publish()


def read_merged_orders(release: Release) -> DataFrame:
    """Return the stored orders with their ``origin``, line count and total units."""
    line_totals = (
        release.read(LINES.name)
        .groupBy("order_id")
        .agg(*named(line_count=count("*"), units=F.sum("quantity")))
    )
    return (
        release.read(ORDERS.name)
        .join(release.read(APPLIED).select("order_id", "origin"), "order_id", "left")
        .join(line_totals, "order_id", "left")
        .fillna({"origin": "kept", "line_count": 0, "units": 0})
    )


def _merge_partitions(
    draft: Draft,
    affected_partitions: set[str],
    changes: DataFrame,
    feed_lines: DataFrame,
) -> dict[str, DataFrame]:
    """Return each table's unchanged and upserted rows for the affected partitions."""
    stored = {
        name: draft.read(name, affected_partitions) for name in _PARTITIONED_TABLES
    }
    non_voided = changes.filter(~col("is_voided"))
    existing = stored[ORDERS.name].select(
        "order_id", lit("updated").alias("first_origin")
    )
    versions = (
        changes.join(stored[APPLIED].select("order_id", "origin"), "order_id", "left")
        .join(existing, "order_id", "left")
        .withColumn("origin", coalesce("origin", "first_origin", lit("inserted")))
    )
    upserts = {
        ORDERS.name: non_voided.select(ORDERS.columns),
        LINES.name: feed_lines.join(non_voided, "message_id")
        .select(LINES.columns)
        .distinct(),
        APPLIED: versions.select("order_id", *VERSION_COLUMNS, "origin"),
    }
    return {
        name: stored[name]
        .join(changes, "order_id", "left_anti")
        .unionByName(upserts[name])
        for name in stored
    }


def _reserve_capacity(draft: Draft, new_order_count: int) -> bool:
    """Update the order count and capacity, and return whether a full repartition is needed."""
    draft.notes["orders"] += new_order_count
    required_partitions = draft.notes["orders"] // draft.notes["ids_per_part"] + 1
    if required_partitions <= draft.notes["wrap_at"]:
        return False
    draft.notes["wrap_at"] = GROWTH_FACTOR * required_partitions + 1
    return True


def _partition_expr(draft: Draft) -> Column:
    id_range = integer_divide(col("order_id"), draft.notes["ids_per_part"])
    return coalesce(pmod(id_range, lit(draft.notes["wrap_at"])), lit(-1))


def _rewrite_partitions(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    stale_partitions: set[str] | None = None,
) -> None:
    run_concurrently(
        draft.store.spark,
        lambda name: draft.replace_parts(
            name, tables[name], _partition_expr(draft), stale_partitions
        ),
        tables,
    )
