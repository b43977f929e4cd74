"""Exactly-once ingestion of POS messages, with invalid messages quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from curbhouse.frames.basics import union_all
from curbhouse.functions.dates import is_time_of_day
from curbhouse.operators.feed import is_voided
from curbhouse.schema import FEED_SCHEMA
from curbhouse.sources.keyed import KeyedTable
from curbhouse.sources.store import Draft, Release, Store
from curbhouse.streaming.runner import (
    Pace,
    deduplicate_stream,
    start_publishing_stream,
    materialize_batch,
)

LATE_AFTER_HOURS = 24

_MESSAGE_SCHEMA = ", ".join(
    [f"{field.name} {field.dataType.simpleString()}" for field in FEED_SCHEMA]
    + ["reject_reason string", "is_late boolean", "destination string"]
)
DESTINATIONS = {
    "landed": KeyedTable(
        "landed_messages", key=("message_id",), columns=_MESSAGE_SCHEMA
    ),
    "quarantine": KeyedTable(
        "quarantined_messages", key=("message_id",), columns=_MESSAGE_SCHEMA
    ),
}


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``reject_reason``, ``is_late`` and ``destination`` columns.

    A cancellation only needs an order ID to be valid.
    """
    reject_reason = (
        when(isnull("order_id"), "no_order_id")
        .when(is_voided(), lit(None))
        .when(isnull("order_date"), "no_date")
        .when(~is_time_of_day(col("order_time")), "bad_time")
    )
    late_cutoff = timestamp_add("HOUR", lit(LATE_AFTER_HOURS), "sent_at")
    return messages.withColumns(
        {"reject_reason": reject_reason, "is_late": col("received_at") > late_cutoff}
    ).withColumn(
        "destination", when(isnull("reject_reason"), "landed").otherwise("quarantine")
    )


def ingest_feed(messages: DataFrame, store: Store, config: Pace) -> StreamingQuery:
    """Deduplicate messages and upsert each into its destination table.

    Both tables are published in the same release.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_messages = materialize_batch(
            draft, "new_messages", classify_messages(batch_df)
        )
        for destination, table in DESTINATIONS.items():
            table.upsert(draft, new_messages.filter(col("destination") == destination))

    return start_publishing_stream(
        deduplicate_stream(messages), store, process_batch, config
    )


def read_ingested_messages(release: Release) -> DataFrame:
    """Return the union of landed and quarantined messages."""
    return union_all(table.read(release) for table in DESTINATIONS.values())
