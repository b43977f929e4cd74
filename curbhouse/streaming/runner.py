"""Helpers for starting streams and publishing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbhouse.paths import SharedPath
from curbhouse.schema import SOURCE_SCHEMAS
from curbhouse.session import overridden_settings, get_shuffle_partitions
from curbhouse.sources.folders import table_path
from curbhouse.sources.store import Draft, Store

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SOURCE_BYTES_PER_STATE_PARTITION = 1 << 30
SOURCE_BYTES_PER_CORE_AND_BATCH = 256 << 20

# About two million order lines, which take 200 to 300 MB in a hash table.
SOURCE_BYTES_PER_TASK = 8 << 20
SMALL_WRITE_BUFFER_MB = 8


@dataclass(frozen=True)
class Pace:
    """Trigger and state partitioning settings for a stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes available data and stops.
    ``state_partitions`` is fixed by the first run; 0 uses the session's shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int = 0

    def for_backlog(self, spark: SparkSession, folder: str, name: str) -> Pace:
        """Return a config with state partitions sized for a source table, unless set explicitly.

        The computed count is never lower than the session's shuffle partition count.
        """
        backlog_bytes = SharedPath(spark, table_path(folder, name)).size()
        num_partitions = max(
            get_shuffle_partitions(spark),
            ceil(backlog_bytes / SOURCE_BYTES_PER_STATE_PARTITION),
        )
        return Pace(self.interval, self.state_partitions or num_partitions)


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table as a file stream, limiting batch size based on cluster parallelism."""
    batch_bytes = (
        SOURCE_BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    # Use a glob so the path can be either a single file or a folder that receives new files.
    parent, _, basename = table_path(folder, name).rpartition("/")
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{parent}/{{{basename}}}")
    )


def stream_sizing_context(
    spark: SparkSession, folder: str, *names: str
) -> AbstractContextManager[None]:
    """Return a context manager that limits the data per task while streaming the given tables.

    Micro-batches do not use adaptive query execution, so the partition count is based on the
    largest batch the tables can produce. Settings that already yield smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": SOURCE_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SOURCE_BYTES_PER_TASK,
    }
    settings = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    paths = [SharedPath(spark, table_path(folder, name)) for name in names]
    backlog_bytes = max(path.size() if path.exists() else 0 for path in paths)
    batch_bytes = min(
        backlog_bytes,
        SOURCE_BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism,
    )
    num_partitions = ceil(batch_bytes / SOURCE_BYTES_PER_TASK)
    settings["spark.sql.shuffle.partitions"] = max(
        num_partitions, get_shuffle_partitions(spark)
    )
    # Each state partition has a write buffer on its executor; more partitions need smaller buffers.
    write_buffer_key = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
    settings[write_buffer_key] = spark.conf.get(
        write_buffer_key, str(SMALL_WRITE_BUFFER_MB)
    )
    return overridden_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation
    merges copies before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    timestamped = rows.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped.groupBy(rows.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start(writer: DataStreamWriter, store: Store, config: Pace) -> StreamingQuery:
    """Start a stream with its checkpoint inside the store, so that the two stay in sync."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{store.root}/checkpoint"
    )
    settings = dict(STATE_STORE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    # A stream copies the session's settings when it starts.
    with overridden_settings(store.spark, settings):
        return writer.start()


def start_publishing_stream(
    changes: DataFrame,
    store: Store,
    process_batch: Callable[[Draft, DataFrame], None],
    config: Pace,
) -> StreamingQuery:
    """Apply each micro-batch of ``changes`` to a draft with ``process_batch``, then publish it.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and not applied again.
    """
    latest_release = store.latest()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_release
        if batch_id > latest_release.notes.get("batch", -1):
            draft = latest_release.next_draft()
            process_batch(draft, batch_df)
            latest_release = draft.publish(batch=batch_id)
        else:
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    return start(
        changes.writeStream.outputMode("update").foreachBatch(publish_batch),
        store,
        config,
    )


def materialize_batch(draft: Draft, name: str, rows: DataFrame) -> DataFrame:
    """Write an intermediate micro-batch result and read it back to avoid recomputation.

    The result is a regular batch DataFrame. Unlike in the stream, its joins use adaptive query
    execution, which splits skewed join keys.
    """
    draft.replace(name, rows)
    return draft.read(name)
