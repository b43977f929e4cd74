"""Scale the number of tasks with the source size to keep each task bounded.

Spark sizes tasks by compressed bytes. An order line takes about five bytes in Parquet and twenty
times that in a hash table, and one task may hold several hash tables. Aggregation barely reduces
the row count, so a task of Spark's default size needs gigabytes of memory. With a fixed number of
shuffle partitions, tasks would grow even larger.

The caller's settings are never changed permanently, and those that give smaller tasks are kept.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession

from curbhouse.paths import SharedPath
from curbhouse.schema import TABLES
from curbhouse.session import overridden_settings, get_shuffle_partitions
from curbhouse.sources.folders import read_warehouse, table_path
from curbhouse.sources.store import Store
from curbhouse.warehouse import Warehouse

TASK_BYTES_SETTING = "spark.curbhouse.taskBytes"
DEFAULT_TASK_BYTES = "16m"

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH = 2


def task_sizing_context(
    spark: SparkSession, source: str
) -> AbstractContextManager[None]:
    """Return a context manager that applies task sizing settings for ``source``."""
    return overridden_settings(spark, compute_task_settings(spark, source))


def get_sized_session(spark: SparkSession, source: str) -> SparkSession:
    """Return a session whose DataFrames always run with the :func:`task_sizing_context` settings.

    For a large source this is a clone of ``spark``, including its settings, views and functions.
    """
    if not (settings := compute_task_settings(spark, source)):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def read_sized_warehouse(spark: SparkSession, source: str) -> Warehouse:
    """Read the model tables from ``source`` using :func:`get_sized_session`."""
    return read_warehouse(get_sized_session(spark, source), source)


def compute_task_settings(spark: SparkSession, source: str) -> dict[str, str]:
    """Compute the settings that cap input size per task. Empty if the source fits in one task."""

    def parse_bytes(size: str) -> int:
        return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            size
        )

    task_bytes = parse_bytes(spark.conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    source_bytes = _get_source_bytes(spark, source)
    if source_bytes <= task_bytes:
        return {}
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
    }
    settings = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    num_partitions = ceil(_SHUFFLE_GROWTH * source_bytes / task_bytes)
    settings["spark.sql.shuffle.partitions"] = max(
        num_partitions, get_shuffle_partitions(spark)
    )
    return {name: str(value) for name, value in settings.items()}


def _get_source_bytes(spark: SparkSession, source: str) -> int:
    """Return the size of the model tables in bytes, excluding a store's superseded releases."""
    paths = [SharedPath(spark, table_path(source, table.name)) for table in TABLES]
    if not any(path.exists() for path in paths):
        release = Store(spark, source).latest()
        published_paths = [
            path for name in release.folders for path in release.paths(name)
        ]
        paths = [SharedPath(spark, path) for path in published_paths or [source]]
    return sum(path.size() for path in paths if path.exists())
