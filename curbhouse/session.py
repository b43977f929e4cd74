"""SparkSession setup and helpers for running Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The JVM does not JIT-compile methods over 8000 bytes, so Spark should split longer ones.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Performance tuning only. Results do not depend on any session setting, including the time zone.
RECOMMENDED_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_JOBS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``.

    A recommended setting is applied only if neither the caller nor the cluster has set it.
    """
    conf = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName("curbhouse").config(map=conf).getOrCreate()
    for name, value in (RECOMMENDED_SETTINGS | _get_local_mode_settings(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small tables do not leave the cluster idle.

    The actions inherit the caller's job group and tags. If one fails, its exception is raised
    after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting overrides for local mode.

    Spark's defaults give small tables too few input splits and too many shuffle partitions.
    """
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
    }
