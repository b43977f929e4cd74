"""Materialize intermediate results to storage that survives executor failure."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbhouse.paths import SharedPath
from curbhouse.session import is_local, get_shuffle_partitions

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dirs: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are retained until the application ends."""
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if cache_key not in _scratch_dirs:
        folder = (
            SharedPath(spark, get_checkpoint_dir(spark)) / f"curbhouse-{uuid4().hex}"
        )
        folder.create_temporary_folder()
        _scratch_dirs[cache_key] = str(folder)
    return f"{_scratch_dirs[cache_key]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage and gives the optimizer an accurate size for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Materialize a large DataFrame bucketed by ``key``, so grouping by it needs no shuffle."""
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    with passing_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=new_scratch_path(spark, "buckets"), compression="zstd"
        )
        return spark.table(name)


@contextmanager
def passing_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since bucketing requires a catalog entry.

    The table is dropped on exit. Its files remain, and DataFrames already created from it stay valid.
    """
    name = f"curbhouse_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )
