"""DataFrame helpers for unions, maximum and top-N rows, medians and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rows_at_maximum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value, using an aggregate to avoid a global sort."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit in every map task, so a large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was aggregated on the join key.

    AQE splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the key, so a plain join would reuse that partitioning and send all rows
    of a hot key to one task. Rebalancing the aggregate keeps skew join optimization applicable.
    """
    return df.join(summary_df.hint("rebalance"), on, how)


def semi_join_filter(
    keys_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter for rows whose ``key_col`` is in ``keys_df``, which may have duplicates."""
    return lambda df: join_summary(
        df, keys_df.select(key_col).distinct(), key_col, "left_semi"
    )


def id_range_filter(ids_df: DataFrame, id_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a filter like :func:`semi_join_filter` for ids that increase over time.

    The id range is computed first and pushed down to the scan, so filtering on a few recent ids
    reads only recent files. ``ids_df`` must have unique ids and should be cheap to read.
    """
    in_range = col(id_col).between(*ids_df.agg(F.min(id_col), F.max(id_col)).first())
    return lambda df: df.filter(in_range).join(ids_df, id_col, "left_semi")


def median_per_group(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return each group's row count (``rows``), ``total`` and exact ``median``.

    The total and median ignore nulls. Rows are pre-aggregated into a histogram, so the cost per
    group scales with its distinct values rather than its row count.
    """
    value = col(column)
    histogram_df = df.groupBy(*group_cols, column).agg(
        count("*").alias("rows"), count(column).alias("filled")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.select(
        "*",
        F.sum("filled").over(group_window.orderBy(column)).alias("through"),
        F.sum("filled").over(group_window).alias("size"),
    )
    cum_count, size = col("through"), col("size")
    is_median_bin = (2 * (cum_count - col("filled")) <= size) & (2 * cum_count >= size)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        F.sum(value * col("filled")).alias("total"),
        avg(when(is_median_bin, value)).alias("median"),
    )
