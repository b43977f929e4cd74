"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task. These helpers range-partition the rows instead,
splitting a large group across consecutive partitions. Each partition computes a local window and
combines it with an offset aggregated from the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from curbhouse.functions.records import named
from curbhouse.scratch import materialize

_ALL = "_all"
_SLICE = "_slice"
_PIECE = "_piece"
_BUCKET = "_carried"
_TIEBREAKER = "_tie"


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each entry in ``sums`` adds a running sum (0 for the first row), and each entry in ``maxima``
    adds a running maximum (null for the first row). Ties in ``order_by`` are broken arbitrarily.
    If ``group_cols`` is empty, all rows form a single group.
    """
    if not group_cols:
        single_group_df = df.withColumn(_ALL, lit(0))
        return with_preceding_aggregates(
            single_group_df, [_ALL], order_by, sums=sums, maxima=maxima
        ).drop(_ALL)

    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, expr) for name, expr in sums.items()}
    aggregates |= {name: (F.max, expr) for name, expr in maxima.items()}

    # Range boundaries are sampled, so materialize to give both reads the same partition ids.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    join_key = struct(*group_cols, _SLICE).alias(_PIECE)

    # This window has one row per group and partition, and only a partition's first group can have
    # an offset. The shuffle partition count therefore bounds both the window and broadcast sizes.
    offset_window = _preceding_window(Window.partitionBy(*group_cols).orderBy(_SLICE))
    offset_cols = [
        agg_fn(name).over(offset_window).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    ]
    has_prior_partition = count("*").over(offset_window) > 0
    offsets_df = (
        partitioned_df.groupBy(*group_cols, _SLICE)
        .agg(*(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items()))
        .select(
            join_key, when(has_prior_partition, struct(*offset_cols)).alias(_BUCKET)
        )
        .filter(col(_BUCKET).isNotNull())
    )

    local_window = _preceding_window(
        Window.partitionBy(*group_cols, _SLICE).orderBy(*order_by)
    )
    local_aggregates = {
        name: agg_fn(expr).over(local_window)
        for name, (agg_fn, expr) in aggregates.items()
    }
    offsets = col(_BUCKET)
    return (
        partitioned_df.select(*df.columns, join_key, *named(**local_aggregates))
        .join(broadcast(offsets_df), _PIECE, "left")
        .select(
            *df.columns,
            *(
                (zeroifnull(name) + zeroifnull(offsets[name])).alias(name)
                for name in sums
            ),
            *(greatest(name, offsets[name]).alias(name) for name in maxima),
        )
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    indexed_df = with_preceding_aggregates(
        df, group_cols, order_by, sums={output_col: lit(1)}
    )
    return indexed_df.withColumn(output_col, col(output_col) + 1)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add a descending rank within each group, nulls last. Ties share a rank and leave a gap.

    Only distinct values are sorted. ``df`` is scanned twice, so it should be cheap to read.
    """
    join_key = struct(*group_cols, column).alias(_TIEBREAKER)
    ranks_df = with_preceding_aggregates(
        df.groupBy(*group_cols, column).count(),
        group_cols,
        [desc_nulls_last(column)],
        sums={output_col: col("count")},
    ).select(join_key, (col(output_col) + 1).alias(output_col))
    return df.select("*", join_key).join(ranks_df, _TIEBREAKER).drop(_TIEBREAKER)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
