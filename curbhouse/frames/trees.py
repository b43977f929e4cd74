"""Subtree aggregation without computing the transitive closure.

The number of ancestor-descendant pairs is quadratic in tree depth. Instead, an Euler tour maps each
subtree to a range of positions. Each range decomposes into O(log n) aligned blocks, which are
aggregated with running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    length,
    lit,
    sequence,
    when,
)

from curbhouse.frames.basics import union_all
from curbhouse.frames.chains import Chains
from curbhouse.frames.running import with_preceding_aggregates
from curbhouse.functions.records import explode_structs, named, make_struct


def subtree_ranges(forest: DataFrame) -> DataFrame:
    """Compute Euler tour ranges for a forest (columns ``node`` and ``parent``, null for roots).

    Returns ``node``, its ``tree`` (the root) and its ``start`` and ``stop`` positions. A node is in
    another node's subtree if and only if they share a tree and its ``start`` falls within the
    other's ``[start, stop)`` range.
    """
    node, parent = col("node"), col("parent")
    children = forest.filter(parent.isNotNull())
    siblings = with_preceding_aggregates(
        children, ["parent"], ["node"], maxima={"next_sibling": node}
    )
    first_children = children.groupBy(parent.alias("node")).agg(
        F.max(node).alias("first_child")
    )
    adjacency_df = union_all([siblings, forest.filter(parent.isNull())]).join(
        first_children, "node", "left"
    )

    def make_visit(column: str, entering: bool) -> Column:
        return when(
            col(column).isNotNull(), make_struct(id=col(column), entering=entering)
        )

    tour_edges = adjacency_df.select(
        explode_structs(
            [
                make_struct(
                    node=make_visit("node", entering=True),
                    next=coalesce(
                        make_visit("first_child", True), make_visit("node", False)
                    ),
                    label=node,
                ),
                make_struct(
                    node=make_visit("node", entering=False),
                    next=coalesce(
                        make_visit("next_sibling", True), make_visit("parent", False)
                    ),
                    label=node,
                ),
            ]
        )
    )
    return (
        Chains.follow(tour_edges)
        .ends()
        .groupBy(col("node.id").alias("node"), col("end_label").alias("tree"))
        .agg(F.min("steps").alias("start"), F.max("steps").alias("stop"))
    )


def range_sums_above(
    points: DataFrame,
    range_queries: DataFrame,
    key_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each range query, sum the points in range whose value strictly exceeds the query's.

    ``points`` has ``tree``, ``position``, ``value``, the ``sum_cols``, and ``length``, an upper
    bound on every ``stop`` in that tree. ``range_queries`` has the ``key_cols``, ``tree``,
    ``start``, ``stop`` (exclusive, greater than ``start``) and ``value``. Values must not be null.
    Returns the key columns and the sums.
    """
    # As in a Fenwick tree, the prefix below a bound decomposes into one aligned block per set bit
    # of the bound. A point belongs to one such block per unset bit of its position.
    block_sums = (
        _with_levels(points, col("position"), highest=col("length"))
        .filter(col("bit") == 0)
        .groupBy("tree", "level", "block", "value")
        .agg(*(F.sum(column).alias(column) for column in sum_cols))
    )
    start, stop = col("start"), col("stop")
    bounds = range_queries.select(
        "*",
        explode_structs(
            [make_struct(bound=stop, sign=1), make_struct(bound=start, sign=-1)]
        ),
    )
    # Skip levels above the bounds' highest differing bit, where their blocks would cancel out.
    probes = (
        _with_levels(bounds, col("bound"), highest=start.bitwiseXOR(stop))
        .filter(col("bit") == 1)
        .select(*key_cols, "tree", "level", "block", "value", "sign")
    )
    probes_first_order = [desc("value"), col("sign").isNull(), *key_cols]
    running_totals = with_preceding_aggregates(
        union_all([block_sums, probes]),
        ["tree", "level", "block"],
        probes_first_order,
        sums={f"{column}_above": col(column) for column in sum_cols},
    )
    return (
        running_totals.filter(col("sign").isNotNull())
        .groupBy(*key_cols)
        .agg(
            *(
                F.sum(col("sign") * col(f"{name}_above")).alias(name)
                for name in sum_cols
            )
        )
    )


def _with_levels(df: DataFrame, position: Column, highest: Column) -> DataFrame:
    """Explode to one row per bit of ``highest``, adding the position's bit and block per level."""
    level = col("level")
    return df.withColumn(
        "level", explode(sequence(lit(0), length(F.bin(highest)) - 1))
    ).select(
        "*",
        *named(
            bit=getbit(position, level),
            block=call_function("shiftright", position, level + 1),
        ),
    )
