"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). The
graph shrinks by a constant factor per pass in expectation, regardless of topology, so long chains
need O(log n) passes and only the first few are expensive.

Under a new random ordering, a high-degree node loses only half of its neighbours per pass. However,
one pass moves all its edges to the lowest-ranked neighbour, so a second pass with the same ordering
merges the rest. Each ordering is therefore used twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from curbhouse.functions.records import explode_structs, make_struct
from curbhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected ``edges`` (columns ``a`` and ``b``).

    Returns one row per ``node`` that has an edge to another node. ``component`` is a representative
    node shared by all members of the component.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        mappings.append(
            materialize(_pick_representatives(edges, pass_no=len(mappings)))
        )
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    # Compose in reverse so the small, later mappings come first and the largest is joined only once.
    components = edges.select(col("a").alias("node"), col("a").alias("component"))
    for mapping_df in reversed(mappings):
        components = _relabel_nodes(mapping_df, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _pick_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours in this pass's ordering.

    The first pass orders by id, resolving components whose nodes are all adjacent to the lowest id.
    """
    a = col("a")
    b = col("b")
    seed = (pass_no + 1) // 2
    rank_a, rank_b = (xxhash64(lit(seed), node) if seed else node for node in (a, b))
    return (
        edges.select(
            explode_structs([make_struct(node=a), make_struct(node=b)]),
            when(rank_a < rank_b, a).otherwise(b).alias("candidate"),
            least(rank_a, rank_b).alias("rank"),
        )
        .groupBy("node")
        .agg(min_by("candidate", "rank").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("renamed")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .drop("renamed")
    )
