"""Traverse pointer chains, such as employee-to-manager hierarchies, to any depth.

Each node stores a pointer to the node a fixed number of hops ahead, its *reach*. Pointer jumping
multiplies the reach on each pass, so the number of passes is logarithmic in the chain length. Each
pass is materialized, which truncates lineage and limits recomputation after an executor failure to
at most one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, struct, when

from curbhouse.functions.records import named
from curbhouse.scratch import materialize

# Additional pointer jumps per pass. Three jumps quadruple the reach.
JUMPS_PER_PASS = 3


@dataclass(frozen=True)
class Chains:
    """Pointers from each node to the node ``reach`` hops ahead, or its terminal node if closer."""

    pointers: DataFrame
    reach: int

    @classmethod
    def follow(cls, edges: DataFrame) -> Chains:
        """Run pointer jumping until every acyclic chain is resolved to its terminal node.

        ``edges`` has one row per ``node``. ``next`` is another node, or null for a terminal node.
        ``label`` is any non-null value, and must be unique among nodes that may be in a cycle.
        """
        is_terminal = isnull("next")
        steps = isnotnull("next").cast("long")
        initial_cols = named(
            reached=coalesce("next", "node"), steps=steps, ended=is_terminal
        )
        chains = cls(materialize(edges.select("node", "label", *initial_cols)), reach=1)
        while chains._may_have_longer_ones():
            chains = chains._advance()
        return chains

    def ends(self) -> DataFrame:
        """Return each resolved ``node``, its terminal's ``end_label`` and the ``steps`` to it."""
        resolved_df = self.pointers.filter("ended")
        return resolved_df.select("node", col("label").alias("end_label"), "steps")

    def endless(self) -> DataFrame:
        """Return each ``node`` that is in a cycle or leads into one.

        ``loop_label`` is the cycle's minimum label for cycle members, and null otherwise.

        Once the reach is at least the number of these nodes, they all point into a cycle, and every
        member has traversed its whole cycle. Jumping only rotates a cycle, so the remaining pointer
        targets are exactly the cycle members.
        """
        chains = Chains(self.pointers.filter("NOT ended"), self.reach)
        node_count = chains.pointers.count()
        while chains.reach < node_count:
            chains = chains._advance()
        cycle_nodes = chains.pointers.select(
            *named(node=col("reached"), on_loop=True)
        ).distinct()
        return chains.pointers.join(cycle_nodes, "node", "left").select(
            "node", when(col("on_loop"), col("label")).alias("loop_label")
        )

    def _may_have_longer_ones(self) -> bool:
        """Return whether an acyclic chain may be longer than the current reach.

        Any such chain has a resolved node exactly ``reach - 1`` hops from its terminal node.
        """
        return not self.ends().filter(col("steps") == self.reach - 1).isEmpty()

    def _advance(self) -> Chains:
        """Run one pass of pointer jumping.

        Unresolved nodes track the minimum label seen; resolved nodes take their terminal's label.
        """
        lookup_df = self.pointers.select(
            col("node").alias("reached"),
            struct("reached", "steps", "label", "ended").alias("onward"),
        )
        is_resolved = col("onward.ended")
        next_label = col("onward.label")
        updated_cols = named(
            label=when(is_resolved, next_label).otherwise(least("label", next_label)),
            reached=col("onward.reached"),
            steps=col("steps") + col("onward.steps"),
            ended=is_resolved,
        )
        active_df = self.pointers.filter("NOT ended")
        for _ in range(JUMPS_PER_PASS):
            active_df = active_df.join(lookup_df, "reached").select(
                "node", *updated_cols
            )
        pointers = active_df.unionByName(self.pointers.filter("ended"))
        return Chains(materialize(pointers), self.reach * (JUMPS_PER_PASS + 1))
